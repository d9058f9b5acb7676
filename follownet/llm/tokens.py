"""Token ids of whole texts, by the byte-level BPE vocabulary that the packed sequences use."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of vocabulary files: ``folder``, or what ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary, loaded once in each Python process."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def patient_encoding(folder: str) -> Tokenizer:
    """The same vocabulary in a slower library, which takes runs of white space of any length."""
    return Tokenizer.from_file(os.path.join(folder, VOCABULARY))


def token_ids(folder: str, text: str | None) -> np.ndarray:
    """Ids of ``text`` as unsigned 32-bit numbers; a null text has none."""
    try:
        return encoding(folder).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # a long run of white space exceeds the stack of the split pattern
        return np.array(patient_encoding(folder).encode(text, add_special_tokens=False).ids, np.uint32)
