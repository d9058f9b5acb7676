"""Splitting text into words and hashing runs of words, fast enough for whole corpora."""

from __future__ import annotations

import string

import numpy as np

#: ASCII punctuation separates words, so that a comma or quotation mark does not hide a copy.
_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            with np.errstate(over="ignore"):
                self.up, self.down = (
                    np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 1 << 64))])
                    for powers, base in ((self.up, _BASE), (self.down, pow(_BASE, -1, 1 << 64)))
                )


_POWERS = _Powers()


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any part of ``data`` follows."""
    _POWERS.reach(len(data) + 1)
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _POWERS.up[: len(data)], out=upto[1:])
    return upto


def _mixed(upto: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    value = (upto[ends] - upto[starts]) * _POWERS.down[starts]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    return value


def run_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each of ``starts``."""
    return _mixed(_sums(data), starts, starts + length)


class Words:
    """A text as words: lower case, split at white space and ASCII punctuation. Null has none."""

    def __init__(self, text: str | None):
        joined = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_SPACED).split())
        data = np.frombuffer(joined, np.uint8)
        spaces = np.flatnonzero(data == 32)
        self.starts = np.concatenate([[0], spaces + 1]) if joined else spaces
        self.ends = np.concatenate([spaces, [len(data)]]) if joined else spaces
        self.upto = _sums(data)

    def __len__(self) -> int:
        return len(self.starts)

    def shingles(self, size: int) -> np.ndarray:
        """One 64-bit hash for every run of ``size`` consecutive words."""
        if size > len(self):
            return np.zeros(0, np.uint64)
        return _mixed(self.upto, self.starts[: len(self) - size + 1], self.ends[size - 1 :])
