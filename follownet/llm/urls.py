"""URL filtering by host and path rules, held in a sorted array of digests.

The XXH64 digest of every rule stands in one sorted array, its full text beside it. Executors
fetch both once as files and map them into memory, so many rules cost little and load at once.
Each URL asks for the digests of its host and parent domains with each rule-length prefix of its
path, all URLs of a batch in one vectorised binary search. A hit counts only if the stored text
agrees, so colliding digests do no harm.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.session import work_path

PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
JUDGED = "struct<host: string, path: string, rule: string, verdict: string>"


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    found = PARTS.search(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


def publish_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> str:
    """Ship ``(host, path, verdict)`` rules to all executors as files; returns their common name.

    Of two verdicts for one rule, ``block`` wins.
    """
    texts = sorted({(host.translate(UPPER) + path): verdict for host, path, verdict in sorted(rules, key=lambda r: (r[2] == "block", r))}.items())
    keyed = sorted((xxhash.xxh64_intdigest(text.encode()), text.encode(), verdict == "block") for text, verdict in texts)
    arrays = {
        "digests": np.array([k[0] for k in keyed], np.uint64),
        "blocks": np.array([k[2] for k in keyed], bool),
        "ends": np.cumsum([0, *(len(k[1]) for k in keyed)]),
        "texts": np.frombuffer(b"".join(k[1] for k in keyed) or b"\0", np.uint8),
        "path_lengths": np.unique([len(path) for _, path, _ in rules] or [0]),
    }
    name, folder = uuid.uuid4().hex, work_path(spark, "urls")
    jvm = spark.sparkContext._jvm
    for part, array in arrays.items():
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-{part}.npy")
        file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        data = io.BytesIO()
        np.save(data, array)
        file.write(bytearray(data.getvalue()))
        file.close()
        spark.sparkContext.addFile(path.toString())
    return name


class Rules:
    """The published rules, mapped into this process's memory."""

    def __init__(self, name: str):
        self.digests, self.blocks, self.ends, self.texts, self.path_lengths = (
            np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in ("digests", "blocks", "ends", "texts", "path_lengths")
        )

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str, bool] | None]:
        """For each ``(host, path)`` the longest rule that fits, and whether it blocks; of equal ones, the longer host's."""
        asked, owner = [], []
        for number, (host, path) in enumerate(urls):
            domains = [host[at:] for at in (0, *(m.end() for m in re.finditer(r"\.", host)))]
            for domain in domains if host else ():
                for length in self.path_lengths:
                    if length <= len(path):
                        asked.append(domain + path[:length])
                        owner.append(number)
        best: list[tuple[str, bool] | None] = [None] * len(urls)
        digests = np.fromiter((xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) for text in asked), np.uint64, len(asked))
        begin, end = np.searchsorted(self.digests, digests), np.searchsorted(self.digests, digests, side="right")
        for i in np.flatnonzero(end > begin).tolist():
            for at in range(begin[i], end[i]):
                text = self.texts[self.ends[at] : self.ends[at + 1]].tobytes().decode()
                known = best[owner[i]]
                if text == asked[i] and (known is None or len(text) > len(known[0])):
                    best[owner[i]] = text, bool(self.blocks[at])
        return best


@lru_cache(maxsize=4)
def mapped_rules(name: str) -> Rules:
    return Rules(name)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``_judged``: host, path, the longest rule that fits ``url`` and its verdict.

    A rule fits its host and all subdomains if the URL's path starts with its path. URLs that no
    rule fits, null and malformed ones among them, get ``otherwise`` and a null rule. Rows are
    judged one by one, so repeated ones get the same verdict.
    """
    name = publish_rules(pages.sparkSession, rules)

    @F.arrow_udf(JUDGED)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for urls in batches:
            parts = [split_url(url.as_py()) for url in urls]
            found = mapped_rules(name).longest(parts)
            yield pa.StructArray.from_arrays([
                pa.array([host for host, _ in parts], pa.string()), pa.array([path for _, path in parts], pa.string()),
                pa.array([rule and rule[0] for rule in found], pa.string()),
                pa.array([otherwise if rule is None else "block" if rule[1] else "allow" for rule in found], pa.string()),
            ], ["host", "path", "rule", "verdict"])

    return pages.withColumn("_judged", judge("url"))


#: Host, path and verdict: where the crawl may read and where not.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark, folder: str) -> DataFrame:
    """The verdict of the crawl rules on every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "_judged.*")
