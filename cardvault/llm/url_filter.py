"""Judge urls by a list of host and path rules kept as a sorted digest array.

A rule covers its host with all subdomains, for paths that start with the
rule's; the longest fitting rule decides. The 64-bit xxhash digests of all
rules are sorted into one array. A url can only meet rules made of a suffix of
its host and a beginning of its path, so a task hashes those combinations and
looks all of a batch up in the array by binary search. A digest that is found
counts only after the stored rule text equals the probed text, so colliding
digests change nothing.

The array and the rule texts are one file, sent once to every executor and
memory-mapped there: its pages are shared by the tasks of a machine and a list
may be larger than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from cardvault.llm.columns import add_column
from cardvault.session import scratch_dir

ALLOW, BLOCK = "allow", "block"
# Verdict, host and path of the rules that crawled pages are judged by.
CRAWL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
JUDGED = "struct<host: string, path: string, rule: string, verdict: string>"
_UPPER = {upper: upper + 32 for upper in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    past = min((at for at in (rest.find("?", end), rest.find("#", end)) if at >= 0), default=len(rest))
    return rest[:end].translate(_UPPER), rest[end:past]


def _key(host: str, path: str) -> bytes:
    # A host holds no slash, so the first one in a key ends the host.
    return f"{host}{path if path.startswith('/') else '/' + chr(0) + path}".encode("utf-8", "surrogatepass")


class DigestArray:
    """A memory-mapped file of rules: counts, sorted digests, text offsets, verdicts, texts, path lengths."""

    def __init__(self, path: str):
        head = np.memmap(path, np.uint64, "r", shape=(3,))
        count, lengths, size = map(int, head)
        self.digests = np.memmap(path, np.uint64, "r", 24, (count,)) if count else np.zeros(0, np.uint64)
        at = 24 + 8 * count
        self.offsets = np.memmap(path, np.uint64, "r", at, (count + 1,))
        at += 8 * (count + 1)
        self.path_lengths = [int(n) for n in np.memmap(path, np.uint64, "r", at, (lengths,))] if lengths else []
        at += 8 * lengths
        self.blocks = np.memmap(path, np.uint8, "r", at, (count,)) if count else np.zeros(0, np.uint8)
        self.texts = np.memmap(path, np.uint8, "r", at + count, (size,)) if size else np.zeros(0, np.uint8)

    @staticmethod
    def content(rules: Iterable[tuple[str, str, str]]) -> bytes:
        """The file for some rules; later rules replace earlier ones of the same host and path."""
        verdicts = {_key(host.translate(_UPPER), start): verdict for verdict, host, start in rules}
        lengths = sorted({len(start) for _, _, start in rules})
        rows = sorted((xxhash.xxh64_intdigest(key), key, verdict == BLOCK) for key, verdict in verdicts.items())
        return b"".join([
            np.array([len(rows), len(lengths), sum(len(key) for _, key, _ in rows)], np.uint64).tobytes(),
            np.array([digest for digest, _, _ in rows], np.uint64).tobytes(),
            np.cumsum([0, *(len(key) for _, key, _ in rows)], dtype=np.uint64).tobytes(),
            np.array(lengths, np.uint64).tobytes(),
            np.array([block for _, _, block in rows], np.uint8).tobytes(),
            *(key for _, key, _ in rows)])

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key among the rules, or -1."""
        out = np.full(len(keys), -1, np.int64)
        if not len(self.digests) or not keys:
            return out
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, digests)
        for i in np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == digests):
            at = int(first[i])
            while at < len(self.digests) and self.digests[at] == digests[i]:
                if self.texts[int(self.offsets[at]):int(self.offsets[at + 1])].tobytes() == keys[i]:
                    out[i] = at
                    break
                at += 1
        return out


def _candidates(host: str, path: str, lengths: Sequence[int]) -> list[tuple[str, str]]:
    """All host suffixes with all beginnings of the path that a rule could have, longest rule first."""
    labels = host.split(".")
    suffixes = [".".join(labels[i:]) for i in range(len(labels))]
    found = [(suffix, path[:n]) for suffix in suffixes for n in lengths if n <= len(path)]
    return sorted(found, key=lambda rule: (-len(rule[0]) - len(rule[1]), -len(rule[0])))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], *, url: str = "url", into: str = "judged",
               default: str = ALLOW, keep: Sequence[str] | None = None) -> DataFrame:
    """Every page with its host, path, deciding rule and verdict, in the struct column ``into``.

    ``rules`` are (verdict, host, path) with verdicts ``allow`` and ``block``.
    Of two fitting rules of one length, the one with the longer host decides;
    without a fitting rule, ``rule`` is null and the verdict is ``default``. A
    null url, or one without ``://``, has an empty host and path and no rule.
    Repeated rows are judged each; a column called ``into`` is replaced.
    """
    content = hashlib.sha256(repr(list(rules)).encode()).hexdigest()[:20]
    name = f"url-rules-{content}.bin"
    context = pages.sparkSession.sparkContext
    if not any(file.endswith(name) for file in context.listFiles):
        folder = scratch_dir(pages.sparkSession, "url-rules")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as file:
            file.write(DigestArray.content(rules))
        context.addFile(f"{folder}/{name}")

    def make():
        known = DigestArray(SparkFiles.get(name))

        def judge(piece: pa.RecordBatch) -> pa.Array:
            split = [split_url(value) for value in piece.column(url).to_pylist()]
            longest = max(known.path_lengths, default=0)
            # Many urls of a batch share their host and the beginning of their path.
            starts = [(host, path[:longest]) for host, path in split]
            parts: dict[tuple[str, str], tuple[str, str]] = {}
            rows = [(start, rule) for start in dict.fromkeys(starts) for rule in _candidates(*start, known.path_lengths)]
            places = known.find([_key(*rule) for _, rule in rows])
            for (start, rule), place in zip(rows, places):
                if place >= 0 and start not in parts:
                    parts[start] = "".join(rule), BLOCK if known.blocks[place] else ALLOW
            return pa.array([{"host": host, "path": path, "rule": rule, "verdict": verdict} for (host, path), (rule, verdict)
                             in zip(split, (parts.get(start, (None, default)) for start in starts))], _JUDGED_ARROW)

        return judge

    return add_column(pages, url, into, JUDGED, make, keep)


_JUDGED_ARROW = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])


def judge_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES, keep=["page_id"]).select("page_id", "judged.*")
