"""Find passages of benchmark items in documents with a prefix-filtered set join.

An item is cut into windows of ``window`` consecutive words; an item of fewer
words is one window. A window occurs in a document if the document has the
same words in a row. Testing every window at every position would cost far too
much, so each window is seen as the set of its word shingles, ordered from the
rarest to the most common over all documents. Since all shingles of a window
must be present, the necessary prefix of that order is its rarest shingle
alone: only where a document has that shingle is the window a candidate. The
shingle's place in the window says where the window would have to start; it
must fit into the document (length and position), and then all its words are
compared.

Documents are read twice and never shuffled: once to count the items'
shingles, once to find windows. The items travel to the tasks in blocks of
bounded size, however many there are. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.arrays import SpanHashes, lower_ascii, run_hashes, slices, utf8, word_spans
from cardvault.llm.columns import add_column, map_batches

# Items are sent to the tasks in blocks of about this many bytes of text.
ITEM_BLOCK_BYTES = 2 << 20
FOUND = "struct<n_words: bigint, n_hit: bigint, hits: array<struct<first: bigint, past: bigint>>, item_ids: array<string>>"

# Digits, letters and every byte of a character outside ASCII.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin."""
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD_BYTES)
    return SpanHashes(data)(starts, ends), first


@dataclass
class Windows:
    """The distinct windows of a block of items, as equally long word rows filled up with zeros."""

    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    shingle: int

    @classmethod
    def of(cls, ids: Sequence[str | None], texts: Sequence[str | None], window: int, shingle: int) -> Windows:
        words, first = _words(pa.array(texts, pa.string()))
        found: dict[bytes, set[str]] = {}
        for item, start, end in zip(ids, first[:-1], first[1:]):
            size = min(window, end - start)
            for at in range(start, end - size + 1) if size else ():
                found.setdefault(words[at:at + size].tobytes(), set()).update([] if item is None else [item])
        rows = np.zeros((len(found), window), np.uint64)
        lengths = np.array([len(key) // 8 for key in found], np.int64)
        for row, key in zip(rows, found):
            row[:len(key) // 8] = np.frombuffer(key, np.uint64)
        return cls(rows, lengths, [sorted(x) for x in found.values()], shingle)

    def shingles(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """By shingle width: each shingle's hash, its window and its place there.

        A window of fewer words than a shingle is one narrower shingle.
        """
        widths = np.minimum(self.lengths, self.shingle)
        out = {}
        for width in np.unique(widths):
            hashes, windows, places = [], [], []
            for w in np.flatnonzero(widths == width):
                own = run_hashes(self.words[w, :self.lengths[w]], int(width))
                hashes.append(own)
                windows.append(np.full(len(own), w))
                places.append(np.arange(len(own)))
            out[int(width)] = tuple(map(np.concatenate, (hashes, windows, places)))
        return out


def _positions(words: np.ndarray, width: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``words`` have one of the sorted ``wanted`` shingles, and which one."""
    hashes = run_hashes(words, width)
    near = np.zeros(1 << 16, bool)
    near[wanted >> np.uint64(48)] = True
    at = np.flatnonzero(near[hashes >> np.uint64(48)])
    which = np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)
    same = wanted[which] == hashes[at]
    return at[same], which[same]


def _shingle_counts(documents: DataFrame, text: str, wanted: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """How often each wanted shingle occurs in all documents; one row per shingle reaches the driver."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {width: np.zeros(len(hashes), np.int64) for width, hashes in shared.value.items()}
        for piece in slices(batches, text):
            words, _ = _words(piece.column(text))
            for width, hashes in shared.value.items():
                totals[width] += np.bincount(_positions(words, width, hashes)[1], minlength=len(hashes))
        for width, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), width, np.int32)), pa.array(seen), pa.array(total[seen])],
                                             names=["width", "place", "n"])

    counted = (map_batches(documents.select(text), count, "width int, place bigint, n bigint")
               .groupBy("width", "place").agg(F.sum("n").alias("n")))
    return {(row.width, row.place): row.n for row in counted.collect()}


def _rarest(windows: Windows, documents: DataFrame, text: str) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By shingle width: the rarest shingle of each window (sorted by hash), the window, the place."""
    shingles = windows.shingles()
    distinct = {width: np.unique(hashes) for width, (hashes, _, _) in shingles.items()}
    counts = _shingle_counts(documents, text, distinct)
    out = {}
    for width, (hashes, owners, places) in shingles.items():
        of = np.searchsorted(distinct[width], hashes)
        n = np.array([counts.get((width, int(i)), 0) for i in range(len(distinct[width]))], np.int64)[of]
        order = np.lexsort((hashes, n, owners))
        order = order[np.unique(owners[order], return_index=True)[1]]
        order = order[np.argsort(hashes[order], kind="stable")]
        out[width] = hashes[order], owners[order], places[order]
    return out


def _occurrences(words: np.ndarray, first: np.ndarray, windows: Windows, rarest: dict) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence of a window within one text."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for width, (hashes, owners, places) in rarest.items():
        distinct, group, size = np.unique(hashes, return_index=True, return_counts=True)
        at, which = _positions(words, width, distinct)
        # One candidate for each window that has this shingle as its rarest.
        repeat = size[which]
        member = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat(group[which], repeat)
        at, window = np.repeat(at, repeat) - places[member], owners[member]
        text = np.searchsorted(first, at + places[member], "right") - 1
        fits = (at >= first[text]) & (at + windows.lengths[window] <= first[text + 1])
        at, window = at[fits], window[fits]
        for i in range(windows.words.shape[1]):
            inside = windows.lengths[window] > i
            same = ~inside
            same[inside] = words[at[inside] + i] == windows.words[window[inside], i]
            at, window = at[same], window[same]
        starts.append(at)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _find(documents: DataFrame, corpus: DataFrame, text: str, into: str, windows: Windows, keep: Sequence[str] | None) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast((windows, _rarest(windows, corpus, text)))

    def make():
        known, rarest = shared.value

        def judge(piece: pa.RecordBatch) -> pa.Array:
            words, first = _words(piece.column(text))
            at, window = _occurrences(words, first, known, rarest)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + known.lengths[window], -1)
            before = piece.column(into).to_pylist() if into in piece.schema.names else [None] * piece.num_rows
            owner = np.searchsorted(first, at, "right") - 1
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(piece.num_rows + 1))
            hit = np.cumsum(edges[:-1]) > 0
            out = []
            for i, (start, end, earlier) in enumerate(zip(first[:-1], first[1:], before)):
                own, items = hit[start:end], set()
                if cuts[i] < cuts[i + 1]:
                    items.update(*(known.items[w] for w in np.unique(window[order[cuts[i]:cuts[i + 1]]])))
                if earlier:
                    items.update(earlier["item_ids"])
                    for span in earlier["hits"]:
                        own[span["first"]:span["past"]] = True
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else ()
                out.append({"n_words": end - start, "n_hit": int(own.sum()), "item_ids": sorted(items),
                            "hits": [{"first": a, "past": b} for a, b in zip(turns[::2], turns[1::2])]})
            return pa.array(out, _FOUND_ARROW)

        return judge

    return add_column(documents, text, into, FOUND, make, keep)


_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("hits", pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))), ("item_ids", pa.list_(pa.string()))])


def find_benchmark_passages(documents: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", into: str = "contamination", window: int = 10, shingle: int = 5,
                            keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with the item passages it holds, in the struct column ``into``.

    The struct has the number of words, the number of words inside an
    occurrence of a window, the unbroken runs of such words, and the sorted ids
    of the items with an occurrence. A word is a run of digits, letters and
    characters outside ASCII, compared without the case of A-Z. Null and empty
    texts have no words and no hits; null and empty items have no windows; an
    item without an id marks words but is not listed. Repeated rows are judged
    each. ``keep`` names the columns to return (by default all); a column
    called ``into`` is replaced.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BLOCK_BYTES))
    found = documents.drop(into)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block).collect()
        windows = Windows.of([r.id for r in rows], [r.words for r in rows], window, shingle)
        last = block == blocks - 1
        # Shingles are counted in the table as given, not behind the blocks before.
        found = _find(found, documents, text, into, windows, keep if last else None)
    return found


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words stand in benchmark passages, and a digest of the items concerned."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_benchmark_passages(documents, items, keep=["doc_id"])
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"))
