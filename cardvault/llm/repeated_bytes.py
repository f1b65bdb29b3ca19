"""Remove every passage of a given length in bytes that stands anywhere else.

A suffix array of all texts would show repeats as neighbours: the suffixes that
begin with the same ``length`` bytes stand together, and the previous and next
smaller position there tell whether a place has an earlier match (its longest
previous factor) or any other. No machine could hold that array, so the suffixes
are dealt out by content and sorted only as far as their first ``length`` bytes:

1. Each possible start of a passage belongs to an anchor, the ``GRAM`` bytes of
   least hash within the passage. Equal passages have equal anchors, and the
   starts with one anchor form a stretch.
2. Stretches are counted by the hash of all bytes they reach. One that occurs
   twice is repeated as a whole, which settles copied texts without looking
   closer. A stretch whose anchor no other stretch has can't repeat.
3. What is left are stretches that agree in part, at the edges of passages. Their
   suffixes are sorted in the task that has their anchor. Anchors that very many
   stretches share are not gathered: their suffixes are counted one by one by
   Spark, over all tasks.

Equality is judged by 64-bit hashes of the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.arrays import SpanHashes, mix, signed, slices, utf8
from cardvault.llm.columns import add_column, free_name, map_batches
from cardvault.session import scratch_dir

# An anchor's part of the passage length, and the number of stretches from which an anchor isn't gathered.
GRAM_SHARE, CROWD = 0.5, 1000
TRIMMED = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"
# Bytes of text that are looked at together.
WINDOW = 1 << 20
# Suffixes sorted at once.
_AT_ONCE = 1 << 21


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from running minima of blocks in both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _stretches(documents: DataFrame, length: int) -> DataFrame:
    """Stretches of starts with one anchor: place in the text, number of starts, hashes of anchor and all bytes."""
    gram = max(1, int(length * GRAM_SHARE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            data, offsets = utf8(piece.column("text"))
            # A long text is read window by window. A window's end may part a stretch, so that it is looked at more closely.
            for low in range(0, len(data) - length + 1, WINDOW):
                part = data[low:low + WINDOW + length - 1]
                count = len(part) - length + 1
                hashes, at = SpanHashes(part), np.arange(len(part) - gram + 1)
                grams = hashes(at, at + gram)
                # The upper half of a hash with the place below it: the least value also tells its place.
                least = sliding_least((grams & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64), length - gram + 1)
                anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
                text = np.repeat(np.arange(piece.num_rows), np.diff(np.clip(offsets, low, low + count)))
                inside = at[:count] + (low + length) <= offsets[text + 1]
                new = np.ones(count, bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], count)
                begin, end = begin[inside[begin]], end[inside[begin]]
                anchors = grams[anchor[begin]]
                # Stretches are alike only if their anchor lies at the same distance.
                reach = mix(hashes(begin, end - 1 + length) + mix(anchors) + (anchor[begin] - begin).astype(np.uint64))
                owner = pa.array(text[begin])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(owner), piece.column("row").take(owner), pa.array(begin + low - offsets[text[begin]]),
                     pa.array(end - begin), signed(anchors), signed(reach)], names=["doc_id", "row", "start", "starts", "anchor", "reach"])

    return map_batches(documents, run, "doc_id bigint, row bigint, start bigint, starts bigint, anchor bigint, reach bigint")


def _passage_hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The hashes of the passages that start at the given places, found window by window."""
    out, windows = np.empty(len(at), np.uint64), at // WINDOW
    for window in np.unique(windows):
        some, low = windows == window, window * WINDOW
        out[some] = SpanHashes(data[low:low + WINDOW + length - 1])(at[some] - low, at[some] - low + length)
    return out


def _suffixes(documents: DataFrame, length: int) -> DataFrame:
    """The hashes of all passages that start in the listed stretches of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            data, offsets = utf8(piece.column("text"))
            lists = piece.column("stretches")
            parts = lists.flatten()
            owner = np.repeat(np.arange(piece.num_rows), lists.value_lengths().to_numpy())
            begin = offsets[owner] + parts.field("start").to_numpy()
            sizes = parts.field("starts").to_numpy()
            order = np.argsort(begin, kind="stable")
            # Stretches with about a window of starts in all are looked at together.
            for some in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // WINDOW)) + 1):
                own = sizes[some]
                ends = np.concatenate([[0], np.cumsum(own)])
                at = np.repeat(begin[some] - ends[:-1], own) + np.arange(ends[-1])
                suffixes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), signed(_passage_hashes(data, at, length)))
                taken, rows = parts.take(pa.array(some)), pa.array(owner[some])
                yield pa.RecordBatch.from_arrays(
                    [taken.field("reach"), taken.field("anchor"), taken.field("crowded"), piece.column("doc_id").take(rows),
                     piece.column("row").take(rows), taken.field("start"), suffixes],
                    names=["reach", "anchor", "crowded", "doc_id", "row", "start", "suffixes"])

    return map_batches(
        documents, run, "reach bigint, anchor bigint, crowded boolean, doc_id bigint, row bigint, start bigint, suffixes array<bigint>")


def _sorted_matches(suffixes: DataFrame, keep_first: bool) -> DataFrame:
    """``reach`` and the offsets of its suffixes that match another, or an earlier one, found by sorting."""
    def matches(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        sizes = table["suffixes"].combine_chunks().value_lengths().to_numpy()
        values = table["suffixes"].combine_chunks().flatten().to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Rows come in order of document and start, so the position in the table is the position in the corpus.
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        found = np.zeros(len(values), bool)
        found[order[1:]] = same  # the previous smaller position matches
        if not keep_first:
            found[order[:-1]] |= same
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner[found], minlength=len(sizes)))])
        return pa.RecordBatch.from_arrays([table["reach"].combine_chunks(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(offset[found]))],
                                          names=["reach", "matched"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(len(b.column("suffixes").flatten()) for b in waiting) >= _AT_ONCE:
                # All stretches of the last anchor may not have come yet.
                table = pa.Table.from_batches(waiting)
                anchors = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield matches(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
        if waiting:
            yield matches(pa.Table.from_batches(waiting))

    ordered = suffixes.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "row", "start")
    return ordered.select("reach", "anchor", "suffixes").mapInArrow(run, "reach bigint, matched array<bigint>")


def _counted_matches(suffixes: DataFrame, keep_first: bool, folder: str) -> DataFrame:
    """The same for anchors of very many stretches, by counting each suffix over all tasks."""
    place = F.struct("doc_id", "row", F.col("start") + F.col("offset"))
    single = suffixes.select("reach", "doc_id", "row", "start", F.posexplode("suffixes").alias("offset", "suffix")).withColumn("place", place)
    (single.groupBy("suffix").agg(F.count("*").alias("n"), F.min("place").alias("first")).filter("n > 1").drop("n")
     .write.parquet(f"{folder}/counted"))
    again = single.join(suffixes.sparkSession.read.parquet(f"{folder}/counted"), "suffix")
    if keep_first:
        again = again.filter("place != first")
    return again.groupBy("reach").agg(F.collect_list(F.col("offset").cast("long")).alias("matched"))


def trim_repeated_passages(documents: DataFrame, *, length: int = 400, keep_first: bool = True, doc_id: str = "doc_id",
                           text: str = "text", into: str = "trimmed", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document without the bytes of repeated passages, in the struct column ``into``.

    A passage is any string of ``length`` bytes of a text's UTF-8 form; it never
    reaches into another text. With ``keep_first`` the first copy stays, in order
    of integer id, then place; without, all copies go. Repeats are judged on
    the texts as given. The struct has the bytes kept (a cut may part a
    character), the numbers of bytes and of bytes removed, and the number of
    unbroken removed spans. Null and empty texts are empty. Repeated rows are
    copies of each other, and with ``keep_first`` all of them are treated like
    the first. A column called ``into`` is replaced.
    """
    spark, folder = documents.sparkSession, scratch_dir(documents.sparkSession, "repeats")
    row, marks = free_name(documents, "row"), free_name(documents, "marks")
    source = documents.drop(into).withColumn(row, F.xxhash64(F.col(doc_id).cast("long"), text))
    plain = source.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(row).alias("row"), F.col(text).alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    stretches = stored(_stretches(plain, length), "stretches")
    kinds = stored(stretches.groupBy("reach", "anchor", "starts").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "start")).alias("first")), "kinds")
    shared = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "anchors")
    unsettled = (kinds.join(shared, "anchor")
                 .select(F.col("first.row").alias("row"), F.struct("reach", "anchor", "starts", "first.start", (F.col("kinds") > CROWD).alias("crowded")).alias("stretch"))
                 .groupBy("row").agg(F.collect_list("stretch").alias("stretches")))
    suffixes = stored(_suffixes(plain.join(unsettled, "row"), length), "suffixes")
    matches = stored(_sorted_matches(suffixes.filter("not crowded"), keep_first).union(
        _counted_matches(suffixes.filter("crowded"), keep_first, folder)).filter("size(matched) > 0"), "matches")

    repeated = stored(kinds.join(matches, "reach", "left").filter("n > 1 or matched is not null").select("reach", "first", "n", "matched"), "repeated")
    is_first = (F.col("row") == F.col("first.row")) & (F.col("start") == F.col("first.start"))
    partly = is_first if keep_first else F.col("n") == 1
    # Copies of a row share its marks, so each is taken once.
    found = (stretches.select("row", "start", "starts", "reach").join(repeated, "reach")
             .select("row", F.struct("start", "starts", F.when(partly, F.coalesce("matched", F.array().cast("array<bigint>"))).alias("matched")).alias("mark"))
             .groupBy(F.col("row").alias(row)).agg(F.collect_set("mark").alias(marks)))

    def make():
        def judge(piece: pa.RecordBatch) -> pa.Array:
            data, offsets = utf8(piece.column(text))
            begin, end = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for at, marked in zip(offsets, piece.column(marks)):
                if marked.is_valid:
                    parts = marked.values
                    whole = parts.field("matched").is_null().to_numpy(zero_copy_only=False)
                    start, starts = at + parts.field("start").to_numpy(), parts.field("starts").to_numpy()
                    sizes = parts.field("matched").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                    single = np.repeat(start, sizes) + parts.field("matched").flatten().to_numpy()
                    begin += [start[whole], single]
                    end += [(start + starts - 1)[whole] + length, single + length]
            return _without(data, offsets, np.concatenate(begin), np.concatenate(end))

        return judge

    marked = source.join(found, row, "left").drop(row)
    return add_column(marked, text, into, TRIMMED, make, [c for c in (keep or documents.columns) if c != into])


def _without(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """What is left of texts without the given places, which may overlap, with the counts of ``TRIMMED``."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    owner = np.searchsorted(offsets, begin, "right") - 1
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] > reach[:-1]) | (owner[1:] != owner[:-1])
    opens, closes = begin[new], reach[np.append(new[1:], True)] if len(begin) else reach
    owner, rows = owner[new], len(offsets) - 1
    removed = np.bincount(owner, closes - opens, minlength=rows).astype(np.int64)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[opens] += 1
    edges[closes] -= 1
    left = offsets - np.concatenate([[0], np.cumsum(removed)])
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), rows, [None, pa.py_buffer(left), pa.py_buffer(data[np.cumsum(edges[:-1], dtype=np.int8) == 0])])
    return pa.StructArray.from_arrays([kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(removed), pa.array(np.bincount(owner, minlength=rows))],
                                      names=["kept", "n_bytes", "n_removed", "n_spans"])


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much of it stands in 400-byte passages found elsewhere too, and a digest of the rest."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    trimmed = trim_repeated_passages(documents, keep_first=False, keep=["doc_id"])
    return trimmed.select("doc_id", "trimmed.n_bytes", "trimmed.n_removed", "trimmed.n_spans",
                          F.sha2("trimmed.kept", 256).alias("kept_sha256"))
