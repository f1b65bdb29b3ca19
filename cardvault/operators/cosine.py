"""Nearest neighbours by cosine similarity over an index of cells.

Vectors become directions of length one. Equal directions are searched once and
stand in the index with few ids, so any number of copies of one picture costs no
more than one. Directions are dealt to cells by their nearest centre. A search
visits the cells whose centres are nearest to it; how many, is measured: for a
sample of searches the true neighbours are found among all directions, and enough
cells are visited to hold the wanted share of them. Grouped vectors need few cells,
and vectors without any grouping need most of them.

Searches and directions are dealt to a fixed number of blocks, whatever their cells,
and each two blocks meet in one task. So every direction is copied equally often,
however many there are and however many cells a search visits; the cells only save
comparisons within a meeting. Blocks are of bounded size: where the fixed number would
make them too large there are more, and copies grow with the table from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cardvault.session import scratch_dir

FLAT = 1000  # so few directions of one length are a single cell
MAX_CELLS = 1024  # per length of vectors; with the centres, bounds what each task is sent
SAMPLED_SEARCHES = 200
TRAINING_PER_CELL = 32
BLOCKS = 12  # for the searches and for the others of one length, unless it has a single cell
BLOCK_NUMBERS = 1 << 23  # components in a block at most, 64 MB
AT_ONCE = 1 << 23  # similarities held at once
SEARCHES_AT_ONCE = 64  # they visit all cells that any of them visits
STRIPS = 1024
UNIT = 1e9  # directions are stored in whole billionths, which take half the room
_FOUND = "search bigint, id bigint, similarity double"


def directions(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``direction`` of all usable vectors: length one, in billionths, so that multiples of a vector are equal.

    Null and empty vectors, those of zeros, and those with a null or non-finite component are left out.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(
        "id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)")
    # Dividing by the greatest component first keeps the squares in range.
    scaled = rows.withColumn("v", F.expr("transform(v, x -> x / greatest(array_max(v), -array_min(v)))"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.withColumn("norm", length).select("id", F.expr(f"transform(v, x -> cast(round(round(x / norm, 9) * {UNIT:.0f}D) as int))").alias("direction"))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) / UNIT


def _fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centres of spherical k-means after a few passes over the sample."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:cells]]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _spread(column: str, salt: str) -> Column:
    """A number from 0 to 1 that depends on a value only."""
    return F.pmod(F.xxhash64(F.lit(salt), column), F.lit(1 << 30)) / float(1 << 30)


def _centres(known: DataFrame) -> dict[int, np.ndarray]:
    """Centres for each length that has more than a single cell, fitted to a bounded sample of its directions."""
    counts = {row.length: row["count"] for row in known.groupBy(F.size("direction").alias("length")).count().filter(F.col("count") > FLAT).collect()}
    centres = {}
    for length, count in counts.items():
        cells = min(MAX_CELLS, int(count ** 0.5))
        share = TRAINING_PER_CELL * cells / count
        sample = known.filter((F.size("direction") == length) & (_spread("id", "centre") < share)).select("id", "direction").toArrow().sort_by("id")
        centres[length] = _fit_centres(_matrix(sample["direction"].combine_chunks()), cells)
    return centres


def _cells_by_distance(direction: np.ndarray, centres: np.ndarray | None) -> np.ndarray:
    """All cells, nearest first, for each direction."""
    if centres is None:
        return np.zeros((len(direction), 1), np.int64)
    return np.argsort(-(direction @ centres.T), axis=1, kind="stable")


def _visit(rows: DataFrame, centres: dict[int, np.ndarray], visits: dict[int, int]) -> DataFrame:
    """Rows with ``cells``: the nearest cells of each, one where ``visits`` names no number for its length."""
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, found = batch["direction"], [None] * batch.num_rows
            lengths = np.diff(vectors.offsets.to_numpy())
            for length in np.unique(lengths):
                places = np.flatnonzero(lengths == length)
                cells = _cells_by_distance(_matrix(vectors.take(pa.array(places))), shared.value.get(int(length)))
                for place, near in zip(places, cells[:, :visits.get(int(length), 1)]):
                    found[place] = near
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    return rows.mapInArrow(assign, StructType([*rows.schema, StructField("cells", ArrayType(LongType()))]))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar rows of each search, the lesser id first among equals; tasks drop the others before the shuffle."""
    order = Window.partitionBy("search").orderBy(F.desc("similarity"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _nearest(searches: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of the others for each search: places of the searches, ids and similarities."""
    similarity = searches @ others.T
    # The k-th highest maximum of strips is at most the k-th highest similarity, and found without sorting all.
    width = max(1, len(others) // STRIPS)
    strips = len(others) // width
    least = np.full(len(searches), -np.inf)
    if strips > k:
        highest = similarity[:, :width * strips].reshape(len(searches), width, strips).max(1)
        least = np.partition(highest, strips - k, axis=1)[:, strips - k]
    search, place = np.nonzero(similarity >= least[:, None] - 1 / UNIT)
    found, near = ids[place], np.round(similarity[search, place], 9).clip(-1, 1)
    order = np.lexsort((found, -near, search))
    search = search[order]
    best = np.arange(len(search)) - np.searchsorted(search, search) < k
    return search[best], found[order][best], near[order][best]


def _compare(k: int, cells: Broadcast[dict[int, tuple[np.ndarray, int]]]):
    """A function for the meeting of two blocks: the ``k`` best candidates of each search among the block's."""
    def compare(searches: pa.Table, others: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(searches) and len(others):
            # Searches of one cell visit much the same cells.
            searches = searches.sort_by("cell")
            names, asked = searches["id"].to_numpy(), _matrix(searches["direction"].combine_chunks())
            ids, points, cell = others["id"].to_numpy(), _matrix(others["direction"].combine_chunks()), others["cell"].to_numpy()
            centres, visits = cells.value.get(points.shape[1], (None, 0))
            step = max(1, min(SEARCHES_AT_ONCE, AT_ONCE // len(ids)))
            for low in range(0, len(asked), step):
                some, near, near_ids = asked[low:low + step], points, ids
                if centres is not None:
                    visited = np.zeros(len(centres), bool)
                    visited[_cells_by_distance(some, centres)[:, :visits]] = True
                    near, near_ids = points[visited[cell]], ids[visited[cell]]
                if len(near):
                    search, other, similarity = _nearest(some, near, near_ids, k)
                    found.append((names[low + search], other, similarity))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["search", "id", "similarity"])

    return compare


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """The number of blocks for each length of directions."""
    fixed = F.when(F.count("*") > FLAT, BLOCKS).otherwise(1)
    return rows.groupBy("length").agg(F.greatest(fixed, F.ceil(F.count("*") * F.col("length") / BLOCK_NUMBERS)).alias(name))


def _search(searches: DataFrame, others: DataFrame, k: int, cells: dict[int, tuple[np.ndarray, int]]) -> DataFrame:
    """The ``k`` best of ``others`` for each search.

    ``cells`` has the centres and the number of cells to visit for some lengths; all directions of other lengths are compared.
    """
    searches, others = (rows.select("id", "direction", "cell", F.size("direction").alias("length")) for rows in (searches, others))
    # One row for each length.
    blocks = F.broadcast(_blocks(searches, "search_blocks").join(_blocks(others, "other_blocks"), "length"))
    meeting = ["length", "search_block", "other_block"]

    def dealt(rows: DataFrame, own: str, met: str) -> DataFrame:
        return rows.join(blocks, "length").select(
            # New columns, as both sides may come from one table.
            *(F.col(name).alias(name) for name in ("id", "direction", "cell", "length")), F.pmod(F.xxhash64("id"), F.col(f"{own}s")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{met}s") - 1)).alias(met)).groupBy(meeting)

    meetings = dealt(searches, "search_block", "other_block").cogroup(dealt(others, "other_block", "search_block"))
    return _best(meetings.applyInArrow(_compare(k, others.sparkSession.sparkContext.broadcast(cells)), _FOUND), k)


def _visits(known: DataFrame, placed: DataFrame, centres: dict[int, np.ndarray], k: int, recall: float) -> dict[int, int]:
    """How many cells a search has to visit for the wanted share of its true neighbours, by length, measured on a sample."""
    visits = {}
    for length, middle in centres.items():
        same = placed.filter(F.size("direction") == length)
        some = known.filter(F.size("direction") == length).orderBy(F.xxhash64(F.lit("search"), "id"), "id").limit(SAMPLED_SEARCHES)
        true = _search(some.withColumn("cell", F.lit(0)), same, k, {})
        near = _visit(some, {length: middle}, {length: len(middle)}).select(F.col("id").alias("search"), "cells")
        place = F.array_position("cells", F.col("cell")).alias("place")
        places = true.join(same.select("id", "cell"), "id").join(near, "search").groupBy(place).count().orderBy("place").collect()
        wanted, seen = recall * sum(row["count"] for row in places), 0
        for row in places:
            seen += row["count"]
            visits[length] = row.place
            if seen >= wanted:
                break
    return visits


def similar_vectors(vectors: DataFrame, k: int, *, vec_id: str = "vec_id", vector: str = "embedding", recall: float = 0.98) -> DataFrame:
    """Each vector's ``k`` most similar others of the same length: ``id``, ``neighbor_id`` and their cosine ``similarity``.

    About ``recall`` of the true neighbours are found, all of them where a length
    has at most ``FLAT`` different directions. Equal similarities (to nine places)
    go to the lesser id. Ids are unique. Intermediate tables are written to the
    session's shared checkpoint folder.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "similar-vectors")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.parquet(f"{folder}/{name}.parquet")

    rows = stored(directions(vectors, vec_id, vector), "direction")
    # A search may find itself, so k + 1 ids of each direction are enough for all that share it.
    copy = F.row_number().over(Window.partitionBy("direction").orderBy("id"))
    index = stored(rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1), "index")
    known = index.filter("copy = 1")
    centres = _centres(known)
    placed = stored(_visit(index, centres, {}).select("id", "direction", "copy", F.col("cells")[0].alias("cell")), "placed")
    visits = _visits(known, placed, centres, k + 1, recall)
    # Where a search would visit half of the cells or more, choosing them saves nothing.
    cells = {length: (centres[length], count) for length, count in visits.items() if 2 * count < len(centres[length])}
    lists = _search(placed.filter("copy = 1"), placed, k + 1, cells).groupBy(F.col("search").alias("first_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("neighbor_id"), "similarity"))).alias("near"))
    found = known.select(F.col("id").alias("first_id"), "direction").join(lists, "first_id")
    others = F.slice(F.filter("near", lambda other: other.neighbor_id != F.col("id")), 1, k)
    return rows.join(found, "direction").select("id", F.explode(others).alias("other")).select("id", "other.neighbor_id", "other.similarity")
