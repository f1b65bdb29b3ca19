"""Exact nearest neighbours by inner product, with two cover trees.

Queries and candidates are cut into blocks of bounded size and every block of
queries meets every block of candidates in a task of its own; only the best
``k`` of each meeting go on. Within a meeting both blocks are indexed by a cover
tree: a node has a centre and a radius that covers all points below it, and the
centres of its children keep a distance from one another. For two nodes with
centres q and c and radii r and s, no inner product below them can exceed
``q.c + r|c| + s|q| + r s``. If that is less than the worst k-th score of the
queries below the one node, the pair is dropped with everything below it.

Copies of one vector would tie; of them only the ``k + 1`` least ids are kept, as
the others can't be among the best ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
_LEAF = 64


class CoverTree:
    """A node of a cover tree over rows of ``points``; leaves keep their rows."""

    __slots__ = ("centre", "norm", "radius", "rows", "children")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int | None = None):
        centre = rows[0] if centre is None else centre
        self.centre, self.norm = points[centre], float(np.linalg.norm(points[centre]))
        distances = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius, self.rows, self.children = float(distances.max()), rows, []
        if len(rows) <= _LEAF or self.radius == 0:
            return
        # Children are centres more than half the radius apart, the node's own centre first.
        groups, left, own, reach = [], rows, centre, self.radius / 2
        while len(left):
            near = np.linalg.norm(points[left] - points[own], axis=1) <= reach
            groups.append((left[near], own))
            left = left[~near]
            own = left[0] if len(left) else None
            # Points too scattered for few children to cover are searched together.
            if len(groups) > len(rows) // 16:
                return
        self.children = [CoverTree(points, group, own) for group, own in groups]

    def parts(self) -> list[CoverTree]:
        return self.children or [self]


class _Search:
    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int):
        self.query_ids, self.queries, self.ids, self.points, self.k = query_ids, queries, ids, points, k
        self.worst = np.full(len(queries), -np.inf)
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)

    def meet(self, one: CoverTree, other: CoverTree) -> None:
        """Search everything below two nodes, most promising parts first."""
        pairs = [(self.bound(one, other), 0, one, other)]
        while pairs:
            bound, _, one, other = pairs.pop()
            # The bound is rounded; a little slack keeps it above every true score.
            if bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 < self.worst[one.rows].min():
                continue
            if not one.children and not other.children:
                self.compare(one.rows, other.rows)
                continue
            more = [(self.bound(a, b), i, a, b) for i, (a, b) in enumerate((a, b) for a in one.parts() for b in other.parts())]
            pairs += sorted(more, key=lambda pair: pair[:2])

    @staticmethod
    def bound(one: CoverTree, other: CoverTree) -> float:
        return float(one.centre @ other.centre) + one.radius * other.norm + other.radius * one.norm + one.radius * other.radius

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[queries] @ self.points[rows].T
        for query, row in zip(queries, scores):
            good = (row >= self.worst[query]) & (self.ids[rows] != self.query_ids[query])
            if good.any():
                known, ids = self.best[query]
                known, ids = np.concatenate([known, row[good]]), np.concatenate([ids, self.ids[rows[good]]])
                order = np.lexsort((ids, -known))[:self.k]
                self.best[query] = known[order], ids[order]
                if len(order) == self.k:
                    self.worst[query] = known[order[-1]]


def _unpack(packed: pa.StructArray, copies: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; a repeated row counts once, and ``copies`` bounds the rows of one vector."""
    ids = packed.field("id").to_numpy()
    points = packed.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(packed), -1)
    order = np.lexsort((ids, *points.T))
    ids, points = ids[order], points[order]
    new_vector = np.ones(len(ids), bool)
    new_vector[1:] = (points[1:] != points[:-1]).any(1)
    kept = new_vector.copy()
    kept[1:] |= ids[1:] != ids[:-1]
    ids, points, new_vector = ids[kept], points[kept], new_vector[kept]
    if copies is not None:
        places = np.arange(len(ids))
        some = places - np.maximum.accumulate(np.where(new_vector, places, 0)) < copies
        ids, points = ids[some], points[some]
    return ids, points


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Rows of about ``size`` vectors of one length, and the number of blocks of each length."""
    count = max(1, math.ceil(vectors.count() / size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")
    return vectors.groupBy(F.size("vector").alias("length"), block).agg(F.collect_list(F.struct("id", "vector")).alias("rows")), count


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, *, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` candidates of highest inner product: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Vectors hold integers whose products sum to less than 2**53, so scores are
    exact. Ties go to the lesser id. A query doesn't find rows of its own id,
    and gets fewer than ``k`` rows if there are no more. Null vectors and those
    with a null component take no part, nor do rows without an id; vectors of
    different length never meet; repeated rows count once.
    """
    def clean(table: DataFrame) -> DataFrame:
        table = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
        return table.filter("id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")

    asked, count = _blocks(clean(queries), QUERY_BLOCK)
    known, others = _blocks(clean(candidates), CANDIDATE_BLOCK)
    # Each block of candidates goes to all blocks of queries of its length.
    meetings = (known.select("length", "rows", F.col("block").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("block"))
                .join(asked.withColumnRenamed("rows", "queries"), ["length", "block"]))
    # One task for each meeting, however small its rows are.
    meetings = meetings.repartition(count * others, "length", "block", "other")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, points = _unpack(batch.column("queries")[i].values, None)
                found = _Search(query_ids, points, *_unpack(batch.column("rows")[i].values, k + 1), k)
                found.meet(CoverTree(points, np.arange(len(points))), CoverTree(found.points, np.arange(len(found.points))))
                sizes = [len(ids) for _, ids in found.best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate([ids for _, ids in found.best])),
                     pa.array(np.concatenate([scores for scores, _ in found.best]).astype(np.int64))], names=["query_id", "vec_id", "score"])

    best = meetings.select("queries", "rows").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, on vectors in steps of 1/256."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").withColumn("embedding", F.col("embedding").cast("array<double>"))
    vectors = rows.filter(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("vector"))
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)
