"""Mine hard negatives: vectors of other labels that score close to, but below, an anchor's positives.

Scores are inner products. They are searched by Fagin's threshold algorithm.
Vectors are dealt into blocks of bounded size, and a block keeps its vectors in
one sorted list for each dimension. An anchor reads all lists at once, each from
the end that its component's sign favours. Every vector met in any list is
scored in full. No vector still unmet can score more than the threshold, the
score of an imaginary vector that stands where the lists have been read to. The
search ends once the threshold lies strictly below the k-th score of every
window of scores asked for, or below the window.

Anchors first meet the blocks of their own label to find their positives, whose
scores set the windows. They then meet all blocks for the negatives. Anchors
stream past a block, so a task holds one block and never a group of unknown size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardvault.session import scratch_dir

# About how many vectors a block holds.
BLOCK = 1 << 14
# Entries read from each list in the first step; every further step reads as many as all before it.
FIRST_STEP = 8


class SortedLists:
    """The vectors of one block, with their places in ascending order of each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        # A row that is repeated counts once.
        self.ids, first = np.unique(ids, return_index=True)
        self.labels, self.points = labels[first], points[first]
        self.order = np.argsort(self.points, axis=0, kind="stable")
        self.read = self.scored = 0  # list entries read and vectors scored so far

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``, the places and scores of the ``k`` best allowed vectors in it, ties to lesser ids."""
        count, dimensions = self.points.shape
        scores, met = np.zeros(count, np.int64), np.zeros(count, bool)
        used = np.flatnonzero(anchor)
        falling = anchor[used] > 0
        depth, step = 0, FIRST_STEP
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(low)
        while not met.all():
            stop = min(count, depth + step)
            new = np.zeros(count, bool)
            new[self.order[count - stop:count - depth, used[falling]]] = True
            new[self.order[depth:stop, used[~falling]]] = True
            if not len(used):  # every vector scores 0
                new[:] = True
            new = np.flatnonzero(new & ~met)
            # Reading neighbouring rows is faster than picking most of them.
            scores[new] = (self.points @ anchor)[new] if 4 * len(new) > count else self.points[new] @ anchor
            met[new] = True
            self.read += (stop - depth) * len(used)
            self.scored += len(new)
            depth, step = stop, stop
            if depth < count:
                edge = np.where(falling, self.order[count - 1 - depth, used], self.order[depth, used])
                threshold = int(self.points[edge, used] @ anchor[used])
            else:
                threshold = -np.inf
            known = np.flatnonzero(met & allowed)
            done = True
            for i in range(len(low)):
                inside = known[(scores[known] >= low[i]) & (scores[known] <= high[i])]
                if len(inside) > k:
                    worst = -np.partition(-scores[inside], k - 1)[k - 1]
                    inside = inside[scores[inside] >= worst]
                best = inside[np.lexsort((inside, -scores[inside]))[:k]]
                found[i] = best, scores[best]
                done &= bool(threshold < low[i] or (len(best) == k and threshold < scores[best[-1]]))
            if done:
                break
        return found


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


# Gives the columns of the result for one block and a batch of anchors.
Answer = Callable[[SortedLists, pa.RecordBatch], list[pa.Array]]


def _meet(vectors: DataFrame, anchors: DataFrame, answer: Answer, schema: str, blocks: int) -> DataFrame:
    """Let anchors meet the vectors of their length, ``part`` and ``block``, in the task that has them."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting, lists = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "part", "block", "asks")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                own = batch.slice(start, stop - start)
                *here, asks = keys[start]
                if here != place:
                    place, waiting, lists = here, [], None
                if not asks:
                    waiting.append(own)
                elif waiting or lists:
                    if lists is None:
                        lists = SortedLists(*(np.concatenate([piece.column(name).to_numpy() for piece in waiting]) for name in ("id", "label")),
                                            np.concatenate([_vectors(piece) for piece in waiting]))
                        waiting = []
                    yield pa.RecordBatch.from_arrays(answer(lists, own), names=names)

    both = vectors.withColumn("asks", F.lit(0)).unionByName(anchors.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    keys = ["length", "part", "block"]
    return both.withColumn("length", F.size("vector")).repartition(blocks, *keys).sortWithinPartitions(*keys, "asks", "id").mapInArrow(run, schema)


def _best(rows: DataFrame, group: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                        vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score within a window.

    ``vectors`` holds arrays of integers, small enough that a sum of products
    stays below 2**63; those of different length never meet. Anchors are the rows for which ``is_anchor`` holds. An
    anchor's positives are the other rows of its label with the highest scores.
    The window of a positive goes from the first to the second of ``percent``
    of its score, ends included. Higher scores come first, ties by lesser id,
    and fewer rows than asked for are returned if there are no more.

    The result has ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id or a label,
    and null or empty vectors or those with a null component, take no part.
    Repeated rows count once. Other columns may have any names.
    """
    spark, folder = vectors.sparkSession, scratch_dir(vectors.sparkSession, "negatives")
    vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector"),
                   F.coalesce(is_anchor, F.lit(False)).alias("anchor")).filter(
        "id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)").write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    anchors = rows.filter("anchor").drop("anchor").dropDuplicates(["id"])
    rows = rows.drop("anchor")
    blocks = -(-rows.count() // BLOCK) or 1

    def every_block(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    # A label of many rows has several blocks.
    sizes = rows.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = rows.join(sizes, "label").select("id", "label", "vector", F.col("label").alias("part"), F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    asking = anchors.join(sizes, "label").select("id", "label", "vector", F.col("label").alias("part"), every_block(F.col("blocks")).alias("block"))

    def find_positives(lists: SortedLists, batch: pa.RecordBatch) -> list[pa.Array]:
        ids, found = batch.column("id").to_numpy(), []
        for id_, anchor in zip(ids, _vectors(batch)):
            found += lists.search(anchor, lists.ids != id_, np.array([-np.inf]), np.array([np.inf]), positives)
        return [pa.array(np.repeat(ids, [len(places) for places, _ in found])), pa.array(lists.ids[np.concatenate([places for places, _ in found])]),
                pa.array(np.concatenate([scores for _, scores in found]))]

    near = _meet(own, asking, find_positives, "anchor_id bigint, positive_id bigint, score bigint", blocks)
    windows = _best(near, ["anchor_id"], "score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    windows.write.parquet(f"{folder}/windows")
    everywhere = F.lit(0).cast("long").alias("part")
    asking = anchors.join(spark.read.parquet(f"{folder}/windows"), "id").select(
        "id", "label", "vector", everywhere, every_block(F.lit(blocks).cast("long")).alias("block"), "positives")
    low, high = percent

    def find_negatives(lists: SortedLists, batch: pa.RecordBatch) -> list[pa.Array]:
        windows = batch.column("positives")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(windows).to_numpy())])
        positive, score = (windows.flatten().field(i).to_numpy() for i in (0, 1))
        found = []
        for label_, anchor, start, stop in zip(batch.column("label").to_numpy(), _vectors(batch), bounds[:-1], bounds[1:]):
            # The least and greatest integers within the shares of the positive's score.
            found += lists.search(anchor, lists.labels != label_, -(-low * score[start:stop] // 100), high * score[start:stop] // 100, negatives)
        sizes = [len(places) for places, _ in found]
        anchors = np.repeat(batch.column("id").to_numpy(), np.diff(bounds))
        return [pa.array(np.repeat(column, sizes)) for column in (anchors, positive, score)] + [
            pa.array(lists.ids[np.concatenate([places for places, _ in found])]), pa.array(np.concatenate([scores for _, scores in found]))]

    within = _meet(rows.select("id", "label", "vector", everywhere, F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")), asking, find_negatives,
                   "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint", blocks)
    return _best(within, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
