"""Group documents that share most of their word shingles, by bottom-k sketches.

A document is the set of its word shingles, each hashed once by one hash
function. Its sketch is the ``SKETCH`` least hashes. Two sets of similarity J
share about J of the least hashes of their union, and those lie in both
sketches, so similar documents meet in the inverted lists of retained values.

1. Documents with equal sets form a class at once; only one goes on for all.
2. Values that one class alone retains lead nowhere and are dropped. Similar sets
   share at least a known number of retained values, so they also share one among
   the rarest few of each; only these stay in the lists. Text that very many
   documents have in common therefore makes no candidates by itself.
3. In each list every member is compared with one pivot, the member whose values
   are the most common. A large group of near copies is so linked by as many pairs
   as it has members, not by all its pairs.
4. Members of a list that are not in the pivot's group may still be similar to
   others. Two such sets differ from the pivot in the same way somewhere: both have
   a shingle that it lacks, or lack one that it has. They are compared only if they
   meet in such a difference and could share enough shingles, so the text that a
   large group has in common makes no pairs.
5. A pair counts only if its estimate from the union's sketch is high enough and
   the similarity of the full sets, computed exactly, reaches the threshold.

Small sets are their own sketch, so nothing is estimated for them. For others the
chance to miss a pair at the threshold is below 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardvault.llm.arrays import SpanHashes, byte_class, lower_ascii, mix, run_hashes, signed, slices, utf8, word_spans
from cardvault.llm.columns import free_name, map_batches
from cardvault.llm.components import link_components
from cardvault.session import scratch_dir

SKETCH = 128
_WORD_BYTES = ~byte_class(b" \t\n\v\f\r")


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD_BYTES)
    hashes = SpanHashes(data)(starts, ends)
    sizes = np.diff(first)
    runs = run_hashes(hashes, words)
    text = np.searchsorted(first, np.arange(len(runs)), "right") - 1
    inside = np.arange(len(runs)) + words <= first[text + 1]
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    values = np.concatenate([runs[inside], SpanHashes(hashes)(first[short], first[short + 1])]) >> np.uint64(1)
    owner = np.concatenate([text[inside], short])
    order = np.lexsort((values, owner))
    values, owner = values[order].view(np.int64), owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, first: np.ndarray, most: int | None = None) -> pa.Array:
    """The first values of each text as a list column."""
    sizes = np.diff(first) if most is None else np.minimum(np.diff(first), most)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    taken = values[np.repeat(first[:-1] - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(taken))


def _set_ids(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A hash of each text's whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values.view(np.uint64)), dtype=np.uint64)])
    return signed(mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)))


def _full_sets(documents: DataFrame, words: int) -> DataFrame:
    """Of each document: a hash of its set, the sketch, and the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            values, first = shingle_sets(piece.column("text"), words)
            yield pa.RecordBatch.from_arrays([_set_ids(values, first), _lists(values, first, SKETCH), _lists(values, first)],
                                             names=["set_id", "sketch", "shingles"])

    return map_batches(documents.select("text"), run, "set_id bigint, sketch array<bigint>, shingles array<bigint>")


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """Of each document: the size of its set, a hash of the set, and the sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            values, first = shingle_sets(piece.column("text"), words)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(first)), _set_ids(values, first), _lists(values, first, SKETCH)],
                                             names=["doc_id", "n", "set_id", "sketch"])

    return map_batches(documents, run, "doc_id bigint, n bigint, set_id bigint, sketch array<bigint>")


def _least_shared(n: Column, percent: int) -> Column:
    """How many retained values a set of ``n`` shingles shares with any set similar to it."""
    # Above this size a partner's sketch may be cut; 62 % of a sketch is 7 deviations below the mean at 85 %.
    complete = n * 100 <= SKETCH * percent
    sampled = int(SKETCH * (percent / 100 - 7.2 * (percent / 100 * (1 - percent / 100) / SKETCH) ** 0.5))
    return F.when(complete, F.ceil(n * percent / 100)).otherwise(F.least(F.lit(max(1, sampled)), F.ceil(n * percent / 100)))


def _inverted_lists(classes: DataFrame, percent: int, folder: str) -> DataFrame:
    """The retained values by which a class can meet a similar one: ``value, set_id, n``.

    ``centre`` says how common the class's values are.
    """
    spark = classes.sparkSession
    values = classes.select("set_id", "n", F.explode("sketch").alias("value"))
    values.groupBy("value").agg(F.count("*").alias("members")).filter("members > 1").write.parquet(f"{folder}/shared")
    shared = values.join(spark.read.parquet(f"{folder}/shared"), "value")
    own = Window.partitionBy("set_id")
    retained = F.least(F.col("n"), F.lit(SKETCH))
    # Values of one class alone are the rarest and use up places among the rarest few.
    places = retained - _least_shared(F.col("n"), percent) + 1 - (retained - F.count("*").over(own))
    return (shared.withColumn("places", places).filter("places > 0")
            .withColumn("place", F.row_number().over(own.orderBy("members", "value")))
            .withColumn("centre", F.sum("members").over(own))
            .filter("place <= places").select("value", "set_id", "n", "centre"))


def _beside(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs ``a, b`` with a column of both their sets."""
    for name in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(name), F.col(column).alias(f"{name}_{column}")), name)
    return pairs


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar by the estimate from the union's sketch and then by their full sets."""
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("a_sketch", "b_sketch")))
    likely = _beside(pairs, sets, "sketch").filter(both >= _least_shared(F.size(union), percent)).select("a", "b")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    total = F.size("a_shingles") + F.size("b_shingles") - shared
    return _beside(likely, sets, "shingles").filter(shared * 100 >= total * percent).select("a", "b")


def _by_rarity(members: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The sets of the ``members``: shingles that others of them have too, the rarest first, and shingles of their own."""
    shingles = sets.join(members, "set_id", "left_semi").select("set_id", F.explode("shingles").alias("shingle"))
    shingles.groupBy("shingle").agg(F.count("*").alias("owners")).filter("owners > 1").write.parquet(f"{folder}/owners")
    common = (shingles.join(sets.sparkSession.read.parquet(f"{folder}/owners"), "shingle")
              .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("owners", "shingle"))).alias("common")))
    return (common.select("set_id", "common.shingle").join(sets, "set_id")
            .select("set_id", F.size("shingles").alias("n"), F.col("shingle").alias("common"), F.array_except("shingles", "shingle").alias("own")))


def _differences(members: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """How the sets differ from their pivot: ``adds`` and ``lacks``, as many as a similar pair needs to meet in one.

    If A isn't similar to the pivot P but to B, then A and B differ from P in at
    least one same shingle. As A and B differ from each other in at most ``apart``
    shingles, all but so many of A's differences from P are B's too.
    """
    pivots = ranked.select(F.col("set_id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("common").alias("pivot_common"), F.col("own").alias("pivot_own"))
    found = (members.join(ranked.drop("own"), "set_id").filter(F.size("common") * 100 >= F.col("n") * percent).join(pivots, "pivot")
             .withColumn("adds", F.array_except("common", "pivot_common"))
             .withColumn("within", F.size("common") - F.size("adds"))
             .withColumn("lacks", F.concat(F.array_except(F.reverse("pivot_common"), "common"), "pivot_own")))
    n, within, lacking = F.col("n"), F.col("within"), F.col("pivot_n") - F.col("within")
    apart = F.floor(n * (100 - percent) / percent).cast("int")
    different = n - within + lacking
    same = F.greatest(F.lit(1), different - apart)
    own = n - F.size("common")
    return found.select(
        "pivot", "set_id", "n", "label", "joined", "within", F.size("common").alias("shareable"),
        F.slice("adds", F.lit(1), F.greatest(F.lit(0), different - same + 1 - own)).alias("adds"),
        # Sets that share no addition have only shingles of the pivot in common.
        F.when(within * 100 >= n * percent, F.slice("lacks", F.lit(1), F.greatest(F.lit(0), lacking - same + 1))).alias("lacks"))


def _meeting(differences: DataFrame, column: str, most: str, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different groups that differ from one pivot in a same shingle.

    ``most`` is the column that bounds how many shingles a set can share with such a partner.
    """
    every = differences.select("pivot", "set_id", "n", "label", "joined", F.col(most).alias("most"), F.explode(column).alias("shingle"))
    strangers = every.filter("not joined").select(
        "pivot", "shingle", F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("label").alias("a_label"), F.col("most").alias("a_most"))
    shared = F.least("a_most", "most")
    return (strangers.join(every, ["pivot", "shingle"])
            .filter((F.col("a_label") != F.col("label")) & (F.col("joined") | (F.col("a") < F.col("set_id")))
                    & (shared * 100 >= (F.col("a_n") + F.col("n") - shared) * percent))
            .select("a", F.col("set_id").alias("b")))


def _links(classes: DataFrame, documents: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Links between similar classes, enough to join all classes of a component."""
    spark = classes.sparkSession
    _inverted_lists(classes, percent, folder).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    # Only classes in a list can have a partner; their full sets are made once.
    members = lists.select("set_id").distinct().join(classes.select("set_id", "doc_id"), "set_id")
    _full_sets(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), words).write.parquet(f"{folder}/full")
    (spark.read.parquet(f"{folder}/full").join(members.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    def alike(a: str, b: str) -> Column:
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    lists.groupBy("value").agg(F.max(F.struct("centre", "set_id", "n")).alias("pivot")).select(
        "value", F.col("pivot.set_id").alias("pivot"), F.col("pivot.n").alias("pivot_n")).write.parquet(f"{folder}/pivots")
    starred = lists.drop("centre").join(spark.read.parquet(f"{folder}/pivots"), "value")
    stars = starred.filter((F.col("pivot") != F.col("set_id")) & alike("n", "pivot_n")).select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    _similar(stars, sets, percent).write.parquet(f"{folder}/links/step=1")
    first = spark.read.parquet(f"{folder}/links/step=1")

    # What is left: lists whose members, besides the pivot, aren't all in one group yet.
    labels = link_components(first)
    (starred.filter("set_id != pivot").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
     .select("value", "pivot", "set_id", F.coalesce("label", "set_id").alias("label")).write.parquet(f"{folder}/labelled"))
    labelled = spark.read.parquet(f"{folder}/labelled")
    labelled.groupBy("value").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least != most").select("value").write.parquet(f"{folder}/open")
    pivots = labels.select(F.col("node").alias("pivot"), F.col("label").alias("pivot_label"))
    (labelled.join(spark.read.parquet(f"{folder}/open"), "value").select("pivot", "set_id", "label").distinct().join(pivots, "pivot", "left")
     .select("pivot", "set_id", "label", (F.col("label") == F.coalesce("pivot_label", "pivot")).alias("joined")).write.parquet(f"{folder}/unsettled"))
    unsettled = spark.read.parquet(f"{folder}/unsettled")
    _by_rarity(unsettled.select("set_id").union(unsettled.select("pivot")).distinct(), sets, folder).write.parquet(f"{folder}/ranked")
    _differences(unsettled, spark.read.parquet(f"{folder}/ranked"), percent).write.parquet(f"{folder}/differences")
    differences = spark.read.parquet(f"{folder}/differences")
    rest = _meeting(differences, "adds", "shareable", percent).union(_meeting(differences, "lacks", "within", percent)).distinct()
    _similar(rest, sets, percent).write.parquet(f"{folder}/links/step=2")
    return first.union(spark.read.parquet(f"{folder}/links/step=2"))


def group_near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` per cent of their union; a component holds all documents that links
    connect, and its least integer id names it and is kept. Words are parted by
    ASCII white space and compared without the case of A-Z. Null and empty texts
    have no shingles and are linked with nothing. Rows with one id and equal
    sets are one document in several rows. A row without an id joins only
    documents with an equal set.
    """
    spark, folder = documents.sparkSession, scratch_dir(documents.sparkSession, "near")
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    _sketches(documents, words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    sketches.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{folder}/classes")
    least = spark.read.parquet(f"{folder}/classes")
    classes = sketches.join(least, ["set_id", "doc_id"], "left_semi").dropDuplicates(["set_id"])
    classes.write.parquet(f"{folder}/representatives")
    links = _links(spark.read.parquet(f"{folder}/representatives"), documents, words, percent, folder)

    linked = link_components(links).withColumnRenamed("node", "set_id").join(least, "set_id")
    linked.write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    linked.groupBy("label").agg(F.min("doc_id").alias("component_id")).write.parquet(f"{folder}/components")
    named = linked.join(spark.read.parquet(f"{folder}/components"), "label").select("set_id", "component_id")
    (least.join(named, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
     .write.parquet(f"{folder}/named"))
    return (sketches.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(spark.read.parquet(f"{folder}/named"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def drop_near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The documents with one of each group of near copies, in all their columns.

    Repeated rows count as copies. Rows without an id stay.
    """
    found = group_near_duplicates(documents, doc_id=doc_id, text=text, words=words, percent=percent)
    folder = scratch_dir(documents.sparkSession, "near-kept")
    found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("doc_id is not null and (not kept or rows > 1)").write.parquet(folder)
    marked = documents.sparkSession.read.parquet(folder)

    def ids(condition: str) -> DataFrame:
        return marked.filter(condition).select(F.col("doc_id").alias(own))

    own = free_name(documents, "id")
    same = F.col(doc_id).cast("long") == F.col(own)
    once = documents.join(ids("true"), same, "left_anti")
    return once.union(documents.join(ids("kept"), same, "left_semi").dropDuplicates([doc_id, text]))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: at least 85 % of 3-word shingles in common."""
    return group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=85)
