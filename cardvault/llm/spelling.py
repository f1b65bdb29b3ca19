"""Group the spelling variants of a corpus: words one edit apart, of which one is far more frequent.

Words are counted by Spark. Pairs of near words come from a composition of
finite-state machines: the acceptor of the vocabulary, a transducer that passes
a word on with exactly one letter inserted, deleted or replaced, and the
acceptor again. Two words that the composition relates share either their first
or their last half, so it falls into independent parts, one for each state that
such a half leads to. Spark deals words to parts; a task minimises the acceptor
of what remains of the words in a part and enumerates the accepted pairs. A part
with too many words is divided again by half of what remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvault.session import scratch_dir

RUN = "[A-Za-zÀ-ÿ]+"
# Long texts are read in pieces of about this many characters, which end with a run.
PIECE = 1 << 16
# A part with more words is divided further.
CROWD = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_pieces(text: str) -> F.Column:
    """A text as an array of pieces of bounded length that cut no run in two."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}(?:{RUN}+)?"), 0)


def count_words(texts: DataFrame, *, text: str = "text") -> DataFrame:
    """Every run of letters, with A-Z lower-cased, and its number ``n`` over all texts. Null texts have none."""
    pieces = texts.select(F.explode(text_pieces(text)).alias("piece"))
    words = pieces.select(F.explode(F.regexp_extract_all(F.translate("piece", _UPPER, _LOWER), F.lit(RUN), 0)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


class State:
    """A state of an acceptor: whether a word may end here, and the next state by letter."""

    __slots__ = ("ends", "arcs")

    def __init__(self, ends: bool, arcs: dict[str, State]):
        self.ends, self.arcs = ends, arcs


def acceptor(words: list[str]) -> State:
    """The minimal deterministic acceptor of distinct sorted words: states with equal futures are one state."""
    known: dict[tuple, State] = {}

    def build(low: int, high: int, depth: int) -> State:
        ends = low < high and len(words[low]) == depth
        low += ends
        arcs = {}
        while low < high:
            letter, stop = words[low][depth], low + 1
            while stop < high and words[stop][depth] == letter:
                stop += 1
            arcs[letter] = build(low, stop, depth + 1)
            low = stop
        return known.setdefault((ends, *((letter, id(state)) for letter, state in arcs.items())), State(ends, arcs))

    return build(0, len(words), 0)


def one_edit_pairs(words: list[str]) -> set[tuple[str, str]]:
    """The pairs that acceptor, one-edit transducer and acceptor accept together: each once, the shorter or lesser word first."""
    shared: dict[tuple[int, int], tuple[str, ...]] = {}
    pairs = set()

    def futures(one: State, other: State) -> tuple[str, ...]:
        """What both acceptors still accept once the edit is spent."""
        key = (id(one), id(other))
        if key not in shared:
            found = ("",) if one.ends and other.ends else ()
            for letter in one.arcs.keys() & other.arcs.keys():
                found += tuple(letter + rest for rest in futures(one.arcs[letter], other.arcs[letter]))
            shared[key] = found
        return shared[key]

    # Before the edit both acceptors have read the same letters and are in the same state.
    waiting = [("", acceptor(words))]
    while waiting:
        read, state = waiting.pop()
        for letter, after in state.arcs.items():
            waiting.append((read + letter, after))
            pairs.update((read + rest, read + letter + rest) for rest in futures(state, after))
            for other, instead in state.arcs.items():
                if letter < other:
                    pairs.update((read + letter + rest, read + other + rest) for rest in futures(after, instead))
    return pairs


def _parts(words: DataFrame) -> DataFrame:
    """Deal words (``before``, ``rest`` and ``after`` in a row) to the parts in which they may meet a near word.

    ``size`` is the length of the shorter word of the pairs sought in a part. If
    their edit lies in the first half of that length, the letters after it are
    equal, else those before it.
    """
    sized = words.select("*", F.explode(F.array(F.length("rest") - 1, F.length("rest"))).alias("size")).filter("size >= 0")
    left = F.floor(F.col("size") / 2).cast("int")
    right = F.length("rest") - (F.col("size") - left)

    def part(start, end):
        return F.struct(F.concat("before", F.substring("rest", F.lit(1), start)).alias("before"), F.substring("rest", start + 1, end - start).alias("rest"),
                        F.concat(F.substring("rest", end + 1, F.length("rest")), "after").alias("after"))

    halves = F.array(part(left, F.length("rest")), part(F.lit(0), right))
    return sized.select(F.explode(halves).alias("part"), "size", "n").select("part.*", "size", "n").distinct()


def near_words(vocabulary: DataFrame, *, crowd: int = CROWD) -> DataFrame:
    """For each of the distinct words, every other one that one edit makes of it: ``word``, ``near`` and its count ``near_n``."""
    spark, folder = vocabulary.sparkSession, scratch_dir(vocabulary.sparkSession, "near_words")
    nothing = F.lit("")
    words, found, key = vocabulary.select(nothing.alias("before"), F.col("word").alias("rest"), nothing.alias("after"), "n"), [], ["before", "after", "size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                counts = {word["rest"]: word["n"] for word in row["words"]}
                for pair in one_edit_pairs(sorted(counts)):
                    for word, near in (pair, pair[::-1]):
                        out.append((row["before"] + word + row["after"], row["before"] + near + row["after"], counts[near]))
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    while True:
        place = f"{folder}/{len(found)}"
        _parts(words).write.parquet(f"{place}-words")
        dealt = spark.read.parquet(f"{place}-words")
        sizes = dealt.groupBy(*key).agg(F.count("*").alias("words"), F.max(F.length("rest")).alias("longest")).filter("words > 1")
        # What remains of two letters or less has few forms, however many words there are.
        crowded = (F.col("words") > crowd) & (F.col("longest") > 2)
        some = dealt.join(sizes.filter(~crowded).select(key), key).groupBy(*key).agg(F.collect_list(F.struct("rest", "n")).alias("words"))
        found.append(some.mapInArrow(run, "word string, near string, near_n bigint"))
        words = dealt.join(sizes.filter(crowded).select(key), key).select("before", "rest", "after", "n")
        if words.isEmpty():
            # An edit in a row of equal letters lies in both halves.
            return _union(found).distinct()


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for table in others:
        first = first.union(table)
    return first


def group_spelling_variants(texts: DataFrame, *, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of a corpus, each with the more frequent word that it is probably meant to be.

    Words are runs of the letters A-Z and À-ÿ, with A-Z lower-cased, of at least
    ``least_length`` characters and ``least_count`` occurrences ``n`` over all
    texts. ``n_near`` counts the words that one edit makes of a word. ``form`` is
    the one of them with the highest count ``form_n`` (the least in code-point
    order, if several have it), provided that this is at least ``ratio`` times
    ``n``; else both are null. ``root`` is the last word that forms lead to, or
    the word itself. Null and empty texts have no words, repeated rows count
    each, and long texts are read whole.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant: ratio must be 2 or more")
    spark, folder = texts.sparkSession, scratch_dir(texts.sparkSession, "spelling")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = count_words(texts.select(text), text=text).filter((F.length("word") >= least_length) & (F.col("n") >= least_count))
    vocabulary = stored(counted, "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near"))).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    judged = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "judged")

    # Counts grow at each step, so chains are short; each round doubles the steps taken.
    steps, rounds = stored(judged.filter("form is not null").select("word", F.col("form").alias("root")), "steps-0"), 0
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"steps-{rounds + 1}")
        steps, rounds = longer.select("word", "root"), rounds + 1
        if longer.filter("moved").isEmpty():
            break
    return judged.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
