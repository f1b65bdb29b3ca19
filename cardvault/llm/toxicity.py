"""A convolutional text classifier that finds toxic documents.

Words are hashed into a fixed number of buckets, each with a learnt vector. A
word's vector is the sum of two: one for the word and one for its first bytes,
which inflected and compound forms share. Filters of several widths slide over the word vectors; each keeps its highest
value over the whole text, wherever that is, and a logistic layer turns these
maxima into a score. Training is plain numpy: only the words that won a maximum
receive a gradient.

A filter over neighbouring words is a sum of one product per word. These
products are computed once for each bucket, so scoring a text of any length
only adds table rows and takes maxima.

The score uses nothing but the text. It is calibrated so that 0.7 is the best
cut on all labelled rows that the weights weren't fitted to; a cut for each
language is calibrated the same way and stored beside the model, since a
language's scores may lie elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.arrays import SpanHashes, lower_ascii, slices, utf8, word_spans
from cardvault.llm.columns import add_column

BUCKETS = 1 << 16
DIMENSIONS = 16
FILTERS = {1: 16, 2: 8, 3: 8}  # number of filters by width in words
CUT = 0.7
# At most this many labelled rows are fetched for training, drawn by a hash of their id.
TRAINING_ROWS = 12_000
# Their whole texts are read. If these would have more bytes together, fewer rows are drawn.
TRAINING_BYTES = 48 << 20
# A language gets a cut of its own from this many toxic texts.
LEAST_TOXIC = 10
# Scores are counted in steps of this fineness.
STEPS_PER_LOGIT = 64
# For logits, scores are at least so far from 0 and 1: the least distance from 1 that a double can have.
LEAST_SCORE = 2.0 ** -53
# Words whose filter values are held at once in training.
STRETCH = 1 << 16
# Texts seen in one training step, and the least number of steps.
BATCH, STEPS = 64, 600
BEGINNING = 4  # bytes
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word (itself and its beginning), and where each text's words begin."""
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD_BYTES)
    hashes = SpanHashes(data)
    both = np.stack([hashes(starts, ends), hashes(starts, np.minimum(ends, starts + BEGINNING)) >> np.uint64(32)], 1)
    return (both % np.uint64(BUCKETS)).astype(np.int32), first


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    filters: dict[int, np.ndarray]  # by width: width x dimensions x number of filters
    weights: np.ndarray
    bias: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)  # by language, for the score

    @classmethod
    def fresh(cls, seed: int = 7) -> ToxicityModel:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                   {width: draw.normal(0, 0.3, (width, DIMENSIONS, count)).astype(np.float32) for width, count in FILTERS.items()},
                   draw.normal(0, 0.3, sum(FILTERS.values())).astype(np.float32), -2.0)

    def tables(self) -> dict[int, list[np.ndarray]]:
        """By width: for each place under a filter, the product of every bucket's vector with it."""
        return {width: [self.vectors @ part for part in parts] for width, parts in self.filters.items()}

    def logits(self, words: np.ndarray, first: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """One number per text; a text without room for a filter has 0 as its maximum."""
        out, at = np.full(len(first) - 1, self.bias, np.float32), 0
        for width, parts in tables.items():
            count = parts[0].shape[1]
            maxima = np.zeros((len(first) - 1, count), np.float32)
            long = np.flatnonzero(np.diff(first) >= width)
            if len(long):
                count_at = len(words) - width + 1
                total = np.zeros((count_at + 1, count), np.float32)
                for i in range(width):
                    for buckets in words[i:count_at + i].T:
                        total[:-1] += parts[i][buckets]
                # Filters must not reach into the next text.
                bounds = np.stack([first[long], first[long + 1] - width + 1], 1).ravel()
                maxima[long] = np.maximum(np.maximum.reduceat(total, bounds)[::2], 0)
            out += maxima @ self.weights[at:at + count]
            at += count
        return out


def _train(words: np.ndarray, first: np.ndarray, toxic: np.ndarray, rate: float = 0.02) -> ToxicityModel:
    """Fit by Adam steps on the logistic loss, one batch of texts at a time."""
    model, draw = ToxicityModel.fresh(), np.random.default_rng(11)
    moments = {}
    step = 0

    def adam(name, value, gradient, rows=slice(None)):
        mean, square = moments.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
        mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
        square[rows] = 0.999 * square[rows] + 0.001 * gradient ** 2
        value[rows] -= rate * (mean[rows] / (1 - 0.9 ** step)) / (np.sqrt(square[rows] / (1 - 0.999 ** step)) + 1e-6)

    batches = max(1, len(toxic) // BATCH)
    for _ in range(max(3, -(-STEPS // batches))):
        for batch in np.array_split(draw.permutation(len(toxic)), batches):
            step += 1
            maxima = np.zeros((len(batch), len(model.weights)), np.float32)
            winners = np.full(maxima.shape, -1)
            for row, text in enumerate(batch):
                for begin in range(first[text], first[text + 1], STRETCH):
                    # Stretches overlap, so that every place of a filter lies in one.
                    own = words[begin:min(begin + STRETCH + max(FILTERS) - 1, first[text + 1])]
                    vectors, at = model.vectors[own].sum(1), 0
                    for width, parts in model.filters.items():
                        count = parts.shape[2]
                        if len(own) >= width:
                            total = sum(vectors[i:len(own) - width + 1 + i] @ parts[i] for i in range(width))
                            best = total.argmax(0)
                            top = total[best, np.arange(count)]
                            higher = np.flatnonzero(top > maxima[row, at:at + count])
                            maxima[row, at + higher] = top[higher]
                            winners[row, at + higher] = begin + best[higher]
                        at += count
            error = (1 / (1 + np.exp(-(maxima @ model.weights + model.bias))) - toxic[batch]) / len(batch)
            back = error[:, None] * model.weights
            touched, gradients, at = [], [], 0
            for width, parts in model.filters.items():
                count, gradient = parts.shape[2], np.zeros_like(parts)
                rows, which = np.nonzero(winners[:, at:at + count] >= 0)
                places, share = winners[rows, at + which], back[rows, at + which]
                for i in range(width):
                    vectors = model.vectors[words[places + i]].sum(1)
                    np.add.at(gradient[i].T, which, share[:, None] * vectors)
                    for buckets in words[places + i].T:
                        touched.append(buckets)
                        gradients.append(share[:, None] * parts[i].T[which])
                adam(width, parts, gradient)
                at += count
            adam("weights", model.weights, maxima.T @ error + 1e-4 * model.weights)
            model.bias -= rate * float(error.sum())
            buckets, place = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(buckets), DIMENSIONS), np.float32)
            np.add.at(total, place, np.concatenate(gradients))
            adam("vectors", model.vectors, total, buckets)
    return model


def _best_cut(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the fewest errors between ascending values, given the numbers of texts of each; 0 if one class is missing.

    Of several such cuts the one in the widest gap is taken.
    """
    if not toxic.sum() or not clean.sum():
        return 0.0
    errors = np.cumsum(toxic)[:-1] + clean.sum() - np.cumsum(clean)[:-1]
    if not len(errors):
        return 0.0
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(logits[best + 1] - logits[best])]
    return float(logits[at] + logits[at + 1]) / 2


def _calibrate(model: ToxicityModel, documents: DataFrame, labels: DataFrame) -> None:
    """Shift the scores so that 0.7 is the best cut for the labelled documents, and find each language's own cut.

    Spark counts the texts by language, label and rounded score, so all of them
    count and few rows reach the driver. Only ids and scores are joined with labels.
    """
    # A sure score is rounded to 0 or 1, which have no logit.
    score = F.greatest(F.lit(LEAST_SCORE), F.least(F.lit(1 - LEAST_SCORE), "found.score"))
    logit = F.ln(score / (1 - score))
    steps = F.round(F.greatest(F.lit(-40), F.least(F.lit(40), logit)) * STEPS_PER_LOGIT).cast("int").alias("step")
    scored = score_toxicity(documents, model, language="language", into="found", keep=["id", "language"]).select("id", "language", steps)
    counts = (scored.join(labels, "id").groupBy("language", "step")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas())
    total = counts.groupby("step")[["toxic", "clean"]].sum()
    shift = np.log(CUT / (1 - CUT)) - _best_cut(total.index.to_numpy() / STEPS_PER_LOGIT, total["toxic"].to_numpy(), total["clean"].to_numpy())
    model.bias += float(shift)
    for name, own in counts.groupby("language"):
        if own["toxic"].sum() >= LEAST_TOXIC:
            own = own.sort_values("step")
            cut = _best_cut(own["step"].to_numpy() / STEPS_PER_LOGIT, own["toxic"].to_numpy(), own["clean"].to_numpy()) + shift
            model.cuts[name] = float(1 / (1 + np.exp(-cut)))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                         language: str = "lang", rows: int = TRAINING_ROWS, size: int = TRAINING_BYTES) -> ToxicityModel:
    """Learn from documents with a text and a language, and from a table of their 0/1 labels.

    The weights are fitted to a sample of at most about ``rows`` labelled
    documents and ``size`` bytes, the same ones each time, each with its whole
    text. All other labelled documents, a fifth of them at least, calibrate the
    cuts: the common one and that of every language with 10 toxic texts among
    them. Null labels are left out; of several labels of a document the highest
    holds. Without labels, or with one class only, the model is untrained and
    scores every text low.
    """
    labels = labels.filter(F.col(toxic).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(toxic).cast("int").alias("toxic"))
    documents = documents.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.col(language).alias("language"),
                                 F.xxhash64(doc_id).alias("draw"))
    place, held = F.pmod("draw", F.lit(1_000_000)), F.pmod("draw", F.lit(5)) == 0
    given = documents.select("id", F.octet_length("text").alias("bytes")).join(labels, "id").agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).first()
    sampled = (place < int(1_000_000 * min(1.0, rows / max(1, given.rows), size / max(1, given.bytes or 0)))) & ~held
    labelled = documents.filter(sampled).join(labels, "id")
    table = labelled.select("text", "toxic", "draw").toArrow().sort_by([("draw", "ascending"), ("text", "ascending")]).combine_chunks()
    answers = table["toxic"].to_numpy().astype(np.float32)
    if not 0 < answers.sum() < len(answers):
        return ToxicityModel.fresh()
    # Piece by piece, as the hashes of all words at once would take far more room than the texts.
    pieces = [hashed_words(piece.column("text")) for piece in slices(iter(table.to_batches()), "text")]
    del table
    sizes = np.concatenate([np.diff(first) for _, first in pieces])
    model = _train(np.concatenate([words for words, _ in pieces]), np.concatenate([[0], np.cumsum(sizes)]), answers)
    _calibrate(model, documents.filter(~sampled), labels)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text", language: str = "lang",
                   into: str = "toxicity", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with its score (0 to 1) and verdict, in the struct column ``into``.

    The score comes from the whole text alone; null and empty texts have the
    score of no words. ``toxic`` compares it with the cut of the document's
    language, or with 0.7 where there is none or no language column. Repeated
    rows are scored each; a column called ``into`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value
        tables = known.tables()

        def judge(piece: pa.RecordBatch) -> pa.Array:
            words, first = hashed_words(piece.column(text))
            scores = 1 / (1 + np.exp(-known.logits(words, first, tables).astype(np.float64)))
            languages = piece.column(language).to_pylist() if language in piece.schema.names else [None] * len(scores)
            cuts = np.array([known.cuts.get(name, CUT) for name in languages])
            return pa.StructArray.from_arrays([pa.array(scores), pa.array(scores >= cuts)], names=["score", "toxic"])

        return judge

    return add_column(documents, text, into, "struct<score: double, toxic: boolean>", make, keep)


def training_fold(doc_id: str = "doc_id"):
    """Whether a document's label may be learnt from; the rest, about a third, is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1


def learn_from_training_fold(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has seen no label of a held-out document."""
    fold = documents.select("doc_id", "text", "lang").filter(training_fold())
    return train_toxicity_model(fold, labels.filter(training_fold()))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was held out from training."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_from_training_fold(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id", (~training_fold()).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= CUT).cast("int").alias("predicted"), F.col("toxicity.toxic").alias("toxic_for_language"))
