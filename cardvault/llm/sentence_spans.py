"""Remove passages that repeat across documents, found by sliding spans of sentences.

Every run of several consecutive sentences is hashed and the hashes of all
documents are joined. The first document with a span keeps it; everywhere else
the sentences under it are removed. A passage of any length is thus removed as
a whole, since its spans overlap, and so is a later copy within one document.

A sentence ends at ``.``, ``!``, ``?``, their like in other scripts, or a line
break. A sentence of more than ``SENTENCE_WORDS`` words is cut before each word
whose hash is the least among its ``NEIGHBOURS`` on either side. These places
depend on the words around them alone, so a passage is cut equally wherever it
stands, and only a few words at its edges can escape. A span has at least
``SENTENCES`` sentences and ``SPAN_WORDS`` words, so phrases and headings that
many texts share by nature are left alone. Words are compared without case and
punctuation. In scripts that put no spaces between words, each character is
compared as a word and counts as half of one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.arrays import SpanHashes, byte_class, lower_ascii, signed, slices, utf8, without_spans, word_spans
from cardvault.llm.columns import add_column, free_name
from cardvault.session import scratch_dir

SENTENCES, SPAN_WORDS, SENTENCE_WORDS, NEIGHBOURS = 3, 20, 12, 3
CLEANED = "struct<text: string, n_sentences: bigint, n_removed: bigint>"
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_ENDS = byte_class(b".!?\n")
# Ends of sentences beyond ASCII, by their first three bytes.
_OTHER_ENDS = np.array([int.from_bytes(end.encode().ljust(3, b"\0")) for end in "。．｡！？…‼⁇⁈⁉։؟۔܀।॥།။።፧፨។៕\u2028\u2029"])
# First and past-the-last characters, by their first three bytes, of Thai to Tibetan, Burmese, Khmer, kana to Han, and rarer Han.
_UNSPACED = np.array([0xE0B880, 0xE0C000, 0xE18080, 0xE182A0, 0xE19E80, 0xE1A000, 0xE38180, 0xEA0000, 0xF0A000, 0xF0B400])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, the words before each text, and the half words before each word.

    Ends of sentences beyond ASCII become line breaks in ``data``.
    """
    leads = np.flatnonzero(data >= 0xC0)
    padded = np.append(data, np.zeros(2, np.uint8))
    codes = padded[leads].astype(np.int64) << 16 | padded[leads + 1].astype(np.int64) << 8 | padded[leads + 2]
    codes[codes < 0xE00000] &= 0xFFFF00
    closing = np.isin(codes, _OTHER_ENDS)
    for i in range(3):
        data[leads[closing & (codes >= 0xE00000 if i == 2 else True)] + i] = ord("\n")
    starts, ends, first = word_spans(data, offsets, _WORD_BYTES)
    sizes = np.full(len(starts), 2)
    single = ~closing & (np.searchsorted(_UNSPACED, codes, "right") % 2 == 1)
    if single.any():
        characters = leads[single]
        cuts = np.union1d(characters, characters + np.where(codes[single] < 0xF00000, 3, 4))
        run = np.searchsorted(starts, cuts, "right") - 1
        cuts = cuts[(cuts > starts[run]) & (cuts < ends[run])]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        first, sizes = np.searchsorted(starts, offsets), np.where(np.isin(starts, characters), 1, 2)
    return starts, ends, first, np.concatenate([[0], np.cumsum(sizes)])


class Sentences:
    """The sentences of a text column and the spans that begin with them."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8(texts)
        lower = lower_ascii(self.data)
        starts, ends, first, halves = _words(lower, self.offsets)
        closed = np.concatenate([[0], np.cumsum(_ENDS[lower])])
        opens = np.ones(len(starts), bool)
        opens[1:] = closed[starts[1:]] > closed[ends[:-1]]
        opens[first[:-1][first[:-1] < len(starts)]] = True
        hashes = SpanHashes(lower)(starts, ends)
        # Openings count as the least of all, so no cut is near one, and none depends on another text.
        around = np.pad(np.where(opens, np.uint64(0), hashes), NEIGHBOURS)
        least = np.ones(len(starts), bool)
        for i in range(2 * NEIGHBOURS + 1):
            least &= around[NEIGHBOURS:NEIGHBOURS + len(starts)] <= around[i:i + len(starts)]
        borders = np.append(np.flatnonzero(opens), len(starts))
        long = np.repeat(np.diff(halves[borders]) > 2 * SENTENCE_WORDS, np.diff(borders))
        begin = np.flatnonzero(opens | least & long)
        self.first = np.searchsorted(begin, first)
        self.starts = starts[begin]
        text = np.searchsorted(self.first, np.arange(len(begin)), "right") - 1
        last = self.first[text + 1]
        self.ends = np.where(np.arange(len(begin)) + 1 < last, np.append(self.starts, 0)[1:], self.offsets[text + 1])
        # The shortest run of sentences that is long enough, if it fits into the text.
        past_words = np.append(begin, len(starts))
        past = np.maximum(np.arange(len(begin)) + SENTENCES, np.searchsorted(halves[past_words], halves[begin] + 2 * SPAN_WORDS))
        self.opening = np.flatnonzero(past <= last)
        self.past, self.text = past[self.opening], text[self.opening]
        self.spans = SpanHashes(hashes)(begin[self.opening], past_words[self.past])


def _spans(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each document's distinct spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text):
            found = Sentences(piece.column(text))
            order = np.lexsort((found.spans, found.text))
            own, spans = found.text[order], found.spans[order]
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (spans[1:] != spans[:-1])
            yield pa.RecordBatch.from_arrays([piece.column(doc_id).take(pa.array(own[new])), signed(spans[new])], names=["doc_id", "span"])

    return documents.select(F.col(doc_id).cast("long").alias(doc_id), text).mapInArrow(run, "doc_id bigint, span bigint")


def remove_repeated_passages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", into: str = "cleaned",
                             keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with its text without repeated passages, in the struct column ``into``.

    The first document is the one with the least integer id; rows that share an
    id count as one document there. Rows without an id lose only what they
    repeat themselves. Null and empty texts become empty. A column called
    ``into`` is replaced.
    """
    spark, folder = documents.sparkSession, scratch_dir(documents.sparkSession, "spans")
    own, known = free_name(documents, "id"), free_name(documents, "spans")
    _spans(documents, doc_id, text).filter("doc_id is not null").write.parquet(f"{folder}/all")
    spans = spark.read.parquet(f"{folder}/all")
    (spans.groupBy("span").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
     .filter("keeper < last").select("span", "keeper").write.parquet(f"{folder}/repeated"))
    # Both sides are stored tables, so a span that very many documents share is split over tasks.
    later = (spans.join(spark.read.parquet(f"{folder}/repeated"), "span").filter("doc_id > keeper")
             .groupBy(F.col("doc_id").alias(own)).agg(F.collect_list("span").alias(known)))
    marked = documents.drop(into).join(later, F.col(doc_id).cast("long") == F.col(own), "left").drop(own)

    def make():
        def judge(piece: pa.RecordBatch) -> pa.Array:
            found = Sentences(piece.column(text))
            lists = piece.column(known)
            owner = np.repeat(np.arange(piece.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            # A span goes if an earlier document has it, or an earlier place of the same text: if an equal one comes before it here.
            own = np.concatenate([owner, found.text])
            spans = np.concatenate([lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), found.spans.view(np.int64)])
            order = np.lexsort((spans, own))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (own[order[1:]] == own[order[:-1]]) & (spans[order[1:]] == spans[order[:-1]])
            again = again[len(owner):]
            removed = np.zeros(len(found.starts) + 1, np.int64)
            np.add.at(removed, found.opening[again], 1)
            np.add.at(removed, found.past[again], -1)
            gone = np.cumsum(removed[:-1]) > 0
            texts = without_spans(found.data, found.offsets, found.starts[gone], found.ends[gone])
            counts = np.concatenate([[0], np.cumsum(gone)])[found.first]
            return pa.StructArray.from_arrays([texts.cast(pa.large_string()).cast(pa.string()), pa.array(np.diff(found.first)), pa.array(np.diff(counts))],
                                              names=["text", "n_sentences", "n_removed"])

        return judge

    return add_column(marked, text, into, CLEANED, make, [c for c in (keep or documents.columns) if c != into])


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that an earlier document or place already has."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents, keep=["doc_id"]).select("doc_id", "cleaned.*")
