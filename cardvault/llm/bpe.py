"""Byte-pair encoding with segment trees, and decoding.

A word starts as one symbol per byte. Each pair of neighbouring symbols that
the vocabulary can merge has a rank; the pair of lowest rank, leftmost first,
is merged until none is left. A segment tree over the pair ranks keeps the next
merge at its root: a merge changes three leaves, and each change climbs one
path. The trees of many distinct words are the rows of one array, so that one
array operation does the same step for all of them.

``encode`` gives what the tokenizers library gives for the same vocabulary file
without its special tokens added, truncation or padding; ``decode`` gives the
library's text for ids, special tokens included. Files with white space
dropped, words ended by a suffix and no decoder are supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.arrays import utf8
from cardvault.llm.columns import add_column
from cardvault.llm.pieces import PieceEncoder, Rows, WordSplitter, byte_letters, take_rows, vocabulary_text

# Merging is fast for many words at once, so fewer of them are remembered than with the tokenizers library.
REMEMBERED_WORDS = 150_000
_NO_MERGE = np.int64(1) << 62
# Symbols of the words that are merged together; bounds the memory of the trees.
_SYMBOLS_AT_ONCE = 1 << 20


class MergeTrees:
    """Merges the symbols of many words by pair rank."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        self.size = len(vocabulary) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of the pairs as one number; symbol -1 merges with nothing."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        real = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(real, (self.ranks[at] << 32) + place, _NO_MERGE)

    def __call__(self, words: Rows) -> Rows:
        sizes = words[1]
        widths = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        values, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for bits in np.unique(widths):
            group = np.flatnonzero(widths == bits)
            step = max(1, _SYMBOLS_AT_ONCE >> int(bits))
            for at in range(0, len(group), step):
                rows = group[at:at + step]
                # The last column stays empty: it stands for "no neighbour" on either side.
                own = np.full((len(rows), (1 << int(bits)) + 1), -1, np.int64)
                own[np.arange(own.shape[1]) < sizes[rows, None]] = take_rows(words, rows)[0]
                merged = self._merge(own)
                left = merged >= 0
                values.append(merged[left])
                owners.append(np.repeat(rows, left.sum(1)))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(values)[order], np.bincount(owner, minlength=len(sizes))

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the symbols of each row; -1 fills it up and takes the place of merged symbols."""
        width = symbols.shape[1] - 1
        after = np.broadcast_to(np.arange(1, width + 2), symbols.shape).copy()
        before = np.broadcast_to(np.arange(-1, width), symbols.shape).copy()
        before[:, 0] = width
        after[:, width] = width
        tree = np.full((len(symbols), 2 * width), _NO_MERGE, np.int64)
        tree[:, width:] = self._keys(symbols[:, :-1], symbols[:, 1:], np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < _NO_MERGE)
        while len(rows):
            root = tree[rows, 1]
            left = root & 0xFFFFFFFF
            right = after[rows, left]
            symbols[rows, left] = self.merged[root >> 32]
            symbols[rows, right] = -1
            beyond, ahead = after[rows, right], before[rows, left]
            after[rows, left] = beyond
            real = beyond < width
            before[rows[real], beyond[real]] = left[real]
            self._update(tree, rows, right, np.full(len(rows), _NO_MERGE), width)
            self._update(tree, rows, left, self._keys(symbols[rows, left], symbols[rows, beyond], left), width)
            real = ahead < width
            self._update(tree, rows[real], ahead[real],
                         self._keys(symbols[rows[real], ahead[real]], symbols[rows[real], left[real]], ahead[real]), width)
            rows = rows[tree[rows, 1] < _NO_MERGE]
        return symbols

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, keys: np.ndarray, width: int) -> None:
        node = leaf + width
        tree[rows, node] = keys
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1


class BytePairEncoder:
    """Encodes distinct words by merging their bytes."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.merge = MergeTrees(ids, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.inner = np.array([ids[letter] for letter in byte_letters()])
        self.last = np.array([ids[letter + suffix] for letter in byte_letters()])

    def __call__(self, words: list[str]) -> Rows:
        data, offsets = utf8(pa.array(words, pa.large_string()))
        symbols, ends = self.inner[data], offsets[1:] - 1
        symbols[ends] = self.last[data[ends]]
        return self.merge((symbols, np.diff(offsets)))


@lru_cache(1)
def _encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of a worker process, which keeps it with the words it remembers."""
    return PieceEncoder(WordSplitter(vocabulary, BytePairEncoder(vocabulary)), REMEMBERED_WORDS)


class Decoder:
    """Turns rows of token ids into texts."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        tokens = {i: token for token, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_string())
        self.known = self.tokens.is_valid().to_numpy(zero_copy_only=False)

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The tokens of each row, joined by blanks; ids outside the vocabulary are left out."""
        inside = (ids >= 0) & (ids < len(self.known))
        inside[inside] = self.known[ids[inside]]
        bounds = np.concatenate([[0], np.cumsum(inside)])[offsets]
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds), self.tokens.take(pa.array(ids[inside]))), pa.scalar(" ", pa.large_string()))


def encode(documents: DataFrame, *, text: str = "text", into: str = "ids", vocabulary: str | None = None,
           keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with its token ids as the integer array column ``into``.

    Whole texts are encoded, however long; null and empty texts have no ids.
    Repeated rows are encoded each. ``vocabulary`` is the path of a vocabulary
    file on the Spark driver. A column called ``into`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def make():
        encoder = _encoder(shared.value)

        def judge(piece: pa.RecordBatch) -> pa.Array:
            ids, offsets = encoder(piece.column(text))
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

        return judge

    return add_column(documents, text, into, "array<int>", make, keep)


def decode(documents: DataFrame, *, ids: str = "ids", into: str = "decoded", vocabulary: str | None = None,
           keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with the text of its token ids as the column ``into``: the tokens, joined by blanks.

    Null and empty id arrays give an empty text; ids outside the vocabulary are
    left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def make():
        decoder = Decoder(shared.value)

        def judge(piece: pa.RecordBatch) -> pa.Array:
            rows = piece.column(ids)
            sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
            return decoder(rows.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]))

        return judge

    return add_column(documents, ids, into, "string", make, keep)


def encode_and_decode(documents: DataFrame, *, text: str = "text", into: str = "coded", vocabulary: str | None = None,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with ``ids`` as by ``encode`` and ``decoded`` as by ``decode``, in the struct column ``into``.

    One Python worker does both, so a task needs the memory of one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def make():
        encoder, decoder = _encoder(shared.value), Decoder(shared.value)

        def judge(piece: pa.RecordBatch) -> pa.Array:
            ids, offsets = encoder(piece.column(text))
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())), decoder(ids, offsets).cast(pa.string())],
                names=["ids", "decoded"])

        return judge

    return add_column(documents, text, into, "struct<ids: array<int>, decoded: string>", make, keep)


def bpe_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of tokens, a digest of their ids and one of the text decoded from them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, keep=["doc_id"]).select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
