"""Encode texts by their distinct pieces between blanks.

The supported vocabularies drop white space and never join characters across
it, so a text's ids are the ids of its pieces in order. Corpora repeat their
words, so a batch has far fewer distinct pieces than pieces: each is encoded
once, remembered for later batches of the same worker, and copied to all its
places by array operations.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

VOCABULARY = "word_bpe_49k.json"

# A worker remembers this many pieces, the common ones among them as they come early; it encodes the others anew.
REMEMBERED_PIECES = 600_000

# Bytes of text that are encoded together; the more, the fewer times a common piece is looked up.
TEXT_AT_ONCE = 4 << 20

# Rows of different lengths: all values in a row, and the length of each row.
Rows = tuple[np.ndarray, np.ndarray]


def take_rows(rows: Rows, at: np.ndarray) -> Rows:
    """The rows at the given places, which may repeat."""
    values, sizes = rows
    wanted = sizes[at]
    starts = np.cumsum(sizes) - sizes
    shift = starts[at] - (np.cumsum(wanted) - wanted)
    return values[np.repeat(shift, wanted) + np.arange(int(wanted.sum()))], wanted


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's content; by default the 49k word vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in prints else next(others)) for byte in range(256)]


class WordSplitter:
    """Encodes distinct pieces of text: special tokens, normal form and split into words as a vocabulary file says.

    ``encode`` gives the ids of distinct words.
    """

    def __init__(self, vocabulary: str, encode: Callable[[list[str]], Rows]):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(vocabulary)
        self.encode, self.normalize = encode, rules.normalizer.normalize_str
        pattern = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(f"{pattern}| ").findall
        self.special = {token.content: i for i, token in rules.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.unusual = re.compile(rf"\s|{self.special_pattern.pattern}").search

    def _split(self, pieces: list[str]) -> tuple[Rows, np.ndarray]:
        """The ids of each word of some pieces, and the number of pieces before it."""
        coded = pa.array(self.words(self.normalize(" ".join(pieces))), pa.large_string()).dictionary_encode()
        distinct, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        blank = distinct.index(" ") if " " in distinct else -1
        ids, sizes = self.encode(distinct)
        if blank >= 0:
            start = int(sizes[:blank].sum())
            ids, sizes = np.delete(ids, slice(start, start + sizes[blank])), sizes.copy()
            sizes[blank] = 0
        return take_rows((ids, sizes), at), np.cumsum(at == blank)

    def _ids(self, piece: str) -> np.ndarray:
        """The ids of one piece that holds special tokens or rare white space."""
        parts = self.special_pattern.split(piece)
        return np.concatenate([[self.special[part]] if part in self.special else self._split([part])[0][0] for part in parts])

    def __call__(self, pieces: list[str]) -> Rows:
        unusual = {i: self._ids(piece) for i, piece in enumerate(pieces) if self.unusual(piece)}
        usual = np.array([i for i, piece in enumerate(pieces) if piece and i not in unusual], np.int64)
        (ids, sizes), before = self._split([pieces[i] for i in usual])
        ids = np.concatenate([ids, *unusual.values()])
        owners = np.concatenate([np.repeat(usual[before] if len(usual) else before, sizes),
                                 *(np.full(len(own), i) for i, own in unusual.items())])
        order = np.argsort(owners, kind="stable")
        return ids[order].astype(np.int32), np.bincount(owners, minlength=len(pieces))


class PieceEncoder:
    """Turns a text column into token ids by means of ``encode``, a function for distinct pieces."""

    def __init__(self, encode: Callable[[list[str]], Rows], remembered: int = REMEMBERED_PIECES):
        self.encode, self.remembered = encode, remembered
        self.places: dict[str, int] = {}
        self.known: Rows = (np.zeros(0, np.int32), np.zeros(0, np.int64))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offsets at which each text's ids start and end."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        for blank in "\n\t\r":
            texts = pc.replace_substring(texts, blank, " ")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        places = np.fromiter((self.places.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        new = np.flatnonzero(places < 0)
        added = self.encode([pieces[i] for i in new])
        count = len(self.known[1])
        places[new] = count + np.arange(len(new))
        rows = tuple(np.concatenate(pair) for pair in zip(self.known, added))
        if count < self.remembered:
            self.places.update((pieces[i], count + n) for n, i in enumerate(new))
            self.known = rows
        ids, sizes = take_rows(rows, places[coded.indices.to_numpy()])
        bounds = lists.offsets.to_numpy()
        return ids, np.concatenate([[0], np.cumsum(sizes)])[bounds - bounds[0]]
