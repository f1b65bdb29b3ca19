"""Store the token ids of documents as binary files that can be read document by document.

A file is a row of independent zstandard frames, one for each document in
ascending order of document id, holding its ids as little-endian unsigned
32-bit integers. One more frame holds the document ids, as little-endian signed
64-bit integers (the least such number for a null id). A skippable frame ends
the file: the seek table of zstandard's seekable format, with the compressed
and uncompressed size of every frame and the low half of the XXH64 checksum of
its content. Any zstandard program can thus unpack the file, and a reader gets
one document from the table, the frame of ids and that document's frame.

The documents are encoded and compressed where they are read; only frames are
shuffled into order. Each task writes one file under a name of its own. The
list of files is built from what the successful tasks report, so files left by
a lost executor are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.columns import add_column
from cardvault.llm.pieces import TEXT_AT_ONCE, PieceEncoder, Rows, WordSplitter, byte_letters, vocabulary_text
from cardvault.session import scratch_dir

# Numbers of the seekable format: skippable frame, end of the table, and "has checksums".
_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_NULL_ID = -(1 << 63)
LEVEL = 3


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def seek_table(entries: Iterable[tuple[int, int, int]]) -> bytes:
    """The closing frame for frames of the given (compressed size, size, checksum)."""
    body = b"".join(struct.pack("<III", *entry) for entry in entries)
    return (struct.pack("<II", _SKIPPABLE, len(body) + 9) + body
            + struct.pack("<IBI", len(body) // 12, _CHECKSUMS, _SEEKABLE))


class FrameFile:
    """Random access to the documents of one file."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE or flags != _CHECKSUMS:
            raise ValueError("not a file of token frames")
        file.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(file.read(12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.starts = np.cumsum(self.table[:, 0]) - self.table[:, 0]
        self.doc_ids = np.frombuffer(self._frame(count - 1), "<i8")
        self.n_tokens = self.table[:-1, 1] // 4

    def _frame(self, number: int) -> bytes:
        self.file.seek(int(self.starts[number]))
        content = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.table[number, 0])))
        if checksum(content) != self.table[number, 2]:
            raise ValueError(f"frame {number} is damaged")
        return content

    def tokens(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in the file; nothing else is unpacked."""
        return np.frombuffer(self._frame(place), "<u4")


@lru_cache(1)
def _library_encoder(vocabulary: str) -> PieceEncoder:
    """An encoder around the tokenizers library. It stays in the worker process with the words it remembers."""
    from tokenizers import Tokenizer

    tokenize = Tokenizer.from_str(vocabulary).model.tokenize
    letters = dict(enumerate(byte_letters()))

    def encode(words: list[str]) -> Rows:
        rows = [[token.id for token in tokenize(word.encode().decode("latin-1").translate(letters))] for word in words]
        return (np.fromiter((i for row in rows for i in row), np.int32), np.fromiter(map(len, rows), np.int64, len(rows)))

    return PieceEncoder(WordSplitter(vocabulary, encode))


def _compressed(documents: DataFrame, doc_id: str, text: str, vocabulary: str | None, end_id: int | None) -> DataFrame:
    """One frame for each document: its id, the compressed token ids, their size and checksum."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def make():
        encoder = _library_encoder(shared.value)
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        end = b"" if end_id is None else struct.pack("<I", end_id)

        def judge(piece: pa.RecordBatch) -> pa.Array:
            ids, offsets = encoder(piece.column(text))
            data = ids.astype("<u4").tobytes()
            contents = [data[4 * a:4 * b] + end for a, b in zip(offsets[:-1], offsets[1:])]
            return pa.StructArray.from_arrays(
                [pa.array(map(compress, contents), pa.binary()), pa.array(map(len, contents), pa.int64()),
                 pa.array(map(checksum, contents), pa.int64())], names=["data", "size", "checksum"])

        return judge

    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    text = "text"
    return add_column(source, text, "frame", "struct<data: binary, size: bigint, checksum: bigint>", make, ["doc_id"], TEXT_AT_ONCE)


def write_token_frames(documents: DataFrame, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                       vocabulary: str | None = None, end_id: int | None = None) -> DataFrame:
    """Write all documents' token ids to files in ``folder`` and return the list of files.

    Whole texts are encoded by the tokenizers library; null and empty texts give
    no ids but ``end_id``, which is appended to every document. Documents stand
    in ascending order of id over all files, null ids first; repeated ids stay
    side by side. The list has the path of each file, the number of its
    documents and tokens, and the number of tokens before it.
    """
    spark = documents.sparkSession
    # Written first, so that looking for the range of ids doesn't encode the texts twice.
    frames_path = f"{scratch_dir(spark, 'frames')}/frames"
    _compressed(documents, doc_id, text, vocabulary, end_id).write.parquet(frames_path)
    frames = spark.read.parquet(frames_path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = frames.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "frame.checksum")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.zst"
        ids, entries = [], []
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                ids += [_NULL_ID if i is None else i for i in batch.column("doc_id").to_pylist()]
                for frame in batch.column("frame").to_pylist():
                    file.write(frame["data"])
                    entries.append((len(frame["data"]), frame["size"], frame["checksum"]))
            content = np.array(ids, "<i8").tobytes()
            packed = zstandard.ZstdCompressor(level=LEVEL).compress(content)
            file.write(packed)
            file.write(seek_table([*entries, (len(packed), len(content), checksum(content))]))
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_docs": len(ids), "n_tokens": sum(e[1] for e in entries) // 4}])

    # One short row for each file.
    files = sorted(ordered.mapInArrow(write, "part bigint, name string, n_docs bigint, n_tokens bigint").collect())
    before, rows = 0, []
    for file in files:
        rows.append((f"{folder.rstrip('/')}/{file.name}", before, file.n_docs, file.n_tokens))
        before += file.n_tokens
    return spark.createDataFrame(rows, "path string, start bigint, n_docs bigint, n_tokens bigint")


def read_token_frames(files: DataFrame, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The documents of the listed files: id, tokens before it, and its ids as ``tokens`` in their stored bytes.

    With ``doc_ids`` only the frames of those documents are unpacked.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(listed["path"])
            with store.open_input_file(path) as stream:
                file = FrameFile(stream)
                starts = listed["start"] + np.cumsum(file.n_tokens) - file.n_tokens
                places = np.arange(len(file.doc_ids)) if wanted is None else np.flatnonzero(np.isin(file.doc_ids, wanted))
                for at in range(0, len(places), 1000):
                    some = places[at:at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[some], mask=file.doc_ids[some] == _NULL_ID), pa.array(starts[some]),
                         pa.array([file.tokens(i).tobytes() for i in some], pa.binary())], names=["doc_id", "start", "tokens"])

    parts = max(1, files.count())
    return files.repartition(parts).mapInArrow(read, "doc_id bigint, start bigint, tokens binary")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids, read the files back, and report each document's place, size and checksum."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    files = write_token_frames(documents, f"{scratch_dir(spark, 'tokens')}/files", end_id=2)
    return read_token_frames(files).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
