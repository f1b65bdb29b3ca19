"""Add one computed column to a table of texts, batch by batch, inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from cardvault.llm.arrays import SLICE_BYTES, slices

# Rows are handed to Python in batches of about this many bytes, as a fixed number of long texts could take any room.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Makes, once per task, the function from a piece of a batch to the new column.
ColumnMaker = Callable[[], Callable[[pa.RecordBatch], pa.Array]]


def map_batches(table: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``table.mapInArrow`` with batches of bounded size; a session that allows larger ones is set to the bound."""
    conf = table.sparkSession.conf
    if int(conf.get(_BATCH_SETTING, f"{BATCH_BYTES + 1}").rstrip("b")) > BATCH_BYTES:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))

    def run_and_tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_memory_back()

    return table.mapInArrow(run_and_tidy, schema)


def give_memory_back() -> None:
    """Return freed memory to the system: a Python worker outlives its task, and other workers and the JVM share its machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until the table has no such column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_column(table: DataFrame, text: str, into: str, kind: str, make: ColumnMaker,
               keep: Sequence[str] | None = None, at_once: int = SLICE_BYTES) -> DataFrame:
    """``table`` with a new last column ``into`` of the SQL type ``kind``.

    A column of that name already in the table is replaced. ``keep`` names the
    columns to return beside the new one (by default all); the new column's
    function sees every column of ``table``, in pieces of about ``at_once``
    bytes of text.
    """
    kept = [name for name in (table.columns if keep is None else keep) if name != into]
    new = StructField(into, _parse_datatype_string(kind))
    schema = StructType([*(table.schema[name] for name in kept), new])
    arrow_kind = to_arrow_type(new.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = make()
        for piece in slices(batches, text, at_once):
            column = judge(piece)
            yield pa.RecordBatch.from_arrays([*(piece.column(name) for name in kept), column.cast(arrow_kind)],
                                             names=[*kept, into])

    return map_batches(table, run, schema)
