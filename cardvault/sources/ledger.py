"""Additions to tables that become valid together.

A long job that runs in steps writes what a step adds to a folder of its own,
and then commits it: one row, in one file, that names the folder. A file appears
whole or not at all, so a reader sees all tables of a step or none of them, and
what a stopped step has left behind is never read. The cursor of the job is one
of those tables, and so always agrees with the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT = "step bigint, part string"


class Ledger:
    """The committed steps below one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # No row, but from now on there is a folder to read.
        spark.createDataFrame([], _COMMIT).write.mode("append").parquet(f"{self.root}/commits")

    def parts(self) -> list[str]:
        """The folders of all committed steps in order: one short row for each run of the job."""
        commits = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/commits")
        return [row.part for row in sorted(commits.collect())]

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """The rows that all steps have added to a table."""
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{part}/{table}.parquet" for part in parts))

    def new_part(self) -> str:
        """A name for the folder of the next step."""
        return f"part-{uuid.uuid4().hex}"

    def commit(self, part: str, tables: Mapping[str, DataFrame] | None = None) -> None:
        """Write the given tables to the step's folder and make everything in it valid."""
        for name, rows in (tables or {}).items():
            rows.write.parquet(f"{self.root}/{part}/{name}.parquet")
        row = self.spark.createDataFrame([(len(self.parts()), part)], _COMMIT)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
