"""What the source references of merged printings mean now.

A merge leaves a table of redirects. Syncs look references up in the printings
and in these redirects, so a price for an absorbed reference goes to the printing
that was kept, and no copy is created again. What a feed says about an absorbed
reference doesn't change the kept printing, which follows its own reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.sources.tables import read_table_if_stored


class References:
    """Printings as a sync should look them up, with the absorbed references among them."""

    def __init__(self, spark: SparkSession, root: str, printings: DataFrame):
        self.printings, self.absorbed = printings, None
        redirects = read_table_if_stored(spark, root, "printing_redirect")
        if redirects is not None:
            # A reference that some printing still has means that printing.
            lost = redirects.filter("absorbed_ref is not null").join(
                printings.select(F.col("source_ref").alias("absorbed_ref")), "absorbed_ref", "left_anti")
            means = lost.groupBy("absorbed_ref").agg(F.min("printing_id").alias("id"))
            self.absorbed = printings.drop("source_ref").join(means, "id").withColumnRenamed("absorbed_ref", "source_ref")
            self.printings = printings.unionByName(self.absorbed)

    def own(self, merged: DataFrame) -> DataFrame:
        """Merged rows without those of absorbed references."""
        return merged if self.absorbed is None else merged.join(self.absorbed.select("source_ref"), "source_ref", "left_anti")
