"""Connected components of links between rows, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvault.session import checkpoint_root


def link_components(links: DataFrame) -> DataFrame:
    """Label every row that has a link with the least row of its component.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``label``. Each round takes the least label among the neighbours and then
    the label of the label, so chains shrink by half or more per round. Joins
    read checkpoints on both sides, which lets Spark split the links of a
    node that has very many.
    """
    checkpoint_root(links.sparkSession)
    links = links.filter("a != b")
    edges = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        heard = edges.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("heard"))
        lowered = labels.join(heard, "node").select("node", F.least("label", "heard").alias("next"), F.col("label").alias("before")).checkpoint()
        parents = lowered.select(F.col("node").alias("next"), F.col("next").alias("parent"))
        jumped = lowered.join(parents, "next").select("node", F.least("next", "parent").alias("label"), "before").checkpoint()
        labels = jumped.select("node", "label")
        if jumped.filter("label < before").isEmpty():
            return labels
