"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every end of ``links`` (columns ``a``, ``b``).

    Each round takes the smallest label next door and then the label's own
    label, so a chain of n links needs about log n rounds. Nodes without a link
    are not listed.
    """
    both = stored(links.select("a", "b").filter("a <> b").union(links.select("b", "a").filter("a <> b")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"),
                                                 F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = stored(lower.join(jump, "label").select("node", "was", F.least("label", "next").alias("component")), "labels")
        if not moved.filter("was <> component").head(1):
            return labels
        labels = moved.drop("was")
