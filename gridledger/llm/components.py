"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.mixing import written


def components(edges: DataFrame) -> DataFrame:
    """Columns node and label (the smallest node reachable) for every node of the edges a, b.

    Each step takes the smallest label among neighbours, then the label of that label, so that long chains shrink
    by half. Each step is written to the shared checkpoint folder.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        next_ = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("n"), F.col("label").alias("far"))
        next_ = written(next_.join(jump, next_["label"] == jump["n"], "left").select("node", "old", F.least("label", "far").alias("label")))
        changed = not next_.where("old <> label").isEmpty()
        labels = next_.select("node", "label")
        if not changed:
            return labels
