"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links lead to) for all nodes in ``a`` and ``b``.

    Each round gives a node the smallest label among its neighbours and then that label's
    own label, so long chains shorten quickly.  Labels are written between rounds.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.toDF("other", "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("lower"), "component")
        owner = labels.select(F.col("node").alias("lower"), F.col("component").alias("beyond"))
        step = lower.join(owner, "lower", "left").select("node", F.least("lower", "beyond").alias("component"), F.col("component").alias("before")).checkpoint()
        labels = step.select("node", "component")
        if step.where("component != before").isEmpty():
            return labels
