"""Connected components of a large link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import stored


def component_roots(links: DataFrame) -> DataFrame:
    """Give every linked node the root of its component.

    ``links`` has long columns ``a`` and ``b``, in either order; loops and
    repeats are allowed. Returns ``node`` and ``root``, one row per node that
    has a link to another node; ``root`` is some node of the component, the
    same for all its nodes. No links give no rows.

    In each round every node joins its neighbour of smallest hash (or itself),
    and the links are rewritten between the joined nodes. A round leaves
    a fraction of the nodes, whatever the shape of the component, so few
    rounds are needed. All tables stay distributed; only a row count
    reaches the driver.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    labels = None
    turn = 0
    while not links.isEmpty():
        order = lambda column: F.struct(F.xxhash64(F.lit(turn), column), column.alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(order(F.col("b"))).alias("near"))
        joined = stored(
            nearest.select("node", F.least(F.col("near"), order(F.col("node")))["node"].alias("root")), "joined"
        )
        if labels is None:
            labels = joined
        else:
            step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = stored(
                labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "labels"
            )
        for side in ("a", "b"):
            step = joined.select(F.col("node").alias(side), F.col("root").alias("next"))
            links = links.join(step, side).drop(side).withColumnRenamed("next", side)
        links = stored(
            links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links",
        )
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
