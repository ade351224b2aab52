"""Connected components of a link table, by rounds of joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every document of a link table with the smallest id it can reach.

    ``links`` has columns ``a`` and ``b`` (ids; order and repeats do not
    matter). Returns one row per linked id: ``id``, ``component_id``. An empty
    link table gives an empty result.

    Each round takes, for every id, the smallest label among itself and its
    neighbours, then follows that label once more, which doubles the reach of
    labels along chains. Labels are written to shared storage after each round.
    """
    pairs = links.select("a", "b").where("a <> b")
    both = stored(pairs.union(pairs.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("other"), "label"), "other")
                .groupBy("id").agg(F.min("label").alias("near")))
        hooked = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("root"))
        moved = stored(hooked.join(jump, "label", "left")
                       .select("id", "old", F.coalesce(F.least("root", "label"), "label").alias("label")), "labels")
        changed = moved.where("label <> old").limit(1).count()
        labels = moved.select("id", "label")
        if not changed:
            return labels.withColumnRenamed("label", "component_id")
