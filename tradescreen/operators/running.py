"""Running totals over one long ordered series, without putting it on one task.

A window without a partition key sends all rows to a single task. Here the
series is cut into ranges. Totals run within each range in parallel; the totals
of all earlier ranges, a table with one row per range, are then added on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How to total a column, and how to put two totals together.
TOTALS = {
    "sum": (F.sum, Column.__add__),
    "product": (F.product, Column.__mul__),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def running_total(df: DataFrame, ranges: str, order: Column | str, value: str, kind: str, name: str, backwards: bool = False) -> DataFrame:
    """``df`` with the running ``kind`` of ``value`` as column ``name``.

    ``ranges`` is a column of range numbers that ascend with the series, or
    descend if ``backwards``; there should be at most some thousands. ``order``
    sorts the rows within a range. Rows with equal order are taken one after
    another.
    """
    total, joined = TOTALS[kind]
    here = Window.partitionBy(ranges).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = df.groupBy(ranges).agg(total(value).alias("total"))
    earlier = sums.select(F.col(ranges).alias("earlier"), F.col("total").alias("before"))
    is_earlier = F.col("earlier") > F.col(ranges) if backwards else F.col("earlier") < F.col(ranges)
    before = sums.join(F.broadcast(earlier), is_earlier).groupBy(ranges).agg(total("before").alias("before"))
    own = df.withColumn(name, total(value).over(here)).join(F.broadcast(before), ranges, "left")
    return own.withColumn(name, F.when(F.col("before").isNull(), F.col(name)).otherwise(joined(F.col(name), F.col("before")))).drop("before")
