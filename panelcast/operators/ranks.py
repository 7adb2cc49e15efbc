"""Exact quantiles of many columns without bringing a column together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import bounded_broadcast

MAX_BROADCAST_RANGES = 1_000_000


def exact_quantiles(long: DataFrame, wanted: list[float], accuracy: int = 10_000) -> DataFrame:
    """Per column of ``long`` (column, v): ``n`` and ``q``, its quantiles interpolated between neighbouring values.

    A sketch first gives a narrow range of values around each wanted rank. One more pass counts
    what lies below each range and how often each value in it occurs. So only about 6 / accuracy of
    a column's values are ever ordered, repeated values count as one, and the result is exact. A column with few
    values is its own range. A sketch that misses the rank is an error, never a wrong quantile.
    """
    margin = 3.0 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for p in wanted for side in (-margin, margin)]
    sketch = long.groupBy("column").agg(
        F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"), F.percentile_approx("v", edges, accuracy).alias("e")
    )
    few = F.col("n") <= 2 * accuracy
    ranges = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                (F.lit(p) * (F.col("n") - 1)).alias("at"),
                F.when(few, F.col("least")).otherwise(F.col("e")[2 * i]).alias("low"),
                F.when(few, F.col("most")).otherwise(F.col("e")[2 * i + 1]).alias("high"),
            )
            for i, p in enumerate(wanted)
        ]
    )
    sought = bounded_broadcast(sketch.where("n > 0").select("column", "n", ranges.alias("ranges")), MAX_BROADCAST_RANGES)

    near = long.where(F.col("v").isNotNull()).join(sought, "column").select("column", "n", "v", F.explode(F.filter("ranges", lambda r: F.col("v") <= r.high)).alias("r"))
    # all values below a range share the key null, which comes first in order
    held = F.when(F.col("v") >= F.col("r.low"), F.col("v"))
    counted = near.groupBy("column", "n", F.col("r.i").alias("i"), F.col("r.at").alias("at"), held.alias("v")).agg(F.count(F.lit(1)).alias("times"))
    upto = F.sum("times").over(Window.partitionBy("column", "i").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.withColumn("upto", upto)

    def value_at(rank):
        return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("times")), F.col("v")))

    found = placed.groupBy("column", "n", "i", "at").agg(value_at(F.floor("at")).alias("a"), value_at(F.ceil("at")).alias("b"))
    part = F.col("at") - F.floor("at")
    between = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((1 - part) * F.col("a") + part * F.col("b"))
    value = F.coalesce(between, F.raise_error(F.lit("the sketch missed a wanted rank")).cast("double"))
    in_order = F.array_sort(F.collect_list(F.struct("i", value.alias("value"))))
    return found.groupBy("column", "n").agg(F.transform(in_order, lambda x: x.value).alias("q"))
