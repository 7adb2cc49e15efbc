"""Shapley feature attributions for any fitted model, by seeded permutation sampling
(Strumbelj and Kononenko 2014), as one Spark job.

For each explained row, ``n_samples`` background rows are drawn (by hash of row and sample id,
so no all-pairs join) with one random feature order each. Along an order the features switch
from the background value to the row's value one at a time; the model scores every hybrid in a
single ``transform``, and a window over the (row, sample) group turns consecutive scores into
marginal contributions. Averages over samples estimate the attributions; a final efficiency
correction spreads the remaining gap so that each row's attributions sum to its prediction
minus the mean prediction over the whole background, in proportion to each feature's sampling
variance.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.seasons import name_array


def _indexed(df: DataFrame, key: str) -> DataFrame:
    """Dense 0-based index in (year, county, value) order via per-year offsets (no global sort)."""
    per_year = df.groupBy("year").agg(F.count(F.lit(1)).alias("c"))
    offsets = per_year.select(
        "year", F.sum("c").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)).alias("off")
    ).fillna(0, ["off"])
    w = Window.partitionBy("year").orderBy("county", F.col("value").asc_nulls_first())
    return df.withColumn("rn", F.row_number().over(w)).join(F.broadcast(offsets), "year").withColumn(
        key, (F.col("off") + F.col("rn") - 1).cast("long")
    ).drop("off", "rn")


def shapley_values(
    scorer: Transformer,
    explain: DataFrame,
    background: DataFrame,
    names: list[str],
    x_col: str = "x_sel",
    n_samples: int = 32,
    seed: int = 7,
) -> DataFrame:
    """Per explained row and feature: ``t`` (row index), ``feature``, ``phi``.

    ``scorer`` maps an array column ``x_col`` to ``prediction``; ``explain`` and ``background``
    hold ``x_col`` plus year, county and value used for a deterministic row order.
    """
    p = len(names)
    bg = _indexed(background, "b").select("b", F.col(x_col).alias("z"))
    n_bg = bg.count()
    if n_bg == 0:
        raise ValueError("empty background")
    base_pred = scorer.transform(bg.withColumnRenamed("z", x_col)).agg(F.avg("prediction")).first()[0]
    rows = _indexed(explain, "t").select("t", F.col(x_col).alias("x"))
    samples = rows.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1)))).withColumn(
        "b", F.pmod(F.xxhash64("t", "k", F.lit(seed)), F.lit(n_bg))
    ).join(bg, "b")
    order = F.array_sort(
        F.transform(F.sequence(F.lit(0), F.lit(p - 1)), lambda j: F.struct(F.xxhash64("t", "k", j, F.lit(seed)).alias("h"), j.alias("j")))
    )
    samples = samples.withColumn("perm", F.transform(order, lambda s: s["j"]))
    samples = samples.withColumn(
        "pos", F.transform(F.sequence(F.lit(0), F.lit(p - 1)), lambda j: F.array_position(F.col("perm"), j) - 1)
    )
    hybrids = samples.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(p)))).withColumn(
        x_col,
        F.transform(F.col("pos"), lambda q, j: F.when(q < F.col("i"), F.element_at("x", j + 1)).otherwise(F.element_at("z", j + 1))),
    )
    scored = scorer.transform(hybrids.select("t", "k", "i", "perm", x_col))
    w = Window.partitionBy("t", "k").orderBy("i")
    steps = scored.withColumn("delta", F.col("prediction") - F.lag("prediction").over(w)).filter(F.col("i") > 0)
    steps = steps.withColumn("j", F.element_at("perm", F.col("i")))
    full = scored.filter(F.col("i") == p).groupBy("t").agg(F.first("prediction").alias("fx"))
    est = steps.groupBy("t", "j").agg(F.avg("delta").alias("phi0"), F.var_pop("delta").alias("var"))
    tot = Window.partitionBy("t")
    est = est.join(full, "t").withColumn("gap", F.col("fx") - F.lit(base_pred) - F.sum("phi0").over(tot))
    share = F.when(F.sum("var").over(tot) > 0, F.col("var") / F.sum("var").over(tot)).otherwise(F.lit(1.0 / p))
    lit_names = name_array(names)
    return est.select(
        "t", F.element_at(lit_names, F.col("j") + 1).alias("feature"),
        (F.col("phi0") + share * F.col("gap")).alias("phi"),
        F.col("fx").alias("prediction"), F.lit(base_pred).alias("base_prediction"),
    )


def importance(phi: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature, ranked (1 = largest, ties by name)."""
    agg = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_shap"))
    return agg.select(
        "feature", "mean_abs_shap",
        F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))).cast("int").alias("rank"),
    )
