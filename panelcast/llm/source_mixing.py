"""Mixes document sources to target weights with hash thresholds, in SQL functions only.

Every document has a fixed hash. A source gives its documents below a threshold, so one filter
takes them and nothing is sorted. The threshold comes from a histogram: words by source and hash
range. The ranges that fit the source's budget are taken whole, and only the range in which the
budget ends is counted again, in finer ranges. A source with a third of all documents costs as
many histogram rows as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
HASHES = 1 << 58
PARTS = 4096
STEPS = 40


def measured(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Per document: doc_id, source, size (its words; a null text has none) and hash."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 6)
    return docs.select("doc_id", F.col(source_col).alias("source"), size.alias("size"), place.alias("hash"))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(source, weight): the weights in turn over the sources by code point, null last.

    The table has one short row for each source, so it may be numbered in one piece.
    """
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.lit(list(weights)), (at % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(measured: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """Per source: source_size and target, the words that it gives to a mixture as large as all documents.

    A target stops at `most` times its source's size, and the rest is shared by weight among the
    others. Sources reach that stop in the order of size by weight, so one running sum finds the
    level at which all targets add up to the total.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    both = sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    earlier = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - most * earlier("source_size")) / (F.sum("weight").over(everything) - earlier("weight"))
    return (
        both.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("source_size") * float(most), F.col("weight") * F.col("level")).alias("target"))
    )


def budget_rules(measured: DataFrame, targets: DataFrame, most: int = 3, tolerance: float = 0.001, parts: int = PARTS) -> DataFrame:
    """Per source an array `rules` of (first, below, largest), which fill its target.

    Copy k of a document (from 0) has the place k * HASHES + hash. The mixture holds a copy if, by one
    of the rules, its place lies from `first` up to `below` and the document has at most `largest`
    words. The first rule takes the whole rounds of the source that the target covers. The next fills
    the rest up to a document that no longer fits. Later ones begin behind that document and take what
    still fits, until what is left is within `tolerance` of the target.
    """
    end = F.lit(most * HASHES).cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budgets = targets.select("source", "target", (rounds * HASHES).alias("low"), F.round(F.col("target") - rounds * F.col("source_size")).cast("long").alias("room"))
    state = materialize(
        budgets.select(
            F.col("source").alias("of"), "room", (F.col("target") * tolerance).alias("enough"), F.expr(f"room > target * {tolerance}").alias("open"),
            F.col("low").alias("first"), "low", end.alias("high"), F.col("room").alias("largest"),
            F.expr(f"array(struct(0L as first, low as below, {2**63 - 1}L as largest))").alias("rules"),
        )
    )
    width = F.expr(f"greatest((high - low + {parts - 1}) div {parts}, 1)")
    for _ in range(STEPS):
        searched = state.where("open").select("of", "room", "low", "high", "largest", width.alias("width"))
        if searched.isEmpty():
            break
        fitting = measured.where("size > 0").join(searched, F.col("source").eqNullSafe(F.col("of")) & F.expr("size <= largest"))
        copies = fitting.select("of", "room", "low", "high", "width", "size", F.explode(F.expr(f"transform(sequence(0L, {most - 1}L), k -> k * {HASHES} + hash)")).alias("place"))
        counted = copies.where("place >= low and place < high").groupBy("of", "room", F.expr("(place - low) div width").alias("part")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies"))
        summed = counted.withColumn("up_to", F.sum("size").over(Window.partitionBy("of").orderBy("part")))
        found = summed.groupBy(F.col("of").alias("found")).agg(
            F.max(F.expr("if(up_to <= room, up_to, 0)")).alias("taken"),
            F.min(F.expr("if(up_to > room, struct(part, copies), null)")).alias("split"),
        )
        # the part in which the budget ends begins at `edge`; without one, all that was searched fits
        step = state.join(found, F.col("of").eqNullSafe(F.col("found")), "left").withColumn("width", width)
        step = step.withColumns({"edge": F.expr("coalesce(low + split.part * width, high)"), "rest": F.expr("room - coalesce(taken, 0)")})
        step = step.withColumn("alone", F.expr("coalesce(split.copies = 1 or width = 1, false)"))
        step = step.withColumn("ended", F.expr("open and (split is null or alone or rest <= enough)"))
        state = materialize(
            step.select(
                "of", F.expr("if(open, rest, room)").alias("room"), "enough", F.expr("open and split is not null and rest > enough").alias("open"),
                F.expr("if(alone, edge + width, first)").alias("first"), F.expr("if(alone, edge + width, edge)").alias("low"),
                F.when(F.col("alone"), end).otherwise(F.col("edge") + F.col("width")).alias("high"), F.expr("if(alone, rest, largest)").alias("largest"),
                F.expr("if(ended, concat(rules, array(struct(first, edge as below, largest))), rules)").alias("rules"),
            )
        )
    return state.select(F.col("of").alias("source"), F.expr("if(open, concat(rules, array(struct(first, low as below, largest))), rules)").alias("rules"))


def mixed(docs: DataFrame, weights: DataFrame | tuple[int, ...], source_col: str = "source", most: int = 3) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and copies, how often the mixture holds it.

    `weights` is a table (source, weight) for all sources, or weights that the sources get in turn.
    A document is taken whole, `most` times at most. A long one that no longer fits a budget is passed
    over, and short ones are repeated instead. A source so misses its target by about 0.1 %; by more only
    if it has few documents or one that holds most of its words. Equal rows share a hash and go together.
    A null source is a source; a null or blank text has size 0. An empty table gives an empty result.
    """
    sized = materialize(measured(docs, source_col))
    if not isinstance(weights, DataFrame):
        weights = cyclic_weights(sized.select("source").distinct(), weights)
    targets = materialize(source_targets(sized, weights, most))
    plan = targets.join(budget_rules(sized, targets, most).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("source")
    held = f"k -> exists(rules, rule -> k * {HASHES} + hash >= rule.first and k * {HASHES} + hash < rule.below and size <= rule.largest)"
    copies = F.expr(f"cast(size(filter(sequence(0L, {most - 1}L), {held})) as bigint)").alias("copies")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", copies)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mixture takes of every document, with sources weighing 5, 2 and 1 in turn."""
    mixture = mixed(spark.read.parquet(f"{base_dir}/documents.parquet"), (5, 2, 1))
    return mixture.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
