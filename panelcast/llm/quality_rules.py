"""Quality rules for documents and for the hosts that they come from, in SQL functions only.

Each document is measured once. Its rule failures are summed by host, and each host's failure
rates are shrunk towards the rate of all hosts with a beta prior fitted to them, so a host with
three documents is not condemned for one. A host that fails too often takes down its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import materialize

BLANK = r"[ \t-\r]"

#: Rules whose failures are counted by host, over the columns of measures().
HOST_RULES = {
    "few_or_repeated_words": "base_failed",
    "many_symbols": "20 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines > 20",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeated_runs(words: Column) -> Column:
    """How many words lie in three-word runs that occur twice or more in the same array."""

    def runs(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(own) - 2), lambda i: F.struct(F.xxhash64(own[i - 1], own[i], own[i + 1]).alias("h"), i.alias("i")))

    def repeated(run: Column) -> Column:
        twin = lambda k: ((k > 1) & (run[k - 1].h == F.get(run, k - 2).h)) | ((k < F.size(run)) & (run[k - 1].h == F.get(run, k).h))
        return F.transform(F.filter(F.sequence(F.lit(1), F.size(run)), twin), lambda k: run[k - 1].i)

    def covered(first: Column) -> Column:
        step = lambda k: F.least(F.lit(3), F.coalesce(F.get(first, k), F.lit(1 << 30)) - first[k - 1])
        return F.when(F.size(first) > 0, F.aggregate(F.sequence(F.lit(1), F.size(first)), F.lit(0), lambda sum_, k: sum_ + step(k))).otherwise(0)

    many = _let(F.sort_array(runs(words)), lambda run: _let(F.sort_array(repeated(run)), covered))
    return F.when(F.size(words) > 3, many).otherwise(0)


def measures(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Per document: doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = F.filter(F.split(text, BLANK + "+"), lambda word: word != "")
    counted = docs.select(
        F.col("doc_id"),
        F.col(host_col).alias("host"),
        F.length(F.regexp_replace(text, BLANK + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _let(words, lambda own: F.struct(F.size(own).cast("long").alias("n"), _words_in_repeated_runs(own).cast("long").alias("repeated"))).alias("words"),
    )
    return counted.select("doc_id", "host", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("words.repeated").alias("n_repeat_words")).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    )


def bad_hosts(measured: DataFrame, rules: dict[str, str], limit: float) -> DataFrame:
    """Hosts with a shrunk failure rate above `limit` under any rule, as the column `host`."""
    sums = [F.count_if(F.expr(test)).alias(f"failed_{k}") for k, test in enumerate(rules.values())]
    hosts = materialize(measured.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("n"), *sums))
    rates = [F.col(f"failed_{k}") / F.col("n") for k in range(len(rules))]
    moments = hosts.agg(F.avg(1 / F.col("n")), *(f(r) for r in rates for f in (F.avg, F.var_pop))).first()
    bad = F.lit(False)
    for k, rate in enumerate(rates):
        mean, variance = moments[2 * k + 1] or 0.0, moments[2 * k + 2] or 0.0
        # Moments of a beta distribution. Rates of small hosts also differ by chance, by mean * (1 - mean) / n
        # for n documents if all hosts were alike; only what lies beyond that tells how much hosts differ.
        chance = mean * (1 - mean) * (moments[0] or 0.0)
        differ = (variance - chance) / (1 - moments[0]) if moments[0] and moments[0] < 1 else 0.0
        weight = min(max(mean * (1 - mean) / differ - 1, 1.0), 1000.0) if differ > 0 else 1000.0
        bad = bad | ((rate * F.col("n") + mean * weight) / (F.col("n") + weight) > limit)
    return hosts.where(bad).select("host")


def judge_documents(docs: DataFrame, host_col: str = "source", rules: dict[str, str] | None = None, limit: float = 0.5) -> DataFrame:
    """Per document its measures, base_failed, and kept.

    A document is kept if it passes the base rules and its host's shrunk failure rates stay
    within `limit`. A null text has no words and fails; a document without a host is judged alone.
    Repeated rows each give a row; an empty table gives an empty result.
    """
    measured = materialize(measures(docs, host_col))
    bad = bad_hosts(measured, HOST_RULES if rules is None else rules, limit).withColumn("bad_host", F.lit(True))
    judged = measured.join(bad, "host", "left").withColumn("kept", ~F.col("base_failed") & F.col("bad_host").isNull())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    return judge_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
