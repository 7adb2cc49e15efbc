"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent letter n-grams, most frequent first. A
document gets the language whose profile its own list disturbs least: the distance adds up how
far each of its n-grams is out of place, with the full list length for one that is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.memory import give_back, lean_batches
from panelcast.llm.spans import slices
from panelcast.session import bounded_broadcast, materialize

PROFILE = 300
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all one- to three-character runs of lower-cased letters, with word edges as a blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    code = np.where(_letters()[points], points + 2, 1)
    blank = code == 1
    code = code[~blank | np.concatenate([[True], ~blank[:-1]])]
    blank = code == 1
    one, two = code[~blank], code[:-1] << 21 | code[1:]
    three = (two[:-1] << 21 | code[2:])[~blank[1:-1]]
    return np.concatenate([one, two, three]) if len(one) else one


def _top(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    distinct, times = np.unique(codes, return_counts=True)
    if len(distinct) > size:
        least = np.partition(times, len(times) - size)[len(times) - size]
        distinct, times = distinct[times >= least], times[times >= least]
    return distinct[np.lexsort((distinct, -times))][:size]


def _drawn(docs: DataFrame, lang_col: str, sample: int) -> DataFrame:
    """(lang, text) of about `sample` documents of each non-null language, the same on every run."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col("text").isNotNull()).select(F.col(lang_col).alias("lang"), "text")
    share = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    return labelled.join(bounded_broadcast(materialize(share), 10_000), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("lang", "text")


def learn_profiles(docs: DataFrame, lang_col: str = "lang", sample: int = 3000, size: int = PROFILE) -> dict[str, list[int]]:
    """A profile for each non-null language, from about `sample` of its documents.

    The sample is drawn by a hash of the text, so it is the same on every run. A language with
    fewer documents uses all of them. The result holds `size` numbers a language.
    """
    drawn = _drawn(docs, lang_col, sample)

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for table in tables for part in slices(table, 1, 1 << 20)):
            rows = batch.to_pylist()
            for lang in sorted({r["lang"] for r in rows}):
                codes, times = np.unique(np.concatenate([ngrams(r["text"]) for r in rows if r["lang"] == lang]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(times)], ["lang", "code", "times"])

    totals = drawn.mapInArrow(lean_batches(count), "lang string, code long, times long").groupBy("lang", "code").agg(F.sum("times").alias("times"))
    ranked = totals.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("times")).alias("t"), "code"))), 1, size).alias("top"))
    return {r.lang: [x.code for x in r.top] for r in ranked.collect() if r.top}


def learn_limits(docs: DataFrame, profiles: dict[str, list[int]], lang_col: str = "lang", sample: int = 3000) -> dict[str, float]:
    """The least score by which a text counts as being in each language.

    It is three quarters of the score that 99 % of the language's own documents reach, so short or
    unusual texts of the language stay above it.
    """
    judged = _drawn(docs, lang_col, sample).select("lang", predictor(profiles)(F.col("text")).alias("found"))
    own = judged.where(F.col("found.lang") == F.col("lang")).groupBy("lang").agg(F.percentile_approx("found.score", 0.01, 10_000).alias("low"))
    return {r.lang: 0.75 * r.low for r in own.collect()}


def predictor(profiles: dict[str, list[int]], size: int = PROFILE, limits: dict[str, float] | None = None) -> Callable[[Column], Column]:
    """A column function from text to struct<lang, score>.

    The score is the agreement of the ranks, from 0 (nothing shared) to 1 (equal lists). A null
    text or one without a letter gets `und` and 0; ties go to the first language by name.
    With limits, a text that shares nothing with any language or scores below the limit of its best
    one gets `und` too.
    """
    langs = sorted(profiles)
    codes = np.array(sorted({c for p in profiles.values() for c in p}), np.int64)
    ranks = np.full((len(codes) + 1, len(langs)), -1, np.int32)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(codes, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        own = _top(ngrams(text), size) if text and langs else ()
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(codes, own)
        at[(at == len(codes)) | (codes[np.minimum(at, len(codes) - 1)] != own)] = len(codes)
        rank = ranks[at]
        away = np.where(rank < 0, size, np.abs(rank - np.arange(len(own))[:, None])).sum(0)
        best = int(np.argmin(away))
        score = float(1 - away[best] / (size * len(own)))
        if limits is not None and (score <= 0 or score < limits.get(langs[best], 0.0)):
            return UNKNOWN, score
        return langs[best], score

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [judge(t.as_py()) for t in texts]
        give_back()
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score; profiles come from the others' labels.

    A document whose held_out is null (it has no id) is not learned from and counts as not held
    out. Repeated rows each give a row; an empty table gives an empty result.
    """
    predict = predictor(learn_profiles(docs.where(~held_out)))
    judged = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), predict(F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a third of the ids is held out from learning."""
    return identify(spark.read.parquet(f"{base_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents, with the same columns, in which a language could be recognised.

    Texts in a language or script that no label names score below the limits and are left out. If
    no document has a label, there is nothing to judge by and all documents stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    predict = predictor(profiles, limits=learn_limits(docs, profiles))
    return docs.where(predict(F.col("text")).getField("lang") != UNKNOWN)
