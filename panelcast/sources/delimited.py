"""Comma-separated text with a header that gives back exactly what was written.

Spark's own defaults lose details on the way: an empty text returns as null, blanks around a text
are cut, columns are taken by position, and text that is no number becomes null. Here nulls are
empty fields and empty texts are quoted ones, columns are found by their names in the header, and
text that does not fit its declared type stops the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"
_WHOLE = r"^[+-]?[0-9]+$"


def write_delimited(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new folder of text files, each with the header.

    A text may hold line breaks, so one task has to read a whole file; `rows_per_file` keeps files small.
    """
    df.write.options(**_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def _typed(name: str, kind: T.DataType) -> Column:
    text = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(kind, T.IntegralType):
        fits &= text.rlike(_WHOLE)
    elif isinstance(kind, T.NumericType):
        fits &= text.rlike(_NUMBER)
    wrong = F.raise_error(F.concat(F.lit(f"column {name} holds text that is no {kind.simpleString()}: "), text))
    return F.when(text.isNull(), F.lit(None).cast(kind)).when(fits, value).otherwise(wrong.cast(kind)).alias(name)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of `schema`, found by name in the header, in the order of `schema`.

    A missing column, a line with too few or too many fields, files whose headers differ, and text
    that does not fit its column's type are errors. Other columns are ignored.
    """
    # empty fields come back as this mark, which no text can hold by chance
    options = _FORMAT | {"multiLine": True, "nullValue": f"null-{uuid.uuid4().hex}", "emptyValue": "", "mode": "FAILFAST", "enforceSchema": False}
    found = spark.read.options(**options).csv(path).columns
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    texts = spark.read.options(**options).schema(T.StructType([T.StructField(c, T.StringType()) for c in found])).csv(path)
    return texts.select(*(_typed(f.name, f.dataType) for f in schema))
