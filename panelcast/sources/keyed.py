"""A table with one row per key, in partitions, in which an upsert rewrites only what it changes.

Each partition lies in a folder of its own. One row in `versions` names the folders that make up
the table. An upsert writes new folders for the partitions that it touches and then adds such a row,
so readers see all of an upsert or nothing, and one that stops midway can simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import materialize

VERSIONS = "number long, folders map<string,string>"


class KeyedTable:
    """Rows of `schema`, one for each value of `keys`: the one that comes last by `order`.

    `part` gives a row's partition from its key, as a short text without slashes, never null. One
    job at a time may write; any number may read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: tuple[str, ...], order: Callable[[], Column], part: Callable[[], Column]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)
        self.order, self.part = order, part

    def newest(self) -> tuple[int, dict[str, str]]:
        """The number of the newest version and its folder for each partition; 0 and none for a new table."""
        try:
            row = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions").orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        return row.number, row.folders

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._rows(sorted(self.newest()[1].values()))

    def _last(self, rows: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*self.schema.names), self.order()).alias("last")
        return rows.select(*self.schema.names).groupBy(*self.keys).agg(last).select("last.*")

    def upsert(self, changes: DataFrame) -> list[str]:
        """Add new keys, and replace rows that come earlier by the order; returns the partitions rewritten.

        Changes that the table already holds, or that are older than what it holds, touch nothing.
        """
        number, folders = self.newest()
        changed = self._last(changes)
        if folders:
            held = self.read().select(*self.keys, self.order().alias("held"))
            newer = F.col("held").isNull() | (self.order() > F.col("held"))
            changed = changed.join(held, self.keys, "left").where(newer).select(*self.schema.names)
        changed = materialize(changed)
        touched = sorted(r[0] for r in changed.select(self.part().cast("string")).distinct().collect())
        if touched:
            folder = f"{self.root}/{uuid.uuid4().hex}"
            merged = self._last(self._rows([folders[p] for p in touched if p in folders]).unionByName(changed))
            merged.withColumn("part", self.part().cast("string")).write.partitionBy("part").parquet(folder)
            row = (number + 1, folders | {p: f"{folder}/part={p}" for p in touched})
            self.spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return touched
