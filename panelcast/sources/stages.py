"""Stage tables that one job writes and later jobs read, rebuilt only when their inputs changed.

Every build of a table goes into a folder of its own. Once it is complete, one row in the table's
`versions` names the folder and what it was built from. Readers take the newest row, so they never
see half a table, and a job that stops midway leaves the previous version in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.sinks import write_table

VERSIONS = "number long, folder string, inputs string"


@dataclass
class Stage:
    """A published table, and the version that was read."""

    table: DataFrame
    version: str


class StageTables:
    def __init__(self, spark: SparkSession, root: str, inputs: tuple[str, ...] = ()):
        self.spark, self.root, self.inputs = spark, root.rstrip("/"), inputs

    def newest(self, name: str):
        """The newest row of a table's versions, or None."""
        try:
            versions = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/{name}/versions")
            return versions.orderBy(F.desc("number"), "folder").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def publish(self, name: str, inputs: list[str], make: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> Stage:
        """The published table if it was built from these inputs; else build, write and publish it.

        `inputs` are versions of other stages or fingerprints of files, in a fixed order.
        """
        newest, built_from = self.newest(name), " ".join(inputs)
        if newest is None or newest.inputs != built_from:
            folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
            write_table(make(), folder, partition_by, self.inputs)
            row = (newest.number + 1 if newest else 1, folder, built_from)
            self.spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}/versions")
            newest = self.newest(name)
        return Stage(self.spark.read.parquet(newest.folder), newest.folder.rsplit("/", 1)[1])


def file_fingerprint(table: DataFrame) -> str:
    """Changes when any file of a table is added, removed or written again; only file properties are read."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"
