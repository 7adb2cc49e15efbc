"""Keep the current observation per station and day, and the weekly statistics, up to date from
the feed read as a stream.

Each micro-batch is reduced per (station, day) to its latest receipt (combined map-side) and
written under its batch id into a keyed upsert log. Reading the table resolves every key to the
row with the greatest receipt time, so a revision arriving months late replaces the older value
and an older receipt arriving later never wins. A batch re-run after a restart rewrites its own
folder, so the log neither loses nor doubles records; ``compact`` folds the log into one
snapshot. Weekly statistics are recomputed only for the (station, season, week) groups that a
batch touched, from the resolved table, and logged the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast import config
from panelcast.functions import calendar as cal
from panelcast.operators import observations as obs
from panelcast.operators import seasons as ss
from panelcast.sources.tables import SCHEMAS, table_path
from panelcast.session import work_dir

KEYS = ("station", "day")
CURRENT_COLUMNS = ["station", "day", *config.MEASURES, "received_at"]
STATS_KEYS = ("station", "season", "week", "measure")


# The feed's current record per station and day: the row received last.
CURRENT_FEED_SQL = """
WITH parsed AS (
  SELECT station, CAST(try_strptime(day, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN lower(CAST(gdd_50_86 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE gdd_50_86 END AS gdd_50_86,
         CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(precip AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE precip END AS precip,
         CASE WHEN regexp_matches(trim(era5land_srad), '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(era5land_srad) AS DOUBLE) END AS era5land_srad,
         CASE WHEN regexp_matches(trim(era5land_soilt4_avg), '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(era5land_soilt4_avg) AS DOUBLE) END AS era5land_soilt4_avg,
         CASE WHEN regexp_matches(trim(era5land_soilm4_avg), '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(era5land_soilm4_avg) AS DOUBLE) END AS era5land_soilm4_avg,
         received_at
  FROM daily_obs
  WHERE regexp_full_match(day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND try_strptime(day, '%Y/%m/%d') IS NOT NULL
)
SELECT station, day, gdd_50_86, high, low, precip, era5land_srad, era5land_soilt4_avg, era5land_soilm4_avg,
       received_at
FROM (SELECT *, row_number() OVER (PARTITION BY station, day ORDER BY received_at DESC) AS rn FROM parsed)
WHERE rn = 1
"""


def latest_in_batch(batch: DataFrame) -> DataFrame:
    """Feed rows of one batch reduced to the latest receipt per station and day."""
    cand = obs.feed_candidates(batch)
    order = F.struct(F.col("received_at").alias("r"), F.struct(*config.MEASURES).alias("v"))
    return cand.groupBy(*KEYS).agg(F.max(order).alias("m")).select(
        *KEYS, *[F.col(f"m.v.{c}").alias(c) for c in config.MEASURES], F.col("m.r").alias("received_at")
    )


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: per station and day, the logged row with the greatest receipt time."""
    log = spark.read.parquet(table)
    order = F.struct(F.col("received_at").alias("r"), F.struct(*config.MEASURES).alias("v"))
    return log.groupBy(*KEYS).agg(F.max(order).alias("m")).select(
        *KEYS, *[F.col(f"m.v.{c}").alias(c) for c in config.MEASURES], F.col("m.r").alias("received_at")
    )


def read_stats(spark: SparkSession, table: str) -> DataFrame:
    """Weekly statistics: per key, the row logged by the latest batch."""
    log = spark.read.parquet(table)
    cols = ["n", "mean", "std", "min", "max"]
    latest = log.groupBy(*STATS_KEYS).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("s"))
    return latest.select(*STATS_KEYS, *[F.col(f"s.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, table: str, target: str) -> str:
    """Fold the upsert log into one snapshot at ``target`` (a new location)."""
    read_current(spark, table).withColumn("batch_id", F.lit(-1).cast("long")).write.mode("overwrite").parquet(
        f"{target}/batch_id=-1"
    )
    return target


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream: a folder of landed Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(SCHEMAS["daily_obs"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, source):
        return reader.parquet(source)
    parent, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _upsert_current(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        latest_in_batch(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def _upsert_current_and_stats(table: str, stats: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_in_batch(batch)
        latest.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        d = F.col("day")
        touched = (
            latest.filter(cal.in_season_window(d))
            .select("station", cal.season(d).alias("season"), cal.iso_week(d).alias("week"))
            .distinct()
        )
        current = read_current(spark, table)
        days = current.filter(cal.in_season_window(F.col("day"))).withColumns(
            {"season": cal.season(F.col("day")), "week": cal.iso_week(F.col("day"))}
        ).join(touched, ["station", "season", "week"], "left_semi")
        fresh = ss.period_stats(days.drop("season", "week"), "week")
        fresh.write.mode("overwrite").parquet(f"{stats}/batch_id={batch_id}")

    return write


def start_current(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                  with_stats: bool = False) -> StreamingQuery:
    """Start the stream from ``source`` into ``out`` (``table``, ``stats`` and ``_checkpoint``)."""
    sink = (_upsert_current_and_stats(f"{out}/table", f"{out}/stats") if with_stats
            else _upsert_current(f"{out}/table"))
    return (
        feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
               with_stats: bool = False) -> None:
    q = start_current(spark, source, out, files_per_batch, with_stats)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_current_observations(spark: SparkSession, base: str) -> DataFrame:
    """Run the feed through the streaming upsert job and return the resolved keyed table."""
    out = work_dir(spark, "stream_current")
    run_to_end(spark, table_path(base, "daily_obs"), out)
    return read_current(spark, f"{out}/table")


def stream_period_stats(spark: SparkSession, base: str) -> DataFrame:
    """Run the feed through the streaming job that also maintains weekly statistics."""
    out = work_dir(spark, "stream_stats")
    run_to_end(spark, table_path(base, "daily_obs"), out, with_stats=True)
    return read_stats(spark, f"{out}/stats")
