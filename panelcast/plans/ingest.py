"""Observation acquisition jobs: downloads, feed cleaning, current records and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import observations as obs
from panelcast.plans import inputs
from panelcast.plans.inputs import table
from panelcast.plans.published import Published
from panelcast.session import materialize, work_dir
from panelcast.sources import landed
from panelcast.sources.sinks import read_written, write_table


# Feed rows whose day text parses, before the daily cutoff.
PARSED_DAYS_SQL = """
SELECT station, CAST(try_strptime(day, '%Y/%m/%d') AS DATE) AS day,
       gdd_50_86, high, low, precip, era5land_srad, era5land_soilt4_avg, era5land_soilm4_avg, received_at
FROM daily_obs
WHERE regexp_full_match(day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
  AND try_strptime(day, '%Y/%m/%d') IS NOT NULL
  AND CAST(try_strptime(day, '%Y/%m/%d') AS DATE) < DATE '2024-08-01'
"""

_NUM = "'^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$'"


def _typed(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {_NUM}) THEN CAST(trim({c}) AS DOUBLE) END AS {c}"


def _bad(c: str) -> str:
    return (f"(CASE WHEN {c} IS NOT NULL AND NOT (trim({c}) = '' OR upper(trim({c})) IN ('M', 'NAN')) "
            f"AND NOT regexp_matches(trim({c}), {_NUM}) THEN 1 ELSE 0 END)")


# Feed rows with every measure as a double and a count of fields holding bad text.
TYPED_FEED_SQL = f"""
SELECT station, day,
       CASE WHEN lower(CAST(gdd_50_86 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE gdd_50_86 END AS gdd_50_86,
       CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
       CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
       CASE WHEN lower(CAST(precip AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE precip END AS precip,
       {_typed('era5land_srad')}, {_typed('era5land_soilt4_avg')}, {_typed('era5land_soilm4_avg')},
       received_at,
       CAST({_bad('era5land_srad')} + {_bad('era5land_soilt4_avg')} + {_bad('era5land_soilm4_avg')} AS INTEGER) AS bad_fields
FROM daily_obs
"""

# One row per feed row and text measure holding bad text.
BAD_FEED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT station, day, received_at, '{c}' AS measure, {c} AS raw_value FROM daily_obs WHERE {_bad(c)} = 1"
    for c in ("era5land_srad", "era5land_soilt4_avg", "era5land_soilm4_avg")
)


def ingest_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Parse downloads: write rows, quarantined lines and per-file status, return the rows.

    Each run writes under a fresh folder, and the outputs are keyed by file id, so a rerun after
    a stop rewrites the same files instead of adding to them.
    """
    files = table(spark, base, "landed_files")
    out = work_dir(spark, "landed")
    guard = inputs.input_paths(base)
    parsed = materialize(landed.parse_landed(files))
    data = parsed.select("file_id", "fetched_at", F.explode("data").alias("d")).select(
        "file_id", "fetched_at", "d.*"
    )
    write_table(
        data.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason"),
        f"{out}/quarantine", inputs=guard,
    )
    counts = parsed.select(
        "file_id", "file_name", "status",
        F.size("data").cast("long").alias("data_lines"),
        F.size(F.filter("data", lambda s: s["reason"].isNull())).cast("long").alias("valid_lines"),
    ).withColumn("bad_lines", F.col("data_lines") - F.col("valid_lines"))
    write_table(counts, f"{out}/file_status", inputs=guard)
    write_table(landed.ingest_landed(files), f"{out}/observations", inputs=guard)
    return read_written(spark, f"{out}/observations")


def landed_file_report(spark: SparkSession, base: str) -> DataFrame:
    return landed.landed_file_report(table(spark, base, "landed_files"))


def landed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return landed.landed_quarantine(table(spark, base, "landed_files"))


def read_with_preamble(spark: SparkSession, base: str) -> DataFrame:
    return landed.read_with_preamble(table(spark, base, "landed_files"))


def parse_and_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return obs.parse_and_cutoff(table(spark, base, "daily_obs"))


def cast_columns(spark: SparkSession, base: str) -> DataFrame:
    return obs.cast_columns(table(spark, base, "daily_obs"))


def quarantine_bad_values(spark: SparkSession, base: str) -> DataFrame:
    """Bad measure text of the feed, written to its own table and read back."""
    out = work_dir(spark, "feed_quarantine")
    write_table(obs.quarantine_bad_values(table(spark, base, "daily_obs")), out, inputs=inputs.input_paths(base))
    return read_written(spark, out)


def update_observations(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Bring the lasting observation table under `root` up to date with the feed and the downloads.

    It may run again at any time, also after a stop: only years with new or revised records are rewritten.
    """
    current = obs.observation_table(spark, root)
    current.upsert(obs.feed_candidates(table(spark, base, "daily_obs")))
    current.upsert(obs.file_candidates(inputs.landed_rows(spark, base)))
    return current.read().drop("file_id", "line_no")


def current_observations(spark: SparkSession, base: str) -> DataFrame:
    """The current record of every station and day, from a table of its own for this run."""
    return update_observations(spark, base, work_dir(spark, "current_observations"))


def select_observations(spark: SparkSession, base: str) -> DataFrame:
    return inputs.selected(spark, base, inputs.assignment(spark, base, "Nearest"))


def attach_station_meta(spark: SparkSession, base: str) -> DataFrame:
    assign = materialize(inputs.assignment(spark, base, "Nearest"))
    return obs.attach_station_meta(inputs.selected(spark, base, assign), assign)


def acquire(spark: SparkSession, base: str, mode: str) -> DataFrame:
    """Acquisition job: publish the assignment and the enriched daily table (partitioned by year)."""
    return Published(spark, base, mode).observations.table.drop("year")


def station_observations(spark: SparkSession, base: str) -> DataFrame:
    return acquire(spark, base, "Nearest")


def station_observations_first_only(spark: SparkSession, base: str) -> DataFrame:
    return acquire(spark, base, "Ignore")
