"""The streaming upsert gives the batch result whatever the file order, batch size or restarts."""

import random
import tempfile

from pyspark.sql import functions as F

from panelcast.operators import observations as obs
from panelcast.operators import seasons
from panelcast.sources.tables import read_table
from panelcast.streaming import current


def test_order_batches_and_restart(spark, data_root):
    base = f"{data_root}/sf0.001"
    feed = read_table(spark, base, "daily_obs")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = feed.withColumn("part", F.pmod(F.xxhash64("station", "day", "received_at"), F.lit(4)))
    order = list(range(4))
    random.Random(5).shuffle(order)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, part in enumerate(order):
        rows.filter(F.col("part") == part).drop("part").write.mode("overwrite").parquet(f"{land}/f{i}")
    # First run sees two landed folders, the restart picks up the rest from the checkpoint.
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (0, 1):
        spark.read.parquet(f"{land}/f{i}").write.mode("append").parquet(src)
    current.run_to_end(spark, src, out, files_per_batch=1, with_stats=True)
    for i in (2, 3):
        spark.read.parquet(f"{land}/f{i}").write.mode("append").parquet(src)
    current.run_to_end(spark, src, out, files_per_batch=1, with_stats=True)
    current.run_to_end(spark, src, out, files_per_batch=1, with_stats=True)  # nothing new: unchanged

    got = current.read_current(spark, f"{out}/table")
    want = obs.latest_per_key(obs.feed_candidates(feed)).drop("source")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    stats = current.read_stats(spark, f"{out}/stats")
    want_stats = seasons.period_stats(want, "week")
    assert stats.exceptAll(want_stats).count() == 0 and want_stats.exceptAll(stats).count() == 0
