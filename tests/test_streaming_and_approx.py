"""Streaming restarts and approximate statistics against exact answers on built rows."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from synthgrid.streaming import jobs as streaming_jobs
from synthgrid.tables import READINGS_SCHEMA


def _readings(spark, ids, batch):
    rows = [(i, batch, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), "c", f"M{i % 3}", 1,
             "1.000000", "AC", "CUMT", None) for i in ids]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_dedup_stream_survives_restart(spark, scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    src, sink, ck = f"{root}/landing", f"{root}/sink", f"{root}/ck"
    _readings(spark, range(0, 50), 1).write.mode("append").parquet(src)
    streaming_jobs.dedup_readings_stream(spark, src, sink, ck, files_per_trigger=1)
    # Copies of already emitted readings arrive after the restart, with new ones.
    _readings(spark, range(25, 80), 1).write.mode("append").parquet(src)
    streaming_jobs.dedup_readings_stream(spark, src, sink, ck, files_per_trigger=1)
    out = spark.read.parquet(sink)
    assert out.count() == 80 and out.select("reading_id").distinct().count() == 80


def test_feed_marks_stream_keeps_state(spark, scratch):
    root = os.path.join(scratch, f"marks-{uuid.uuid4().hex[:8]}")
    src, sink, ck = f"{root}/landing", f"{root}/sink", f"{root}/ck"
    manifest = spark.createDataFrame([(1, 7), (2, 8)], "batch_id long, feed_id long")
    _readings(spark, range(0, 30), 1).write.mode("append").parquet(src)
    streaming_jobs.feed_marks_stream(spark, src, manifest, sink, ck)
    _readings(spark, range(20, 40), 1).union(_readings(spark, range(100, 110), 2)).write.mode("append").parquet(src)
    streaming_jobs.feed_marks_stream(spark, src, manifest, sink, ck)
    got = {r.feed_id: (r.readings, r.latest_read) for r in spark.read.parquet(sink).collect()}
    assert got[7] == (40, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=39))
    assert got[8][0] == 10


def test_hourly_counts_stream_closes_hours_and_drops_late_rows(spark, scratch):
    root = os.path.join(scratch, f"hourly-{uuid.uuid4().hex[:8]}")
    src, sink, ck = f"{root}/landing", f"{root}/sink", f"{root}/ck"

    def rows(spec):
        return spark.createDataFrame(
            [(rid, 1, t, "c", m, 1, "1.000000", "AC", "CUMT", None) for rid, m, t in spec], READINGS_SCHEMA)

    base = dt.datetime(2026, 2, 1)
    first = [(i, "A", base + dt.timedelta(minutes=10 * i)) for i in range(12)]  # two hours of meter A
    first += [(100, "B", base), (100, "B", base)]  # a copy of one reading
    rows(first).write.mode("append").parquet(src)
    streaming_jobs.meter_hourly_counts_stream(spark, src, sink, ck, delay="1 hour")
    # Much later readings move the watermark; one reading for a long-closed hour arrives late.
    later = [(200, "A", base + dt.timedelta(days=2)), (201, "A", base + dt.timedelta(days=3)),
             (202, "B", base + dt.timedelta(minutes=5))]
    rows(later).write.mode("append").parquet(src)
    streaming_jobs.meter_hourly_counts_stream(spark, src, sink, ck, delay="1 hour")
    got = {(r.mtr_id_nbr, r.hour): r.readings for r in spark.read.parquet(sink).collect()}
    assert got[("A", base)] == 6 and got[("A", base + dt.timedelta(hours=1))] == 6
    assert got[("B", base)] == 1
    assert ("A", base + dt.timedelta(days=2)) in got


def test_sample_keeps_copies_together_and_about_one_percent(spark):
    from conftest import data_dir
    from synthgrid import jobs
    from synthgrid.tables import load

    d = data_dir("sf0.1")
    sample = jobs.sample_readings_job(spark, d)
    n = load(spark, d, "readings").select("reading_id").distinct().count()
    kept = sample.select("reading_id").distinct().count()
    assert abs(kept - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5
    copies = load(spark, d, "readings").groupBy("reading_id").agg(F.count(F.lit(1)).alias("all_copies"))
    kept_copies = sample.groupBy("reading_id").agg(F.count(F.lit(1)).alias("kept_copies"))
    joined = kept_copies.join(copies, "reading_id")
    assert joined.where(F.col("kept_copies") != F.col("all_copies")).count() == 0
