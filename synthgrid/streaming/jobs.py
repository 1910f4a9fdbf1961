"""Structured Streaming jobs over readings and meter export files.

Every job reads a folder where files land, keeps its progress in a
checkpoint folder and writes to an exactly-once sink: the file sink for
append-only outputs, and an idempotent whole-table overwrite per micro-batch
(``foreachBatch``) for running aggregates.  Run with ``availableNow`` the job
processes what has landed and stops; running it again with the same
checkpoint resumes where it stopped.

Event times are local wall-clock ``timestamp_ntz`` values.  Watermarks need a
zoned timestamp, so the event time is carried as the UTC instant with the same
wall-clock digits, which moves no hour on daylight-saving days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synthgrid.sources.csv_io import READ_OPTIONS, _NULL_SENTINEL
from synthgrid.tables import ENRICH_COLUMNS, MANIFEST_SCHEMA, READINGS_COLUMNS, READINGS_SCHEMA, REGISTER_SCHEMA


def _epoch_ntz() -> F.Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def wall_clock_instant(ts_ntz) -> F.Column:
    """The UTC instant whose wall clock equals a ``timestamp_ntz`` value."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts_ntz))


def wall_clock_ntz(instant) -> F.Column:
    """Inverse of :func:`wall_clock_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def reading_stream(spark: SparkSession, folder: str, *, files_per_trigger: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    """Readings Parquet files landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


# RocksDB keeps the state on disk.  To count its rows it would look up every entry before writing it; the count is only
# a figure in the query's progress, numRowsTotal, which is therefore not to be used.
DISK_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _run_with_disk_state(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a stream whose state grows with its input: RocksDB keeps it on disk, not in the executors' memory."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE_CONF}
    try:
        for key, value in DISK_STATE_CONF.items():
            spark.conf.set(key, value)
        _run(writer, checkpoint)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def enrich_readings_stream(spark: SparkSession, source: str, register: DataFrame, sink: str, checkpoint: str,
                           *, files_per_trigger: int | None = None) -> None:
    """Append each arriving reading once per matching register row (exact identifier) to ``sink``."""
    readings = reading_stream(spark, source, files_per_trigger=files_per_trigger)
    meters = register.select(*ENRICH_COLUMNS)
    joined = readings.join(meters, readings["mtr_id_nbr"] == meters["meter_id_nbr"], "inner")
    out = joined.select(*[c for c in READINGS_COLUMNS if c != "mtr_id_nbr"], *ENRICH_COLUMNS)
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def dedup_readings_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          *, files_per_trigger: int | None = None) -> None:
    """Append each reading_id once, however late its copies arrive.

    The seen ids live in the streaming state store inside the checkpoint, so a
    restart still drops copies of readings emitted before it.  The state holds
    one entry per distinct reading.
    """
    readings = reading_stream(spark, source, files_per_trigger=files_per_trigger)
    _run_with_disk_state(spark, readings.dropDuplicates(["reading_id"]).writeStream.format("parquet")
                         .option("path", sink).outputMode("append"), checkpoint)


def ingest_exports(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> None:
    """Ingest the ``.csv`` export files directly inside ``folder``, each file once, into ``sink``.

    Files already taken are recorded in the checkpoint's source log, so a
    restart reads only new files.  Other files and subfolders are ignored.
    """
    reader = spark.readStream.schema(REGISTER_SCHEMA)
    for k, v in {**READ_OPTIONS, "pathGlobFilter": "*.csv", "nullValue": _NULL_SENTINEL}.items():
        reader = reader.option(k, v)
    _run(reader.csv(folder).writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def meter_hourly_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                               delay: str = "3 days", files_per_trigger: int | None = None) -> None:
    """Count distinct readings per meter and clock hour, closing each hour after ``delay``.

    Copies within the watermark delay count once; readings later than the
    watermark are dropped.  Closed hours are appended to ``sink`` as
    ``(mtr_id_nbr, hour, readings)``.
    """
    readings = reading_stream(spark, source, files_per_trigger=files_per_trigger).where(
        F.col("read_dttm").isNotNull() & F.col("mtr_id_nbr").isNotNull())
    timed = readings.withColumn("_event", wall_clock_instant(F.col("read_dttm"))).withWatermark("_event", delay)
    unique = timed.dropDuplicatesWithinWatermark(["reading_id"])
    counts = unique.groupBy("mtr_id_nbr", F.window("_event", "1 hour")).agg(F.count(F.lit(1)).alias("readings"))
    out = counts.select("mtr_id_nbr", wall_clock_ntz(F.col("window.start")).alias("hour"), "readings")
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def feed_marks_stream(spark: SparkSession, source: str, manifest: DataFrame, sink: str, checkpoint: str,
                      *, files_per_trigger: int | None = None) -> None:
    """Per feed, the latest reading time seen and the distinct readings counted so far.

    The running state survives restarts in the checkpoint; after every
    micro-batch the whole (small, one row per feed) result replaces ``sink``.
    """
    feeds = manifest.groupBy("batch_id").agg(F.min("feed_id").alias("feed_id"))
    readings = reading_stream(spark, source, files_per_trigger=files_per_trigger).where(
        F.col("read_dttm").isNotNull())
    unique = readings.dropDuplicates(["reading_id"])
    per_feed = unique.join(feeds, "batch_id", "inner").groupBy("feed_id").agg(
        F.max("read_dttm").alias("latest_read"), F.count(F.lit(1)).alias("readings"))

    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    _run_with_disk_state(spark, per_feed.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def release_committed_stream(spark: SparkSession, readings: str, manifest: str, sink: str, checkpoint: str, *,
                             files_per_trigger: int | None = None) -> None:
    """Append each reading once to ``sink`` when a committed manifest row of its batch has arrived.

    Either stream may run ahead: readings wait for their batch, and committed batches for more readings, in the state
    inside the checkpoint.  Nothing is forgotten, as copies and late rows may come at any time; the state holds one
    entry per reading and is kept on disk.
    """
    arrived = reading_stream(spark, readings, files_per_trigger=files_per_trigger).dropDuplicates(["reading_id"])
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    committed = reader.parquet(manifest).where("status = 'committed'").select(
        "batch_id", F.col("logged_at").alias("committed_at")).dropDuplicates(["batch_id"])
    out = arrived.join(committed, "batch_id").select(*READINGS_COLUMNS, "committed_at")
    _run_with_disk_state(spark, out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


COMMIT_RELEASE_SQL = """
SELECT DISTINCT r.*, c.committed_at FROM readings r
JOIN (SELECT batch_id, max(logged_at) AS committed_at FROM batch_manifest WHERE status = 'committed' GROUP BY 1) c USING (batch_id)
"""


def _reading_runs(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """``(mtr_id_nbr, first, last, readings)`` of readings that follow each other within the gap, late ones included.

    A session ends where no event comes before the gap is over, so a microsecond more lets exactly the gap belong.
    """
    usable = readings.where(F.col("mtr_id_nbr").isNotNull() & F.col("read_dttm").isNotNull()).withColumn(
        "_event", wall_clock_instant(F.col("read_dttm")))
    return usable.groupBy("mtr_id_nbr", F.session_window("_event", f"{gap_seconds} seconds 1 microseconds")).agg(
        F.min("read_dttm").alias("first"), F.max("read_dttm").alias("last"), F.count(F.lit(1)).alias("readings"))


def _replace_sink(runs: DataFrame, report, sink: str, checkpoint: str) -> None:
    """After every micro-batch, replace ``sink`` by ``report`` of all runs so far."""

    def replace(batch: DataFrame, _epoch: int) -> None:
        report(batch).write.mode("overwrite").parquet(sink)

    _run_with_disk_state(runs.sparkSession, runs.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def silences(runs: DataFrame, limit_seconds: int) -> DataFrame:
    """``(mtr_id_nbr, silent_since, resumed_at)`` between the runs of each meter, and after its last one.

    A last run is followed by a silence if the latest reading of all meters comes more than the limit after it.
    """
    latest = runs.agg(F.max("last").alias("_latest"))
    following = F.lead("first").over(Window.partitionBy("mtr_id_nbr").orderBy("first"))
    overdue = F.timestamp_add("SECOND", F.lit(limit_seconds), F.col("last")) < F.col("_latest")
    return (runs.withColumn("resumed_at", following).join(F.broadcast(latest))
            .where(F.col("resumed_at").isNotNull() | overdue)
            .select("mtr_id_nbr", F.col("last").alias("silent_since"), "resumed_at"))


def silence_alerts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                          limit: _dt.timedelta = _dt.timedelta(days=7), files_per_trigger: int | None = None) -> None:
    """Keep ``sink`` the table of all meters' silences longer than ``limit``, as of the readings that have arrived.

    The state is one entry for each run of readings without such a silence, so it stays small, and copies change
    nothing.  A late reading joins or splits runs, and with them the alerts.
    """
    seconds = int(limit.total_seconds())
    runs = _reading_runs(reading_stream(spark, source, files_per_trigger=files_per_trigger), seconds)
    _replace_sink(runs, lambda batch: silences(batch.select("mtr_id_nbr", "first", "last"), seconds), sink, checkpoint)


SILENCE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT mtr_id_nbr, read_dttm FROM readings WHERE mtr_id_nbr IS NOT NULL AND read_dttm IS NOT NULL),
n AS (SELECT mtr_id_nbr, read_dttm AS silent_since,
             lead(read_dttm) OVER (PARTITION BY mtr_id_nbr ORDER BY read_dttm) AS resumed_at FROM r)
SELECT * FROM n WHERE coalesce(resumed_at, (SELECT max(read_dttm) FROM r)) > silent_since + INTERVAL 7 DAY
"""


def reading_bursts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                          gap: _dt.timedelta = _dt.timedelta(minutes=10), files_per_trigger: int | None = None) -> None:
    """Keep ``sink`` the table of all bursts: two or more readings of a meter, each within ``gap`` of the one before.

    Bursts stay open in the state, so a late reading between two of them makes them one.
    """
    readings = reading_stream(spark, source, files_per_trigger=files_per_trigger).dropDuplicates(["reading_id"])
    bursts = lambda batch: batch.where("readings > 1").select(
        "mtr_id_nbr", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), "readings")
    _replace_sink(_reading_runs(readings, int(gap.total_seconds())), bursts, sink, checkpoint)


READING_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr, read_dttm FROM readings
           WHERE mtr_id_nbr IS NOT NULL AND read_dttm IS NOT NULL),
s AS (SELECT *, coalesce(read_dttm > lag(read_dttm) OVER w + INTERVAL 10 MINUTE, true)::INT AS fresh FROM r
      WINDOW w AS (PARTITION BY mtr_id_nbr ORDER BY read_dttm, reading_id)),
b AS (SELECT *, sum(fresh) OVER (PARTITION BY mtr_id_nbr ORDER BY read_dttm, reading_id) AS burst FROM s)
SELECT mtr_id_nbr, min(read_dttm) AS burst_start, max(read_dttm) AS burst_end, count(*) AS readings
FROM b GROUP BY mtr_id_nbr, burst HAVING count(*) > 1
"""
