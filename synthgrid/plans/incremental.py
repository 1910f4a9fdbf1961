"""Incremental reading batches with a manifest (ledger) of committed windows.

Recovery protocol (single writer per feed; feeds may write at once, since each
batch id is claimed for its feed before data is written):

1. The start of the next window is the latest ``window_end`` among the
   feed's committed manifest rows (or an initial start).
2. The batch's rows are written to ``<data_root>/batch_id=N`` with a dynamic
   partition overwrite, which replaces any partial copy left by a stopped run
   and leaves every other batch untouched.
3. Only then is the committed manifest row appended.

A run that stops between 2 and 3 leaves no committed row, so the next run
finds the same start, takes the same batch id (unless another feed has since
committed a higher one) and, because every value is a keyed draw of ``(seed, batch_id,
row)``, rewrites exactly the same rows.  Readers see only batches that have a
committed row.

Several windows (a backfill) are generated and written by one Spark job; the
per-batch driver work is limited to one small manifest row per batch.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import time
from typing import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from synthgrid.config import reliable_checkpoint
from synthgrid.functions import draws
from synthgrid.operators import sampling
from synthgrid.operators.indexing import row_index_with_count
from synthgrid.plans.readings import reading_columns
from synthgrid.plans.batches import batch_windows, committed_batches, committed_readings
from synthgrid.tables import MANIFEST_SCHEMA

BATCH_COLUMNS = ["batch_id", "read_dttm", "mtr_config_id", "mtr_id_nbr", "read_seq", "reg_reading",
                 "read_type_flg", "uom_cd", "reader_rem_cd"]

# Claims the batch ids of filled gaps; no feed has this number.
GAP_WRITER = -1
WINDOW_COLUMNS = "batch_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, row_count bigint"

# Rows of one batch that one task makes at a time.
CHUNK_ROWS = 100_000

# The most tasks that Spark uses to list the folders of a table.
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# The manifest's columns, with room for batches of over 2**31 rows.
LEDGER_SCHEMA = T.StructType([
    T.StructField(f.name, T.LongType()) if f.name == "rows_per_file" else f for f in MANIFEST_SCHEMA])


def mark_of(manifest: DataFrame, feed_id: int) -> _dt.datetime | None:
    """Latest committed ``window_end`` of a feed, or None if the feed has no committed row."""
    row = manifest.where((F.col("feed_id") == feed_id) & (F.col("status") == "committed")).agg(
        F.max("window_end").alias("mark")).collect()[0]
    return row["mark"]


def next_batch_id(manifest: DataFrame) -> int:
    """One above every batch id in the manifest (1 for an empty manifest)."""
    top = manifest.agg(F.max("batch_id").alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1


#: Stores on which two writers can both make the same file: claims would not be safe there.
_NO_EXCLUSIVE_CREATE = {"s3", "s3a", "s3n"}
#: Seconds that a claim which another writer has opened may stay without content.
_CLAIM_WAIT = 10


class _Claims:
    """Small files beside the manifest, each made only if absent, that hold a few whole numbers."""

    def __init__(self, spark: SparkSession, manifest_path: str) -> None:
        self._jvm = spark._jvm
        self._folder = f"{manifest_path.rstrip('/')}-claims"
        folder = self._path("")
        self._files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        scheme = self._files.getUri().getScheme()
        if scheme in _NO_EXCLUSIVE_CREATE:
            raise ValueError(f"{manifest_path}: a {scheme} store cannot create a file only if absent; "
                             "keep the manifest on HDFS or another store that can")

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(posixpath.join(self._folder, name) if name else self._folder)

    def add(self, name: str, numbers: Sequence[int]) -> bool:
        """Makes the file ``name``; False if there is one."""
        try:
            out = self._files.create(self._path(name), False)
        except Py4JJavaError:
            if self._files.exists(self._path(name)):
                return False
            raise
        for number in numbers:
            out.writeLong(number)
        out.close()
        return True

    def read(self, name: str, count: int) -> list[int] | None:
        """The numbers in the file ``name``; None if there is no such file."""
        path = self._path(name)
        if not self._files.exists(path):
            return None
        waited = 0.0
        while self._files.getFileStatus(path).getLen() < 8 * count:
            if waited > _CLAIM_WAIT:
                raise RuntimeError(f"{path.toString()} is unfinished: delete it if no run is writing it")
            time.sleep(0.1)
            waited += 0.1
        held = self._files.open(path)
        numbers = [held.readLong() for _ in range(count)]
        held.close()
        return numbers

    def last_id_claim(self, at: int) -> str | None:
        """The claim of batch ids with the largest first id up to ``at``."""
        if not self._files.exists(self._path("")):
            return None
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(""))]
        return max((name for name in names if name.isdigit() and int(name) <= at), key=int, default=None)


def claim_batch_ids(spark: SparkSession, manifest_path: str, feed_id: int, count: int) -> int:
    """The first of ``count`` batch ids in a row, above every id in the manifest, which no other feed will take.

    However many ids it covers, a claim is one file, named by its first id.  A claim of as many ids that the feed left
    when a run stopped is taken up again, so the next run rewrites the same batches.
    """
    claims = _Claims(spark, manifest_path)
    batch_id = next_batch_id(read_manifest(spark, manifest_path))
    if not count:
        return batch_id
    before = claims.last_id_claim(batch_id - 1)
    if before:
        batch_id = max(batch_id, int(before) + claims.read(before, 2)[1])
    while not claims.add(str(batch_id), [feed_id, count]):
        if (held := claims.read(str(batch_id), 2)) == [feed_id, count]:
            break
        batch_id += held[1]
    return batch_id


def planned_batches(spark: SparkSession, manifest_path: str, feed_id: int, start: _dt.datetime, end: _dt.datetime,
                    length: _dt.timedelta) -> list[tuple[int, _dt.datetime, _dt.datetime]]:
    """``(batch_id, window_start, window_end)`` of all windows of a backfill, the same ids in every run of it.

    The first run reserves ids for all windows, so a window that is missing later still has its place among the
    others.  A run to a later end reserves more, and cuts the window in which the earlier end lies.
    """
    claims, out, at = _Claims(spark, manifest_path), [], start
    seconds = lambda moment: (moment - _dt.datetime(1970, 1, 1)) // _dt.timedelta(microseconds=1)
    windows = backfill_windows(start, end, length)
    while at < end:
        name = f"backfill-{feed_id}-{seconds(start)}-{length // _dt.timedelta(microseconds=1)}-{seconds(at)}"
        known = claims.read(name, 2)
        if known is None:
            parts = [(max(s, at), e) for s, e in windows if e > at]
            known = [claim_batch_ids(spark, manifest_path, feed_id, len(parts)), seconds(end)]
            claims.add(name, known)
        first, until = known[0], _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=known[1])
        planned = backfill_windows(start, max(until, end), length)
        parts = [(max(s, at), min(e, until)) for s, e in planned if e > at and s < until]
        out += [(first + i, s, min(e, end)) for i, (s, e) in enumerate(parts) if s < end]
        at = until
    return out


def generate_batches(register: DataFrame, windows: DataFrame, *, seed: int) -> DataFrame:
    """Rows of all batches in ``windows(batch_id, window_start, window_end, row_count)``, in one plan.

    Every value is drawn from ``(seed, "<batch_id>-<row>")``, so batches differ
    and a rerun of the same batch repeats its rows exactly.  Meter identifiers
    are drawn uniformly over the register rows.  Batches are cut into chunks that
    are spread over the tasks before their rows are made.
    """
    last = F.col("row_count") - 1
    chunks = windows.where("row_count > 0").select(
        "batch_id", F.col("window_start").alias("_start"), last.alias("_last"),
        F.timestamp_diff("SECOND", F.col("window_start"), F.col("window_end")).alias("_span"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(CHUNK_ROWS).cast("bigint"))).alias("_first"))
    parts = int(register.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = chunks.repartition(parts, "batch_id", "_first").select(
        "batch_id", "_start", "_span",
        F.explode(F.sequence("_first", F.least("_last", F.col("_first") + CHUNK_ROWS - 1))).alias("_row"))
    with_key = rows.withColumn("_key", F.concat_ws("-", "batch_id", "_row"))
    read_dttm = draws.draw_timestamp_between(seed, "read_dttm", F.col("_key"), F.col("_start"), F.col("_span"))
    generated = with_key.select("batch_id", "_row", "_key", *reading_columns(seed, F.col("_key"), read_dttm))
    with_meter = sampling.sample_foreign_key(generated, register, "meter_id_nbr", "mtr_id_nbr", key="_key",
                                             seed=seed, pool_order=["meter_id_nbr"], tag="mtr_id_nbr")
    return with_meter.select("_row", *BATCH_COLUMNS)


_BATCH_TYPES = ["bigint", "timestamp_ntz", "string", "string", "int", "decimal(21,6)", "string", "string", "string"]


def write_batches(batch_rows: DataFrame, data_root: str) -> None:
    """Write batches to ``batch_id=N`` folders, replacing only the folders being written.

    Rows are range-partitioned on (batch_id, row): a large batch is split over
    several tasks and small batches share one, so files stay few and even.
    """
    spark = batch_rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        batch_rows.repartitionByRange(parts, "batch_id", "_row")
        .sortWithinPartitions("batch_id", "_row")
        .drop("_row")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(data_root)
    )


def append_manifest(spark: SparkSession, manifest_path: str, rows: Sequence[tuple]) -> None:
    """Append manifest rows (one per committed batch) after their data is written: all of them, in one file, or none."""
    spark.createDataFrame(list(rows), LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(manifest_path)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(manifest_path)


def init_manifest(spark: SparkSession, manifest_path: str, existing: DataFrame | None = None) -> None:
    """Create a manifest folder, empty or holding the rows of ``existing``."""
    rows = existing.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA]) if existing is not None else (
        spark.createDataFrame([], LEDGER_SCHEMA))
    rows.write.mode("overwrite").parquet(manifest_path)


def _read_folders(spark: SparkSession, data_root: str, schema: T.StructType) -> DataFrame:
    """The rows below ``data_root``, whose many folders are listed by a few tasks instead of one task for each."""
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).parquet(data_root)
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)


def readings_batch_folders(spark: SparkSession, readings: DataFrame, manifest: DataFrame, data_root: str) -> DataFrame:
    """Write committed readings once each into ``batch_id=N`` folders; report each folder.

    The report (batch_id, feed_id, row_count, min/max read_dttm) is read from
    the written folders.  Copies of a reading agree in batch and reading id, so
    they meet in one range: the shuffle that orders the rows for their folders
    also serves to drop the copies.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = readings.repartitionByRange(parts, "batch_id", "reading_id")
    (
        committed_readings(ranged, manifest)
        .sortWithinPartitions("batch_id", "reading_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(data_root)
    )
    written = _read_folders(spark, data_root, readings.schema)
    feeds = batch_windows(manifest).select("batch_id", "feed_id")
    report = written.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("read_dttm").alias("min_read_dttm"),
        F.max("read_dttm").alias("max_read_dttm"),
    )
    return report.join(feeds, "batch_id", "left").select(
        F.col("batch_id").cast("bigint"), "feed_id", "row_count", "min_read_dttm", "max_read_dttm")


def _manifest_row(batch_id: int, feed_id: int, start: _dt.datetime, end: _dt.datetime, rows: int, seed: int,
                  logged_at: _dt.datetime) -> tuple:
    return (batch_id, 1, feed_id, start, end, rows, 1, seed, "committed", end.isoformat(), logged_at)


def run_batches(spark: SparkSession, register: DataFrame, manifest_path: str, data_root: str, *,
                feed_id: int, batches: Sequence[tuple[int, _dt.datetime, _dt.datetime]], rows: int, seed: int,
                commit: bool = True, logged_at: _dt.datetime | None = None) -> list[tuple]:
    """Write ``batches(batch_id, window_start, window_end)``, then append their committed manifest rows.

    ``rows`` is one number for all batches.  ``commit=False`` stops after the data write, as a run
    that died before its ledger write.  Returns the manifest rows (appended or not).
    """
    if rows < 0:
        raise ValueError(f"rows must be >= 0, got {rows}")
    for _, start, end in batches:
        draws.whole_seconds(start, end)
    if batches:
        table = spark.createDataFrame([(*batch, rows) for batch in batches], WINDOW_COLUMNS)
        write_batches(generate_batches(register, table, seed=seed), data_root)
    stamp = logged_at or _dt.datetime.now().replace(microsecond=0)
    manifest_rows = [_manifest_row(b, feed_id, s, e, rows, seed, stamp) for b, s, e in batches]
    if commit and manifest_rows:
        append_manifest(spark, manifest_path, manifest_rows)
    return manifest_rows


def incremental_readings_batch(spark: SparkSession, register: DataFrame, manifest_path: str, data_root: str, *,
                               feed_id: int, end: _dt.datetime, rows: int, seed: int,
                               initial_start: _dt.datetime | None = None, commit: bool = True,
                               logged_at: _dt.datetime | None = None) -> DataFrame:
    """Write the feed's next batch covering [last committed end, end); return its rows."""
    start = mark_of(read_manifest(spark, manifest_path), feed_id) or initial_start
    if start is None:
        raise ValueError(f"feed {feed_id} has no committed batch and no initial start was given")
    if start >= end:
        raise ValueError(f"empty window: start {start} is not before end {end}")
    batch_id = claim_batch_ids(spark, manifest_path, feed_id, 1)
    (row,) = run_batches(spark, register, manifest_path, data_root, feed_id=feed_id, batches=[(batch_id, start, end)],
                         rows=rows, seed=seed, commit=commit, logged_at=logged_at)
    return batch_rows(spark, data_root, row[0])


def batch_rows(spark: SparkSession, data_root: str, batch_id: int) -> DataFrame:
    """The rows stored for one batch (partition pruning reads only its folder)."""
    return _stored(spark, data_root).where(F.col("batch_id") == batch_id)


def visible_readings(spark: SparkSession, data_root: str, manifest_path: str) -> DataFrame:
    """What readers see: rows of batches that have a committed manifest row."""
    data = _stored(spark, data_root)
    return data.join(committed_batches(read_manifest(spark, manifest_path)), "batch_id", "left_semi").select(
        *BATCH_COLUMNS)


def _stored(spark: SparkSession, data_root: str) -> DataFrame:
    """All stored batch rows; the batch id comes from the ``batch_id=N`` folder names."""
    schema = ", ".join(f"{c} {t}" for c, t in zip(BATCH_COLUMNS, _BATCH_TYPES))
    return spark.read.schema(schema).parquet(data_root).select(*BATCH_COLUMNS)


def backfill_windows(start: _dt.datetime, end: _dt.datetime, length: _dt.timedelta) -> list[tuple]:
    """Windows [s + i*w, min(s + (i+1)*w, e)) while the start is before e."""
    if end <= start:
        raise ValueError("end must be after start")
    if length <= _dt.timedelta(0):
        raise ValueError("window length must be positive")
    out, s = [], start
    while s < end:
        out.append((s, min(s + length, end)))
        s = s + length
    return out


def uncovered(windows: Sequence[tuple], done: Sequence[tuple]) -> list[tuple]:
    """The parts of ``windows`` that no window in ``done`` covers, in time order."""
    missing = []
    done = sorted(done)
    for start, end in windows:
        for known_start, known_end in done:
            if known_end <= start or known_start >= end:
                continue
            if known_start > start:
                missing.append((start, known_start))
            start = max(start, known_end)
        if start < end:
            missing.append((start, end))
    return missing


def readings_backfill(spark: SparkSession, register: DataFrame, manifest_path: str, data_root: str, *,
                      feed_id: int, start: _dt.datetime, end: _dt.datetime, window: _dt.timedelta,
                      rows: int, seed: int, logged_at: _dt.datetime | None = None) -> DataFrame:
    """Generate every missing window of [start, end) as one batch each; return the feed's manifest rows.

    Time that the feed's committed windows cover is skipped, so a rerun after a stop fills whatever window is missing,
    under the id that the first run reserved for it: ids ascend with time.  Only where other jobs of the feed have
    committed parts of a window, its second and later missing parts get ids above all others.
    """
    planned = planned_batches(spark, manifest_path, feed_id, start, end, window)
    committed = read_manifest(spark, manifest_path).where((F.col("feed_id") == feed_id) & (F.col("status") == "committed"))
    rows_done = committed.select("batch_id", "window_start", "window_end").distinct().collect()
    done, used = [tuple(r)[1:] for r in rows_done], {r.batch_id for r in rows_done}
    batches, more = [], []
    for batch_id, *whole in planned:
        for part in uncovered([tuple(whole)], done):
            (more if batch_id in used else batches).append((batch_id, *part))
            used.add(batch_id)
    if more:
        first = claim_batch_ids(spark, manifest_path, feed_id, len(more))
        batches += [(first + i, *part) for i, (_, *part) in enumerate(more)]
    run_batches(spark, register, manifest_path, data_root, feed_id=feed_id, batches=batches, rows=rows,
                seed=seed, logged_at=logged_at)
    return (
        read_manifest(spark, manifest_path)
        .where((F.col("feed_id") == feed_id) & (F.col("status") == "committed")
               & (F.col("window_start") >= draws.ntz_literal(start)) & (F.col("window_end") <= draws.ntz_literal(end)))
        .select("batch_id", "window_start", "window_end",
                (F.col("rows_per_file") * F.col("files")).alias("row_count"),
                F.col("draw_key").alias("seed"))
        .distinct()
    )


def manifest_gaps(manifest: DataFrame) -> DataFrame:
    """``(feed_id, window_start, window_end, row_count)`` of every time span between a feed's committed windows.

    ``row_count`` continues the rate of the batch that ends where the gap starts (the highest batch_id, if several).
    """
    batches = manifest.where("status = 'committed' and window_end > window_start").select(
        "feed_id", "batch_id", "window_start", "window_end",
        (F.col("rows_per_file").cast("bigint") * F.col("files")).alias("_rows")).distinct()
    before = Window.partitionBy("feed_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = batches.select("feed_id", F.max("window_end").over(before).alias("_from"), F.col("window_start").alias("_to")).where(
        "_from < _to")
    micros = lambda a, b: F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)).cast("decimal(19,0)")
    last = batches.groupBy("feed_id", F.col("window_end").alias("_from")).agg(
        F.max_by(F.struct("_rows", micros("window_start", "window_end").alias("_length")), "batch_id").alias("_last"))
    scaled = F.col("_last._rows").cast("decimal(18,0)") * micros("_from", "_to") + F.col("_last._length") - 1
    return gaps.join(last, ["feed_id", "_from"]).select(
        "feed_id", F.col("_from").alias("window_start"), F.col("_to").alias("window_end"),
        F.call_function("div", scaled, F.col("_last._length")).cast("bigint").alias("row_count"))


def fill_manifest_gaps(spark: SparkSession, register: DataFrame, manifest_path: str, data_root: str, *, seed: int,
                       logged_at: _dt.datetime | None = None) -> DataFrame:
    """Write one generated batch into every gap between a feed's committed windows, then commit them all.

    Returns one row per gap.  A second run finds no gap and adds nothing.
    """
    gaps, count = row_index_with_count(manifest_gaps(read_manifest(spark, manifest_path)), ["feed_id", "window_start"], "_gap")
    first = claim_batch_ids(spark, manifest_path, GAP_WRITER, count)
    numbered = reliable_checkpoint(gaps.select((F.col("_gap") + first).alias("batch_id"), "feed_id", "window_start", "window_end",
                                               "row_count"))
    if count:
        write_batches(generate_batches(register, numbered, seed=seed), data_root)
        stamp = logged_at or _dt.datetime.now().replace(microsecond=0)
        values = {"attempt": F.lit(1), "rows_per_file": F.col("row_count"), "files": F.lit(1), "draw_key": F.lit(seed),
                  "status": F.lit("committed"), "logged_at": draws.ntz_literal(stamp),
                  "mark_text": F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")}
        numbered.select(*[values.get(f.name, F.col(f.name) if f.name in numbered.columns else None).cast(f.dataType).alias(f.name)
                          for f in LEDGER_SCHEMA]).coalesce(1).write.mode("append").parquet(manifest_path)
    return numbered


MANIFEST_GAP_FILL_SQL = """
WITH b AS (SELECT DISTINCT feed_id, batch_id, window_start, window_end, rows_per_file::BIGINT * files AS n
           FROM batch_manifest WHERE status = 'committed' AND window_end > window_start),
g AS (SELECT feed_id, window_start AS t, max(window_end) OVER (PARTITION BY feed_id ORDER BY window_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f FROM b),
l AS (SELECT feed_id, window_end, arg_max(n, batch_id) AS n,
             arg_max(epoch_us(window_end) - epoch_us(window_start), batch_id) AS us FROM b GROUP BY 1, 2)
SELECT (SELECT max(batch_id) FROM batch_manifest) + row_number() OVER (ORDER BY g.feed_id, g.f) AS batch_id, g.feed_id,
       g.f AS window_start, g.t AS window_end,
       ((l.n::HUGEINT * (epoch_us(g.t) - epoch_us(g.f)) + l.us - 1) // l.us)::BIGINT AS row_count
FROM g JOIN l ON l.feed_id = g.feed_id AND l.window_end = g.f WHERE g.f < g.t
"""
