"""Batch ledger jobs: what the manifest committed versus what the readings hold.

The manifest has one or two rows per batch and stays small next to the
readings; readings are aggregated per batch (partial aggregation) before they
meet it, or joined to a per-batch window table that adaptive execution
broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synthgrid.functions.text import parse_mark


def committed_batches(manifest: DataFrame) -> DataFrame:
    """Batch ids with at least one committed manifest row."""
    return manifest.where(F.col("status") == "committed").select("batch_id").distinct()


def batch_windows(manifest: DataFrame) -> DataFrame:
    """One row per batch: its window and feed (all rows of a batch agree)."""
    return manifest.groupBy("batch_id").agg(
        F.min("window_start").alias("window_start"),
        F.min("window_end").alias("window_end"),
        F.min("feed_id").alias("feed_id"),
    )


def committed_readings(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Readings of committed batches, one row per reading."""
    visible = readings.distinct().join(committed_batches(manifest), "batch_id", "left_semi")
    return visible.select(*readings.columns)


COMMITTED_READINGS_SQL = """
SELECT DISTINCT r.* FROM readings r
WHERE r.batch_id IN (SELECT batch_id FROM batch_manifest WHERE status = 'committed')
"""


def late_readings(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Readings whose time lies before the start of the window of the batch that wrote them."""
    windows = batch_windows(manifest).select("batch_id", "window_start")
    # Few readings are late, so copies are removed only after the comparison.
    return (
        readings.select("reading_id", "batch_id", "read_dttm").join(windows, "batch_id", "inner")
        .where(F.col("read_dttm") < F.col("window_start"))
        .distinct()
        .select("reading_id", "batch_id", "read_dttm", "window_start",
                F.timestamp_diff("SECOND", F.col("read_dttm"), F.col("window_start")).alias("late_seconds"))
    )


LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, batch_id, read_dttm FROM readings WHERE read_dttm IS NOT NULL),
w AS (SELECT batch_id, min(window_start) AS window_start FROM batch_manifest GROUP BY 1)
SELECT r.reading_id, r.batch_id, r.read_dttm, w.window_start,
       date_diff('second', r.read_dttm, w.window_start)::BIGINT AS late_seconds
FROM r JOIN w ON r.batch_id = w.batch_id WHERE r.read_dttm < w.window_start
"""


def batch_reconciliation(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per batch: commit state, requested size, rows, distinct readings, late readings, attempts.

    Copies are counted per reading first, then readings per batch: two plain partial aggregations.
    """
    per_manifest = manifest.groupBy("batch_id").agg(
        F.max((F.col("status") == "committed").cast("int")).alias("_committed"),
        F.max(F.when(F.col("status") == "committed",
                     F.col("rows_per_file").cast("bigint") * F.col("files"))).alias("requested"),
        F.count_distinct("attempt").alias("attempts"),
        F.min("window_start").alias("window_start"),
    )
    windows = per_manifest.select("batch_id", "window_start")
    per_reading = readings.groupBy("batch_id", "reading_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("read_dttm").alias("read_dttm"))
    per_readings = per_reading.join(windows, "batch_id", "left").groupBy("batch_id").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.count_if(F.col("read_dttm") < F.col("window_start")).alias("_late"),
    )
    joined = per_manifest.join(per_readings, "batch_id", "full")
    return joined.select(
        "batch_id",
        (F.coalesce("_committed", F.lit(0)) == 1).alias("committed"),
        "requested",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(F.col("window_start").isNotNull(), F.coalesce("_late", F.lit(0))).cast("bigint").alias("late_count"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    )


BATCH_RECONCILIATION_SQL = """
WITH m AS (SELECT batch_id, bool_or(status = 'committed') AS committed,
                  max(CASE WHEN status = 'committed' THEN rows_per_file::BIGINT * files END) AS requested,
                  count(DISTINCT attempt) AS attempts, min(window_start) AS window_start
           FROM batch_manifest GROUP BY 1),
r AS (SELECT rd.batch_id, count(*) AS row_count, count(DISTINCT rd.reading_id) AS distinct_count,
             count(DISTINCT CASE WHEN rd.read_dttm < m.window_start THEN rd.reading_id END) AS late
      FROM readings rd LEFT JOIN m ON rd.batch_id = m.batch_id GROUP BY 1)
SELECT coalesce(m.batch_id, r.batch_id) AS batch_id, coalesce(m.committed, false) AS committed,
       m.requested, coalesce(r.row_count, 0)::BIGINT AS row_count,
       coalesce(r.distinct_count, 0)::BIGINT AS distinct_count,
       CASE WHEN m.window_start IS NOT NULL THEN coalesce(r.late, 0) END::BIGINT AS late_count,
       coalesce(m.attempts, 0)::BIGINT AS attempts
FROM m FULL JOIN r ON m.batch_id = r.batch_id
"""


def _committed_rows(manifest: DataFrame) -> DataFrame:
    return manifest.where(F.col("status") == "committed").distinct()


def manifest_chain_check(manifest: DataFrame) -> DataFrame:
    """Breaks in each feed's chain of committed windows (gaps positive, overlaps negative)."""
    batches = _committed_rows(manifest).groupBy("feed_id", "batch_id").agg(
        F.min("window_start").alias("window_start"), F.min("window_end").alias("window_end")
    )
    chain = Window.partitionBy("feed_id").orderBy("window_start", "batch_id")
    linked = batches.select(
        "feed_id", "batch_id", "window_start",
        F.lag("batch_id").over(chain).alias("prev_batch_id"),
        F.lag("window_end").over(chain).alias("prev_end"),
    )
    return linked.where(F.col("prev_batch_id").isNotNull() & (F.col("window_start") != F.col("prev_end"))).select(
        "feed_id", "batch_id", "prev_batch_id",
        F.timestamp_diff("SECOND", F.col("prev_end"), F.col("window_start")).alias("gap_seconds"),
    )


MANIFEST_CHAIN_CHECK_SQL = """
WITH b AS (SELECT feed_id, batch_id, min(window_start) AS window_start, min(window_end) AS window_end
           FROM batch_manifest WHERE status = 'committed' GROUP BY 1, 2),
l AS (SELECT feed_id, batch_id, window_start,
             lag(batch_id) OVER (PARTITION BY feed_id ORDER BY window_start, batch_id) AS prev_batch_id,
             lag(window_end) OVER (PARTITION BY feed_id ORDER BY window_start, batch_id) AS prev_end FROM b)
SELECT feed_id, batch_id, prev_batch_id, date_diff('second', prev_end, window_start)::BIGINT AS gap_seconds
FROM l WHERE prev_batch_id IS NOT NULL AND window_start <> prev_end
"""


def manifest_high_water_mark(manifest: DataFrame) -> DataFrame:
    """Per feed: the mark the next run starts from, its batch, and whether the stored text agrees."""
    rows = _committed_rows(manifest)
    per_feed = rows.groupBy("feed_id").agg(
        F.max("window_end").alias("mark"),
        F.count_distinct("batch_id").alias("batches"),
    )
    at_mark = rows.join(per_feed, "feed_id").where(F.col("window_end") == F.col("mark"))
    last = at_mark.groupBy("feed_id", "mark", "batches").agg(
        F.max_by(F.struct("batch_id", "mark_text"), F.col("batch_id")).alias("_last")
    )
    parsed = parse_mark(F.col("_last.mark_text"))
    return last.select(
        "feed_id", "mark", F.col("_last.batch_id").alias("last_batch_id"), F.col("batches").cast("bigint"),
        F.coalesce(parsed == F.col("mark"), F.lit(False)).alias("mark_ok"),
    )


MANIFEST_HIGH_WATER_MARK_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM batch_manifest WHERE status = 'committed'),
f AS (SELECT feed_id, max(window_end) AS mark, count(DISTINCT batch_id) AS batches FROM c GROUP BY 1),
l AS (SELECT f.feed_id, f.mark, f.batches, arg_max(c.batch_id, c.batch_id) AS last_batch_id,
             arg_max(c.mark_text, c.batch_id) AS mark_text
      FROM f JOIN c ON c.feed_id = f.feed_id AND c.window_end = f.mark GROUP BY 1, 2, 3),
t AS (SELECT *, trim(mark_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS txt FROM l)
SELECT feed_id, mark, last_batch_id, batches::BIGINT AS batches,
       coalesce(regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
                AND TRY_CAST(txt AS TIMESTAMP) = mark, false) AS mark_ok
FROM t
"""


# Final state of the per-feed mark stream once every reading has been consumed.
FEED_MARKS_SQL = """
WITH f AS (SELECT batch_id, min(feed_id) AS feed_id FROM batch_manifest GROUP BY 1),
r AS (SELECT DISTINCT reading_id, batch_id, read_dttm FROM readings WHERE read_dttm IS NOT NULL)
SELECT f.feed_id, max(r.read_dttm) AS latest_read, count(DISTINCT r.reading_id) AS readings
FROM r JOIN f ON r.batch_id = f.batch_id GROUP BY 1
"""
