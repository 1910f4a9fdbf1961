"""Reading analytics: per-meter, per-day, per-hour and per-location reports.

Readings may hold exact copies of a reading (retried batches), so every job
first keeps one row per ``reading_id``: a shuffle on a uniformly spread key.
Per-meter aggregates then use partial (map-side) aggregation, so a meter that
holds a large share of all readings is reduced before any shuffle on the meter
key.  Joins to the register happen after aggregation, on one row per
identifier, so the hot identifier never multiplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synthgrid.functions.text import hour_floor, is_valid_register_value, register_value


def distinct_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """One row per ``reading_id``, projected to ``columns``.

    Rows sharing a reading_id are exact copies, so a hash ``distinct`` over
    the projected columns keeps one row per reading; unlike keeping the first
    row per id, it needs no sort-based aggregate.
    """
    cols = list(dict.fromkeys(["reading_id", *columns])) if columns else readings.columns
    return readings.select(*cols).distinct()


def distinct_meters(register: DataFrame, *columns: str) -> DataFrame:
    """One register row per ``meter_id`` (repeated rows are exact copies)."""
    cols = list(dict.fromkeys(["meter_id", *columns])) if columns else register.columns
    return register.select(*cols).distinct()


def readings_per_meter_daily(readings: DataFrame) -> DataFrame:
    """Readings per meter and calendar day, with first/last time and usable values."""
    r = distinct_readings(readings, "mtr_id_nbr", "read_dttm", "reg_reading").where(
        F.col("mtr_id_nbr").isNotNull() & F.col("read_dttm").isNotNull()
    )
    return (
        r.groupBy("mtr_id_nbr", F.to_date("read_dttm").alias("read_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("read_dttm").alias("first_read"),
            F.max("read_dttm").alias("last_read"),
            F.count_if(is_valid_register_value(F.col("reg_reading"))).alias("valid_values"),
        )
    )


READINGS_PER_METER_DAILY_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr, read_dttm, reg_reading FROM readings)
SELECT mtr_id_nbr, CAST(read_dttm AS DATE) AS read_date, count(*) AS readings,
       min(read_dttm) AS first_read, max(read_dttm) AS last_read,
       count(*) FILTER (WHERE regexp_full_match(reg_reading, '[0-9]+\.[0-9]{6}')) AS valid_values
FROM r WHERE mtr_id_nbr IS NOT NULL AND read_dttm IS NOT NULL
GROUP BY 1, 2
"""


def _counts_per_identifier(readings: DataFrame) -> DataFrame:
    return (
        distinct_readings(readings, "mtr_id_nbr")
        .where(F.col("mtr_id_nbr").isNotNull())
        .groupBy("mtr_id_nbr")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def readings_by_location_rollup(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Reading counts by region, district and city with subtotals and a grand total."""
    counts = _counts_per_identifier(readings)
    meters = distinct_meters(register, "meter_id_nbr", "region", "district", "city")
    per_meter = counts.join(meters, counts["mtr_id_nbr"] == meters["meter_id_nbr"], "inner")
    rolled = per_meter.rollup("region", "district", "city").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        (F.grouping("region") + F.grouping("district") + F.grouping("city")).alias("_rolled"),
    )
    return rolled.select(
        (F.lit(3) - F.col("_rolled")).cast("int").alias("grouping_level"),
        "region", "district", "city", "readings",
    )


READINGS_BY_LOCATION_ROLLUP_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr FROM readings WHERE mtr_id_nbr IS NOT NULL),
c AS (SELECT mtr_id_nbr, count(*) AS n FROM r GROUP BY 1),
m AS (SELECT DISTINCT meter_id, meter_id_nbr, region, district, city FROM meter_register),
j AS (SELECT m.region, m.district, m.city, c.n FROM c JOIN m ON c.mtr_id_nbr = m.meter_id_nbr)
SELECT CAST(3 - (grouping(region) + grouping(district) + grouping(city)) AS INTEGER) AS grouping_level,
       region, district, city, sum(n)::BIGINT AS readings
FROM j GROUP BY ROLLUP (region, district, city)
"""


def top_meters_by_readings(readings: DataFrame, n: int = 10) -> DataFrame:
    """The n identifiers with the most readings, ranked 1..n (ties by identifier)."""
    order = [F.col("readings").desc(), F.col("mtr_id_nbr").asc()]
    top = _counts_per_identifier(readings).orderBy(*order).limit(n)
    # The window runs over the n rows left after the top-k, not over the table.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "mtr_id_nbr", "readings"
    )


TOP_METERS_BY_READINGS_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr FROM readings WHERE mtr_id_nbr IS NOT NULL),
c AS (SELECT mtr_id_nbr, count(*) AS readings FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, mtr_id_nbr) AS INTEGER) AS rank, mtr_id_nbr, readings
FROM c ORDER BY readings DESC, mtr_id_nbr LIMIT 10
"""


def meter_reading_coverage(register: DataFrame, readings: DataFrame) -> DataFrame:
    """Every registered meter with its reading count (zero included) and last reading time."""
    per_id = (
        distinct_readings(readings, "mtr_id_nbr", "read_dttm")
        .where(F.col("mtr_id_nbr").isNotNull())
        .groupBy("mtr_id_nbr")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("read_dttm").alias("last_read"))
    )
    meters = distinct_meters(register, "meter_id_nbr")
    joined = meters.join(per_id, meters["meter_id_nbr"] == per_id["mtr_id_nbr"], "left")
    return joined.select(
        "meter_id", "meter_id_nbr",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "last_read",
    )


METER_READING_COVERAGE_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr, read_dttm FROM readings WHERE mtr_id_nbr IS NOT NULL),
c AS (SELECT mtr_id_nbr, count(*) AS readings, max(read_dttm) AS last_read FROM r GROUP BY 1),
m AS (SELECT DISTINCT meter_id, meter_id_nbr FROM meter_register)
SELECT m.meter_id, m.meter_id_nbr, coalesce(c.readings, 0)::BIGINT AS readings, c.last_read
FROM m LEFT JOIN c ON m.meter_id_nbr = c.mtr_id_nbr
"""


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Per identifier: readings, the longest gap between consecutive distinct times, and its start.

    Consecutive times are found in two levels so that no task holds a whole
    meter: inside each (meter, clock hour) bucket with a window over that
    bucket, and between a meter's consecutive non-empty buckets with a window
    over one summary row per active hour.
    """
    base = distinct_readings(readings, "mtr_id_nbr", "read_dttm").where(
        F.col("mtr_id_nbr").isNotNull() & F.col("read_dttm").isNotNull()
    )
    times = base.groupBy("mtr_id_nbr", "read_dttm").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_hour", hour_floor(F.col("read_dttm")))
    in_bucket = Window.partitionBy("mtr_id_nbr", "_hour").orderBy("read_dttm")
    inner = times.select(
        "mtr_id_nbr",
        F.lag("read_dttm").over(in_bucket).alias("gap_start"),
        F.col("read_dttm").alias("gap_end"),
        F.lit(0).cast("bigint").alias("_n"),
    ).where(F.col("gap_start").isNotNull())
    buckets = times.groupBy("mtr_id_nbr", "_hour").agg(
        F.min("read_dttm").alias("_first"), F.max("read_dttm").alias("_last"), F.sum("_n").alias("_n")
    )
    across = Window.partitionBy("mtr_id_nbr").orderBy("_hour")
    outer = buckets.select(
        "mtr_id_nbr",
        F.lag("_last").over(across).alias("gap_start"),
        F.col("_first").alias("gap_end"),
        "_n",
    )
    gaps = inner.unionByName(outer).select(
        "mtr_id_nbr", "gap_start", "_n",
        F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")).alias("gap"),
    )
    # One partial aggregation: all readings, the widest gap, and among equals the earliest start.  A meter's
    # first bucket carries its count with a null gap.
    ranked = F.when(F.col("gap").isNotNull(), F.struct(F.negative("gap"), F.col("gap_start")))
    return gaps.groupBy("mtr_id_nbr").agg(
        F.sum("_n").cast("bigint").alias("readings"),
        F.max("gap").cast("bigint").alias("max_gap_seconds"),
        F.min_by("gap_start", ranked).alias("gap_start"),
    )


READING_GAPS_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr, read_dttm FROM readings
           WHERE mtr_id_nbr IS NOT NULL AND read_dttm IS NOT NULL),
c AS (SELECT mtr_id_nbr, count(*) AS readings FROM r GROUP BY 1),
t AS (SELECT DISTINCT mtr_id_nbr, read_dttm FROM r),
g AS (SELECT mtr_id_nbr, lag(read_dttm) OVER (PARTITION BY mtr_id_nbr ORDER BY read_dttm) AS gap_start,
             read_dttm AS gap_end FROM t),
d AS (SELECT mtr_id_nbr, gap_start, date_diff('second', gap_start, gap_end) AS gap FROM g WHERE gap_start IS NOT NULL),
w AS (SELECT mtr_id_nbr, max(gap) AS max_gap_seconds FROM d GROUP BY 1),
f AS (SELECT d.mtr_id_nbr, w.max_gap_seconds, min(d.gap_start) AS gap_start FROM d JOIN w
        ON d.mtr_id_nbr = w.mtr_id_nbr AND d.gap = w.max_gap_seconds GROUP BY 1, 2)
SELECT c.mtr_id_nbr, c.readings, f.max_gap_seconds::BIGINT AS max_gap_seconds, f.gap_start
FROM c LEFT JOIN f ON c.mtr_id_nbr = f.mtr_id_nbr
"""


def same_second_readings(readings: DataFrame) -> DataFrame:
    """(identifier, second) pairs carrying two or more distinct readings."""
    r = distinct_readings(readings, "mtr_id_nbr", "read_dttm").where(
        F.col("mtr_id_nbr").isNotNull() & F.col("read_dttm").isNotNull()
    )
    return (
        r.groupBy("mtr_id_nbr", "read_dttm")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("reading_id").alias("min_reading_id"),
             F.max("reading_id").alias("max_reading_id"))
        .where(F.col("readings") >= 2)
    )


SAME_SECOND_READINGS_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr, read_dttm FROM readings
           WHERE mtr_id_nbr IS NOT NULL AND read_dttm IS NOT NULL)
SELECT mtr_id_nbr, read_dttm, count(*) AS readings, min(reading_id) AS min_reading_id,
       max(reading_id) AS max_reading_id
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
"""


def reading_value_summary(readings: DataFrame) -> DataFrame:
    """Per unit code: readings, usable values, and their min, max and mean."""
    r = distinct_readings(readings, "uom_cd", "reg_reading").select(
        "uom_cd", register_value(F.col("reg_reading")).alias("v"),
        is_valid_register_value(F.col("reg_reading")).alias("ok"),
    )
    agg = r.groupBy("uom_cd").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("ok").alias("valid_values"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.sum("v").alias("_sum"),
        F.count("v").alias("_n"),
    )
    return agg.select(
        "uom_cd", "readings", "valid_values",
        F.col("min_value").cast("decimal(21,6)"), F.col("max_value").cast("decimal(21,6)"),
        (F.col("_sum").cast("double") / F.col("_n")).alias("mean_value"),
    )


READING_VALUE_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, uom_cd, reg_reading FROM readings),
v AS (SELECT uom_cd, regexp_full_match(coalesce(reg_reading, ''), '[0-9]+\.[0-9]{6}') AS ok,
             CASE WHEN regexp_full_match(coalesce(reg_reading, ''), '[0-9]+\.[0-9]{6}')
                  THEN TRY_CAST(reg_reading AS DECIMAL(21,6)) END AS v FROM r)
SELECT uom_cd, count(*) AS readings, count(*) FILTER (WHERE ok) AS valid_values,
       min(v) AS min_value, max(v) AS max_value,
       CAST(sum(v) AS DOUBLE) / count(v) AS mean_value
FROM v GROUP BY 1
"""


def hourly_reading_counts(readings: DataFrame) -> DataFrame:
    """Readings and active meters per clock hour (no zone conversion)."""
    r = distinct_readings(readings, "mtr_id_nbr", "read_dttm").where(F.col("read_dttm").isNotNull())
    return r.groupBy(hour_floor(F.col("read_dttm")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("mtr_id_nbr").alias("meters"),
    )


HOURLY_READING_COUNTS_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr, read_dttm FROM readings WHERE read_dttm IS NOT NULL)
SELECT date_trunc('hour', read_dttm) AS hour, count(*) AS readings, count(DISTINCT mtr_id_nbr) AS meters
FROM r GROUP BY 1
"""
