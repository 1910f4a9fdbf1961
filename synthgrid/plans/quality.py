"""Data-quality jobs over the register and the readings: checks and quarantines.

Identifier checks aggregate readings per identifier before joining to the
register, so the join sees one row per identifier however skewed the
readings are.  Row-level checks join the (deduplicated) readings to the set
of distinct register identifiers; adaptive execution broadcasts that set when
it is small and splits a hot identifier's partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.config import fresh_output_path, reliable_checkpoint
from synthgrid.functions.text import SP_ID_PATTERN, is_valid_register_value, register_value
from synthgrid.operators.hierarchy import hierarchy_paths
from synthgrid.plans.analytics import distinct_meters, distinct_readings
from synthgrid.tables import PATH_COLUMNS, READINGS_COLUMNS


def readings_dedup(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``, values unchanged (copies are identical, so a hash distinct suffices)."""
    return readings.distinct()


READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM readings"


def duplicate_meter_identifiers(register: DataFrame) -> DataFrame:
    """Identifiers that the register gives to two or more distinct meters."""
    return (
        register.select("meter_id", "meter_id_nbr").distinct()
        .groupBy("meter_id_nbr")
        .agg(F.count(F.lit(1)).alias("meters"), F.min("meter_id").alias("min_meter_id"),
             F.max("meter_id").alias("max_meter_id"))
        .where(F.col("meters") >= 2)
    )


DUPLICATE_METER_IDENTIFIERS_SQL = """
SELECT meter_id_nbr, count(DISTINCT meter_id) AS meters, min(meter_id) AS min_meter_id,
       max(meter_id) AS max_meter_id
FROM meter_register GROUP BY 1 HAVING count(DISTINCT meter_id) >= 2
"""


def orphan_readings(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Identifiers used by readings that match no register identifier exactly."""
    ids = register.select(F.col("meter_id_nbr").alias("_id")).distinct()
    per_id = (
        distinct_readings(readings, "mtr_id_nbr").where(F.col("mtr_id_nbr").isNotNull())
        .groupBy("mtr_id_nbr").agg(F.count(F.lit(1)).alias("readings"))
    )
    orphans = per_id.join(ids, per_id["mtr_id_nbr"] == ids["_id"], "left_anti")
    trimmed = ids.select(F.col("_id").alias("_tid"), F.lit(True).alias("_hit"))
    out = orphans.join(trimmed, F.trim(orphans["mtr_id_nbr"]) == trimmed["_tid"], "left")
    return out.select("mtr_id_nbr", "readings", F.col("_hit").isNotNull().alias("trim_match"))


ORPHAN_READINGS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr FROM readings WHERE mtr_id_nbr IS NOT NULL),
c AS (SELECT mtr_id_nbr, count(*) AS readings FROM r GROUP BY 1),
ids AS (SELECT DISTINCT meter_id_nbr FROM meter_register)
SELECT c.mtr_id_nbr, c.readings,
       EXISTS (SELECT 1 FROM ids WHERE ids.meter_id_nbr = trim(c.mtr_id_nbr)) AS trim_match
FROM c WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.meter_id_nbr = c.mtr_id_nbr)
"""


def register_checks(register: DataFrame, declarations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the register into clean meters (one row per meter_id) and ``(meter_id, reason)`` failures."""
    meters = distinct_meters(register)
    paths = hierarchy_paths(declarations).select(*PATH_COLUMNS).distinct().withColumn("_valid_path", F.lit(True))
    shared = (
        meters.groupBy("meter_id_nbr").agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") >= 2).select(F.col("meter_id_nbr").alias("_shared_id"), F.lit(True).alias("_shared"))
    )
    checked = (
        meters.join(paths, PATH_COLUMNS, "left")
        .join(shared, F.col("meter_id_nbr") == F.col("_shared_id"), "left")
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("_valid_path").isNull(), F.lit("invalid_path")),
        F.when(F.col("_shared").isNotNull(), F.lit("shared_meter_id_nbr")),
        F.when(~F.coalesce(F.col("sp_id").rlike(SP_ID_PATTERN), F.lit(False)), F.lit("bad_sp_id")),
    ))
    # Both outputs come from one materialised check, so the work is done once.
    flagged = reliable_checkpoint(checked.select(*meters.columns, reasons.alias("_reasons")))
    clean = flagged.where(F.size("_reasons") == 0).select(*meters.columns)
    quarantine = flagged.select("meter_id", F.explode("_reasons").alias("reason"))
    return clean, quarantine


def register_validation(spark: SparkSession, register: DataFrame, declarations: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """Write the clean register and the quarantine; return the quarantine as written."""
    out_dir = out_dir or fresh_output_path(spark, "register_validation")
    clean, quarantine = register_checks(register, declarations)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_register")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def readings_checks(readings: DataFrame, register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into clean rows (decimal value) and ``(reading_id, reason)`` failures.

    A well-formed value of more than 15 integer digits is no failure, but the clean rows cannot hold it: writing
    them raises an error that names the value.
    """
    r = readings_dedup(readings)
    ids = register.select(F.col("meter_id_nbr").alias("_id")).distinct().withColumn("_known", F.lit(True))
    checked = r.join(ids, r["mtr_id_nbr"] == ids["_id"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("mtr_id_nbr").isNull(), F.lit("null_meter")),
        F.when(F.col("mtr_id_nbr").isNotNull() & F.col("_known").isNull(), F.lit("unknown_meter")),
        F.when(F.col("read_dttm").isNull(), F.lit("null_time")),
        F.when(~is_valid_register_value(F.col("reg_reading")), F.lit("bad_value")),
    ))
    # Both outputs come from one materialised check, so the work is done once.
    flagged = reliable_checkpoint(checked.select(*READINGS_COLUMNS, reasons.alias("_reasons")))
    value = F.col("reg_reading")
    fitting = F.coalesce(register_value(value), F.raise_error(
        F.concat(F.lit("register value does not fit decimal(21,6): "), value)).cast("decimal(21,6)"))
    clean = flagged.where(F.size("_reasons") == 0).select(
        *[fitting.alias(c) if c == "reg_reading" else F.col(c) for c in READINGS_COLUMNS]
    )
    quarantine = flagged.select("reading_id", F.explode("_reasons").alias("reason"))
    return clean, quarantine


def readings_validation(spark: SparkSession, readings: DataFrame, register: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """Write clean readings (decimal values) and the quarantine; return the quarantine."""
    out_dir = out_dir or fresh_output_path(spark, "readings_validation")
    clean, quarantine = readings_checks(readings, register)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_readings")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


READINGS_VALIDATION_SQL = r"""
WITH r AS (SELECT DISTINCT reading_id, mtr_id_nbr, read_dttm, reg_reading FROM readings),
ids AS (SELECT DISTINCT meter_id_nbr FROM meter_register)
SELECT reading_id, 'null_meter' AS reason FROM r WHERE mtr_id_nbr IS NULL
UNION ALL
SELECT reading_id, 'unknown_meter' FROM r
  WHERE mtr_id_nbr IS NOT NULL AND mtr_id_nbr NOT IN (SELECT meter_id_nbr FROM ids)
UNION ALL
SELECT reading_id, 'null_time' FROM r WHERE read_dttm IS NULL
UNION ALL
SELECT reading_id, 'bad_value' FROM r
  WHERE NOT regexp_full_match(coalesce(reg_reading, ''), '[0-9]+\.[0-9]{6}')
"""


def location_meter_coverage(register: DataFrame, declarations: DataFrame) -> DataFrame:
    """Every final location path with its draw probability and its registered meters (zero included).

    Meters are counted per exact path after one row per meter_id; the register
    is aggregated per path before it meets the (one row per path) path table,
    so a crowded location costs no more than any other.
    """
    per_path = distinct_meters(register, *PATH_COLUMNS).groupBy(*PATH_COLUMNS).agg(
        F.count(F.lit(1)).alias("meters"))
    paths = hierarchy_paths(declarations)
    joined = paths.join(per_path, PATH_COLUMNS, "left")
    return joined.select(*PATH_COLUMNS, "probability",
                         F.coalesce("meters", F.lit(0)).cast("bigint").alias("meters"))
