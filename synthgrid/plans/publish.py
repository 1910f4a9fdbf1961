"""Readings made ready for their users: the published fact table, and a release with masked identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.config import fresh_output_path, reliable_checkpoint
from synthgrid.functions import draws
from synthgrid.functions import sql_draws as sq
from synthgrid.plans.analytics import distinct_meters
from synthgrid.plans.batches import committed_batches
from synthgrid.tables import ENRICH_COLUMNS, READINGS_COLUMNS, REGISTER_COLUMNS, load

SEED = 42
# A register value that decimal(21,6) can hold.
PUBLISHED_VALUE_PATTERN = r"^[0-9]{1,15}\.[0-9]{6}\z"


def readings_publish(spark: SparkSession, readings: DataFrame, manifest: DataFrame, register: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    """Write the enriched fact table and the quarantine below ``out_dir``; return the fact table.

    A reading is published once, with its meter's attributes, if its batch is committed, exactly one meter holds its
    identifier, and its time and value are usable.  All others go to the quarantine, one row per reason.  The run fails
    if published and quarantined readings do not add up to the input.
    """
    out_dir = out_dir or fresh_output_path(spark, "readings_publish")
    committed = committed_batches(manifest).withColumn("_committed", F.lit(True))
    # One row per identifier, so that the join never multiplies readings.
    holders = distinct_meters(register).groupBy(F.col("meter_id_nbr").alias("mtr_id_nbr")).agg(
        F.count(F.lit(1)).alias("_meters"), F.min(F.struct(*ENRICH_COLUMNS)).alias("_meter"))
    reasons = F.array_compact(F.array(
        F.when(F.col("_committed").isNull(), F.lit("uncommitted_batch")),
        F.when(F.col("_meters").isNull(), F.lit("no_meter")),
        F.when(F.col("_meters") > 1, F.lit("shared_meter")),
        F.when(F.col("read_dttm").isNull(), F.lit("null_time")),
        F.when(~F.coalesce(F.col("reg_reading").rlike(PUBLISHED_VALUE_PATTERN), F.lit(False)), F.lit("bad_value")),
    ))
    checked = reliable_checkpoint(
        readings.distinct().join(committed, "batch_id", "left").join(holders, "mtr_id_nbr", "left")
        .select(*READINGS_COLUMNS, "_meter", reasons.alias("_reasons")))
    value = F.col("reg_reading").try_cast("decimal(21,6)").alias("reg_reading")
    kept = [value if c == "reg_reading" else F.col(c) for c in READINGS_COLUMNS if c != "mtr_id_nbr"]
    checked.where(F.size("_reasons") == 0).select(*kept, "_meter.*").write.mode("overwrite").parquet(f"{out_dir}/published")
    checked.select("reading_id", F.explode("_reasons").alias("reason")).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    published = spark.read.parquet(f"{out_dir}/published")
    refused = spark.read.parquet(f"{out_dir}/quarantine").select("reading_id").distinct().count()
    expected = readings.select("reading_id").distinct().count()
    if published.count() + refused != expected:
        raise RuntimeError(f"published and quarantined readings do not add up to the {expected} readings given")
    return published


def readings_publish_job(spark: SparkSession, d: str) -> DataFrame:
    """The given readings published against their manifest and register."""
    return readings_publish(spark, load(spark, d, "readings"), load(spark, d, "batch_manifest"),
                            load(spark, d, "meter_register"))


READINGS_PUBLISH_SQL = rf"""
WITH m AS (SELECT DISTINCT * FROM meter_register),
one AS (SELECT * FROM m WHERE meter_id_nbr IN (SELECT meter_id_nbr FROM m GROUP BY 1 HAVING count(*) = 1))
SELECT r.reading_id, r.batch_id, r.read_dttm, r.mtr_config_id, r.read_seq, CAST(r.reg_reading AS DECIMAL(21,6)) AS reg_reading,
       r.read_type_flg, r.uom_cd, r.reader_rem_cd, {", ".join("one." + c for c in ENRICH_COLUMNS)}
FROM (SELECT DISTINCT * FROM readings WHERE regexp_full_match(reg_reading, '[0-9]{{1,15}}\.[0-9]{{6}}')) r
JOIN one ON r.mtr_id_nbr = one.meter_id_nbr
WHERE r.read_dttm IS NOT NULL AND r.batch_id IN (SELECT batch_id FROM batch_manifest WHERE status = 'committed')
"""


def stand_in(seed: int, tag: str, text: Column, length: int) -> Column:
    """Letters and digits drawn from the seed and the exact text; null stays null."""
    # The empty part is null with the text.  Inside a ``when``, Spark would hash the text anew for every letter.
    return F.concat(draws.draw_string(seed, f"mask.{tag}", F.sha2(text, 256), length), F.substring(text, 1, 0))


def masked_release(spark: SparkSession, readings: DataFrame, register: DataFrame, *, seed: int,
                   out_dir: str | None = None) -> DataFrame:
    """Write readings and register with stand-ins for meter identifiers below ``out_dir``; return the readings.

    A stand-in depends only on the seed and the text, so both tables are masked alike without a join.  Two of the
    30-character stand-ins for 10**12 identifiers are equal with a probability below 10**-29.  Serial codes have
    only 12 characters; the run fails if two codes of the register would share a stand-in.
    """
    out_dir = out_dir or fresh_output_path(spark, "masked_release")
    code = lambda c, n: F.coalesce(stand_in(seed, c, F.nullif(F.col(c), F.lit("")), n), F.col(c))
    masks = {"mtr_id_nbr": stand_in(seed, "meter_id_nbr", F.col("mtr_id_nbr"), 30),
             "meter_id_nbr": stand_in(seed, "meter_id_nbr", F.col("meter_id_nbr"), 30),
             "meter_sr_cd": code("meter_sr_cd", 12), "badge_nbr": code("badge_nbr", 30)}
    masked = lambda df, columns: df.select(*[masks[c].alias(c) if c in masks else F.col(c) for c in columns])
    codes = register.select("meter_sr_cd").distinct().select(masks["meter_sr_cd"].alias("code"))
    if not codes.where("code is not null").groupBy("code").count().where("count > 1").isEmpty():
        raise ValueError(f"seed {seed} gives two serial codes one stand-in; choose another seed")
    masked(readings, READINGS_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/readings")
    masked(register, REGISTER_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/meter_register")
    return spark.read.parquet(f"{out_dir}/readings")


def masked_release_job(spark: SparkSession, d: str) -> DataFrame:
    """The given readings and register released with masked identifiers (seed 42)."""
    return masked_release(spark, load(spark, d, "readings"), load(spark, d, "meter_register"), seed=SEED)


MASKED_RELEASE_SQL = f"""
SELECT * REPLACE (CASE WHEN mtr_id_nbr IS NOT NULL THEN
  {sq.string(SEED, 'mask.meter_id_nbr', 'sha256(mtr_id_nbr)', 30)} END AS mtr_id_nbr) FROM readings
"""
