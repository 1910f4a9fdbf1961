"""Reading generation: seeded readings for existing meters, enriched and time-ordered.

Readings are ``spark.range`` rows whose every column is a keyed draw; each
reading draws its meter uniformly over the rows of a meter table (a dense
pool joined on a drawn position) and then picks up that identifier's meter
attributes with an exact equi-join.  Nothing is collected to the driver and
the rows do not depend on partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.functions import draws
from synthgrid.operators import sampling
from synthgrid.sources import csv_io
from synthgrid.tables import ENRICH_COLUMNS, GENERATED_READING_COLUMNS, REGISTER_SCHEMA

DEFAULT_VALUE_RANGE = ("111111111111111", "1000000000000000")

# Columns of an enriched reading, in output order.
ENRICHED_COLUMNS = GENERATED_READING_COLUMNS + ENRICH_COLUMNS


def reading_columns(seed: int, key: Column, read_dttm: Column) -> list[Column]:
    """The drawn reading columns (after ``read_dttm``), keyed by ``key``."""
    lo, hi = DEFAULT_VALUE_RANGE
    return [
        read_dttm.alias("read_dttm"),
        draws.draw_string(seed, "mtr_config_id", key, 10).alias("mtr_config_id"),
        F.lit(1).cast("int").alias("read_seq"),
        draws.draw_decimal(seed, "reg_reading", key, lo, hi).alias("reg_reading"),
        draws.draw_string(seed, "read_type_flg", key, 2).alias("read_type_flg"),
        draws.draw_string(seed, "uom_cd", key, 4).alias("uom_cd"),
        draws.draw_string(seed, "reader_rem_cd", key, 4).alias("reader_rem_cd"),
    ]


def generate_readings(spark: SparkSession, meters: DataFrame, n: int, *, seed: int, start, end) -> DataFrame:
    """n readings ``(reading_key, <reading columns>, mtr_id_nbr)`` in ``[start, end)``.

    Each reading's meter identifier is drawn uniformly over the rows of
    ``meters`` (a repeated row counts as often as it occurs).
    """
    if n < 0:
        raise ValueError(f"row count must be >= 0, got {n}")
    draws.whole_seconds(draws._to_dt(start), draws._to_dt(end))
    key = F.col("id")
    base = spark.range(n).select(
        key.alias("reading_key"),
        *reading_columns(seed, key, draws.draw_timestamp(seed, "read_dttm", key, start, end)),
    )
    return sampling.sample_foreign_key(base, meters, "meter_id_nbr", "mtr_id_nbr", key="reading_key", seed=seed,
                                       pool_order=["meter_id_nbr"], tag="mtr_id_nbr")


def enrich_generated(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Attach every meter row with the drawn identifier (exact match); keep the reading key."""
    m = meters.select(*ENRICH_COLUMNS)
    joined = readings.join(m, readings["mtr_id_nbr"] == m["meter_id_nbr"], "inner")
    return joined.select("reading_key", *ENRICHED_COLUMNS)


def readings_day_slice(spark: SparkSession, register: DataFrame, day: _dt.date, *, seed: int,
                       n: int = 4000) -> DataFrame:
    """n readings on one day for existing meters, with their attributes, in time order."""
    start = _dt.datetime(day.year, day.month, day.day)
    readings = generate_readings(spark, register, n, seed=seed, start=start, end=start + _dt.timedelta(days=1))
    enriched = enrich_generated(readings, register)
    return enriched.orderBy("read_dttm", "reading_key", *ENRICH_COLUMNS).drop("reading_key")


def meter_readings(spark: SparkSession, export_folder: str, *, start, end, seed: int, path: str,
                   rows_per_file: int = 1000, files: int = 4) -> DataFrame:
    """Generate rows_per_file x files readings for the exported meters and write k time-ordered CSV shards.

    Meters come from the ``.csv`` files directly inside ``export_folder`` (a
    declared schema, so codes keep leading zeros).  Returns the written rows
    in time order.
    """
    meters = csv_io.csv_scan_directory(spark, export_folder, REGISTER_SCHEMA)
    readings = generate_readings(spark, meters, rows_per_file * files, seed=seed, start=start, end=end)
    enriched = enrich_generated(readings, meters)
    order = [F.col("read_dttm"), F.col("reading_key"), *[F.col(c) for c in ENRICH_COLUMNS]]
    csv_io.csv_sink_sharded(enriched, path, files=files, order_by=order, columns=ENRICHED_COLUMNS)
    written = csv_io.read_sharded_csv(spark, path, ENRICHED_SCHEMA)
    return written.orderBy(*ENRICHED_COLUMNS)


ENRICHED_SCHEMA = ", ".join(
    f"{c} {t}" for c, t in zip(
        ENRICHED_COLUMNS,
        ["timestamp_ntz", "string", "int", "decimal(21,6)", "string", "string", "string"]
        + ["string"] * len(ENRICH_COLUMNS),
    )
)
