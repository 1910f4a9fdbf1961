"""Schemas of the metering tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_COLUMNS = [
    "reading_id", "batch_id", "read_dttm", "mtr_config_id", "mtr_id_nbr",
    "read_seq", "reg_reading", "read_type_flg", "uom_cd", "reader_rem_cd",
]

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("read_dttm", T.TimestampNTZType()),
    T.StructField("mtr_config_id", T.StringType()),
    T.StructField("mtr_id_nbr", T.StringType()),
    T.StructField("read_seq", T.IntegerType()),
    T.StructField("reg_reading", T.StringType()),
    T.StructField("read_type_flg", T.StringType()),
    T.StructField("uom_cd", T.StringType()),
    T.StructField("reader_rem_cd", T.StringType()),
])

PATH_COLUMNS = ["region", "district", "city", "postcode", "premise_id", "loc_id"]

REGISTER_COLUMNS = [
    "meter_id", "meter_id_nbr", "meter_sr_cd", "badge_nbr", "geo_type", "geo_value",
    "sp_id", *PATH_COLUMNS,
]

REGISTER_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REGISTER_COLUMNS[1:]]
)

LOCATION_COLUMNS = ["geo_type", "geo_value", "sp_id", *PATH_COLUMNS]

# Header names of the meter export files, in register column order.
EXPORT_HEADER = [
    "Meter_ID", "Meter_Id_Nbr", "Meter_Sr_Cd", "Badge_Nbr", "Geo_Type", "Geo_Value",
    "Sp_Id", "Region", "District", "City", "PostCode", "Premise_ID", "Loc_ID",
]

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("rows_per_file", T.IntegerType()),
    T.StructField("files", T.IntegerType()),
    T.StructField("draw_key", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("mark_text", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

# Columns of generated readings, before enrichment, in output order.
GENERATED_READING_COLUMNS = [
    "read_dttm", "mtr_config_id", "read_seq", "reg_reading", "read_type_flg", "uom_cd",
    "reader_rem_cd",
]

# Meter attributes carried by enriched readings (register minus meter_id and loc_id).
ENRICH_COLUMNS = [
    "meter_id_nbr", "meter_sr_cd", "badge_nbr", "geo_type", "geo_value", "sp_id",
    "region", "district", "city", "postcode", "premise_id",
]


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
