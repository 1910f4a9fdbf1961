"""Location and meter dimension tables generated from the geography declarations.

* The location table draws n root-to-leaf paths (one uniform list position
  per level), keeps each distinct path once and gives it random attributes
  keyed by a hash of the path, so the attributes do not depend on which draw
  found the path first.
* The meter table draws n meters, numbers them by identifier (a parallel row
  index, no single-partition window) and pairs meter i with location i under
  an explicit order, or draws a location per meter.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.functions import draws
from synthgrid.functions import sql_draws as sq
from synthgrid.operators import generate, hierarchy, indexing
from synthgrid.sources import csv_io
from synthgrid.tables import LOCATION_COLUMNS, PATH_COLUMNS, REGISTER_COLUMNS, REGISTER_SCHEMA

LOCATION_SCHEMA = ", ".join(f"{c} string" for c in LOCATION_COLUMNS)
# Separator inside the path hash key; labels never hold control characters.
_PATH_SEPARATOR = "\u0001"


def path_key(columns: Sequence[str] = PATH_COLUMNS) -> Column:
    """A stable text key for a path: SHA-256 of its labels joined by U+0001."""
    return F.sha2(F.concat_ws(_PATH_SEPARATOR, *[F.col(c) for c in columns]), 256)


def location_rows(spark: SparkSession, declarations: DataFrame, n: int, *, seed: int) -> DataFrame:
    """Draw n paths, keep the distinct ones and add ``geo_type``, ``geo_value``, ``sp_id``."""
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    edges = hierarchy.hierarchy_edges(declarations)
    drawn = hierarchy.sample_hierarchy(spark.range(n).withColumnRenamed("id", "draw_id"), edges,
                                       key="draw_id", seed=seed, tag="location.level")
    paths = drawn.select(*PATH_COLUMNS).distinct().withColumn("_path_key", path_key())
    key = F.col("_path_key")
    return paths.select(
        draws.draw_string(seed, "geo_type", key, 8).alias("geo_type"),
        draws.draw_string(seed, "geo_value", key, 50).alias("geo_value"),
        draws.draw_digits(seed, "sp_id", key, 4, 4).alias("sp_id"),
        *PATH_COLUMNS,
    )


def location_dimension(spark: SparkSession, declarations: DataFrame, n: int = 1000, *, seed: int, path: str) -> DataFrame:
    """Write the location table as one CSV file with a header; return it as written."""
    rows = location_rows(spark, declarations, n, seed=seed)
    csv_io.csv_sink_single(rows, path, PATH_COLUMNS)
    return csv_io.read_csv_folder(spark, path, LOCATION_SCHEMA)


def meter_rows(spark: SparkSession, n: int, *, seed: int) -> DataFrame:
    """n meters ``(row_id, meter_id_nbr, meter_sr_cd, badge_nbr)`` drawn from the seed.

    Identifiers are 30 alphanumerics (62**30 values), so two equal identifiers
    among even 10**12 meters have a probability below 10**-29.
    """
    return generate.generate_table(spark, n, {
        "meter_id_nbr": generate.StringSpec(30),
        "meter_sr_cd": generate.StringSpec(12),
        "badge_nbr": generate.StringSpec(30),
    }, seed=seed, tag_prefix="meter.")


def numbered_meters(spark: SparkSession, n: int, *, seed: int) -> DataFrame:
    """Meters numbered ``meter_id`` = 1..n in binary identifier order.

    Generated identifiers are uniform over 62 characters, so their first two
    characters are an even, order-preserving bucket: no sampling and no
    materialised copy are needed.
    """
    meters = meter_rows(spark, n, seed=seed).drop("row_id")
    return indexing.surrogate_key_by_prefix(meters, "meter_id_nbr", "meter_id")


def meter_dimension_rows(spark: SparkSession, locations: DataFrame, n: int, *, seed: int,
                         location_order: Sequence[str] = PATH_COLUMNS) -> DataFrame:
    """Pair the meter of rank i with location row i: min(n, U) rows.

    Only the min(n, U) smallest identifiers survive, so only the identifier
    prefixes that hold them are numbered.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    locs, size = indexing.row_index_with_count(locations.select(*LOCATION_COLUMNS), list(location_order), "_zip_ix")
    keep = min(n, size)
    meters = meter_rows(spark, n, seed=seed).drop("row_id")
    numbered = indexing.surrogate_key_by_prefix(meters, "meter_id_nbr", "meter_id", first=keep)
    paired = numbered.withColumn("_zip_ix", F.col("meter_id") - 1).join(locs, "_zip_ix", "inner")
    return paired.select(*REGISTER_COLUMNS)


def meter_dimension(spark: SparkSession, locations: DataFrame, n: int, *, seed: int, path: str,
                    location_order: Sequence[str] = PATH_COLUMNS) -> DataFrame:
    """Write the meter table (zip assignment) as one CSV sorted by meter_id; return it as written."""
    rows = meter_dimension_rows(spark, locations, n, seed=seed, location_order=location_order)
    csv_io.csv_sink_single(rows, path, ["meter_id"])
    return csv_io.read_csv_folder(spark, path, REGISTER_SCHEMA)


def meter_dimension_sampled_rows(spark: SparkSession, locations: DataFrame, n: int, *, seed: int,
                                 location_order: Sequence[str] = PATH_COLUMNS) -> DataFrame:
    """n meters, each with a location row drawn uniformly with replacement."""
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    if n == 0:
        return spark.createDataFrame([], REGISTER_SCHEMA)
    indexed, size = indexing.row_index_with_count(locations.select(*LOCATION_COLUMNS), list(location_order), "_loc_ix")
    if size == 0:
        raise ValueError("cannot place meters: the location table is empty")
    meters = numbered_meters(spark, n, seed=seed)
    drawn = meters.withColumn("_loc_ix", F.pmod(draws.keyed_draw(seed, "meter.location", F.col("meter_id")),
                                                F.lit(size)))
    return drawn.join(indexed, "_loc_ix", "inner").select(*REGISTER_COLUMNS)


def meter_dimension_sampled(spark: SparkSession, locations: DataFrame, n: int, *, seed: int, path: str,
                            location_order: Sequence[str] = PATH_COLUMNS) -> DataFrame:
    """Write the sampled meter table as one CSV sorted by meter_id; return it as written."""
    rows = meter_dimension_sampled_rows(spark, locations, n, seed=seed, location_order=location_order)
    csv_io.csv_sink_single(rows, path, ["meter_id"])
    return csv_io.read_csv_folder(spark, path, REGISTER_SCHEMA)


def dimension_build(spark: SparkSession, declarations: DataFrame, n: int, *, seed: int,
                    location_path: str, meter_path: str) -> DataFrame:
    """Build and write both tables; the meter table pairs with the location file as written.

    The meter step reads the written location file back, so both outputs
    derive from one and the same location table whatever is recomputed.
    """
    locations = location_dimension(spark, declarations, n, seed=seed, path=location_path)
    return meter_dimension(spark, locations, n, seed=seed, path=meter_path)


def _location_sql(n: int | str, seed: int) -> str:
    edges = """SELECT level, parent, children[i] AS child, i - 1 AS ordinal, len(children) AS fanout
FROM (SELECT * FROM geo_declarations g WHERE decl_order = (SELECT max(decl_order) FROM geo_declarations h
      WHERE h.level = g.level AND h.parent = g.parent)), range(1, len(children) + 1) t(i)"""
    steps, prev = [], "''"
    for level in range(len(PATH_COLUMNS)):
        steps.append(
            f"JOIN (SELECT * FROM e WHERE level = {level}) e{level} ON e{level}.parent = {prev} "
            f"AND e{level}.ordinal = {sq.draw(seed, f'location.level{level}', 'd.range')} % e{level}.fanout")
        prev = f"e{level}.child"
    path = ", ".join(f"e{i}.child AS {c}" for i, c in enumerate(PATH_COLUMNS))
    key = "sha256(concat_ws(chr(1), " + ", ".join(PATH_COLUMNS) + "))"
    return f"""
WITH e AS ({edges}),
p AS (SELECT DISTINCT {path} FROM range({n}) d
{chr(10).join(steps)}),
k AS (SELECT *, {key} AS pk FROM p)
SELECT {sq.string(seed, 'geo_type', 'pk', 8)} AS geo_type, {sq.string(seed, 'geo_value', 'pk', 50)} AS geo_value,
       {sq.digits(seed, 'sp_id', 'pk', 4, 4)} AS sp_id, {", ".join(PATH_COLUMNS)}
FROM k"""


def _meters_sql(n: int | str, seed: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY meter_id_nbr) AS meter_id, meter_id_nbr, meter_sr_cd, badge_nbr FROM (
  SELECT {sq.string(seed, 'meter.meter_id_nbr', 'range', 30)} AS meter_id_nbr,
         {sq.string(seed, 'meter.meter_sr_cd', 'range', 12)} AS meter_sr_cd,
         {sq.string(seed, 'meter.badge_nbr', 'range', 30)} AS badge_nbr
  FROM range({n}))"""


def location_dimension_sql(n: int | str, seed: int) -> str:
    """DuckDB SQL for :func:`location_rows` over the ``geo_declarations`` view (n: number or SQL)."""
    return _location_sql(n, seed)


def meter_dimension_sql(n: int | str, seed: int) -> str:
    """DuckDB SQL for :func:`meter_dimension_rows` paired with the locations of the same n and seed."""
    order = ", ".join(PATH_COLUMNS)
    return f"""
WITH l AS ({_location_sql(n, seed)}),
li AS (SELECT *, row_number() OVER (ORDER BY {order}) AS i FROM l),
m AS ({_meters_sql(n, seed)})
SELECT m.meter_id, m.meter_id_nbr, m.meter_sr_cd, m.badge_nbr, {", ".join("li." + c for c in LOCATION_COLUMNS)}
FROM m JOIN li ON li.i = m.meter_id"""


def meter_dimension_sampled_sql(n: int | str, seed: int) -> str:
    """DuckDB SQL for :func:`meter_dimension_sampled_rows` with the locations of the same n and seed."""
    order = ", ".join(PATH_COLUMNS)
    return f"""
WITH l AS ({_location_sql(n, seed)}),
li AS (SELECT *, row_number() OVER (ORDER BY {order}) - 1 AS i FROM l),
m AS ({_meters_sql(n, seed)})
SELECT m.meter_id, m.meter_id_nbr, m.meter_sr_cd, m.badge_nbr, {", ".join("li." + c for c in LOCATION_COLUMNS)}
FROM m JOIN li ON li.i = {sq.draw(seed, 'meter.location', 'm.meter_id')} % (SELECT count(*) FROM l)"""
