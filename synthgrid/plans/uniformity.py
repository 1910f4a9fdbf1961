"""Chi-square figures that show whether generated columns and drawn meters are uniform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.plans.analytics import distinct_meters, distinct_readings
from synthgrid.tables import load

# Column: (length, characters as a regular expression, number of characters).
REGISTER_CODES = {
    "meter_id_nbr": (30, "[a-zA-Z0-9]", 62), "meter_sr_cd": (12, "[a-zA-Z0-9]", 62), "badge_nbr": (30, "[a-zA-Z0-9]", 62),
    "geo_type": (8, "[a-zA-Z0-9]", 62), "geo_value": (50, "[a-zA-Z0-9]", 62), "sp_id": (4, "[0-3]", 4),
}
READING_CODES = {"mtr_config_id": (10, "[a-zA-Z0-9]", 62), "reader_rem_cd": (4, "[a-zA-Z0-9]", 62)}


def _character_counts(rows: DataFrame, codes: dict[str, tuple[int, str, int]]) -> DataFrame:
    """``(column_name, position, ch, n)`` over well-formed values; all others count at position 0."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).rlike(f"^{chars}{{{length}}}\\z"), F.col(c)).alias("text"))
        for c, (length, chars, _) in codes.items()])
    places = F.coalesce(F.sequence(F.lit(1), F.length("text")), F.array(F.lit(0)))
    return (
        rows.select(F.inline(cells)).select("column_name", "text", F.explode(places).alias("position"))
        .groupBy("column_name", "position", F.substring("text", F.col("position"), F.lit(1)).alias("ch"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def draw_uniformity(spark: SparkSession, register: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per generated column and position, and one (position 0) for the draw of meters by readings.

    ``chi_square`` compares the counts of all characters, or of all meter identifiers, with those of a uniform draw.
    All characters are counted in one pass per table and summed before the shuffle.
    """
    codes = REGISTER_CODES | READING_CODES
    places = spark.createDataFrame([(c, p, n) for c, (length, _, n) in codes.items() for p in range(1, length + 1)],
                                   "column_name string, position int, cells bigint")
    counts = _character_counts(distinct_meters(register, *REGISTER_CODES), REGISTER_CODES).unionByName(
        _character_counts(distinct_readings(readings, *READING_CODES), READING_CODES))
    wide = F.col("n").cast("decimal(19,0)")
    per_place = counts.groupBy("column_name", "position").agg(
        F.sum("n").alias("tested"), F.sum(wide * wide).cast("double").alias("_squares"))
    others = per_place.where("position = 0").select("column_name", F.col("tested").alias("others"))
    columns = places.join(per_place, ["column_name", "position"], "left").join(others, "column_name", "left").select(
        "column_name", "position", F.coalesce("tested", F.lit(0)).alias("tested"),
        F.coalesce("others", F.lit(0)).alias("others"), "cells",
        (F.col("_squares") * F.col("cells") / F.col("tested") - F.col("tested")).alias("chi_square"))

    drawn = distinct_readings(readings, "mtr_id_nbr").groupBy("mtr_id_nbr").agg(F.count(F.lit(1)).alias("n"))
    holders = distinct_meters(register, "meter_id_nbr").groupBy(F.col("meter_id_nbr").alias("mtr_id_nbr")).agg(
        F.count(F.lit(1)).alias("holders"))
    draw = drawn.join(holders, "mtr_id_nbr", "full").agg(
        F.coalesce(F.sum(F.when(F.col("holders").isNotNull(), F.col("n"))), F.lit(0)).alias("tested"),
        F.coalesce(F.sum(F.when(F.col("holders").isNull(), F.col("n"))), F.lit(0)).alias("others"),
        F.count("holders").alias("cells"), F.sum("holders").alias("_meters"),
        F.sum(wide * wide / F.col("holders")).cast("double").alias("_squares"),
    ).select(F.lit("mtr_id_nbr").alias("column_name"), F.lit(0).alias("position"), "tested", "others", "cells",
             F.when(F.col("tested") > 0, F.col("_squares") * F.col("_meters") / F.nullif("tested", F.lit(0)) - F.col("tested"))
             .alias("chi_square"))
    return columns.unionByName(draw)


def draw_uniformity_job(spark: SparkSession, d: str) -> DataFrame:
    """Uniformity of the given register and readings."""
    return draw_uniformity(spark, load(spark, d, "meter_register"), load(spark, d, "readings"))


def _column_sql(table: str, key: str, column: str, length: int, chars: str, cells: int) -> str:
    return f"""
SELECT '{column}' AS column_name, p::INTEGER AS position, t.tested, t.others, {cells}::BIGINT AS cells,
       (SELECT sum(n * n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT {key}, {column} FROM {table})
         WHERE regexp_full_match({column}, '{chars}{{{length}}}') GROUP BY substr({column}, p::INTEGER, 1)))::DOUBLE
       * {cells} / nullif(t.tested, 0) - t.tested AS chi_square
FROM range(1, {length} + 1) r(p),
     (SELECT count(*) FILTER (WHERE coalesce(regexp_full_match({column}, '{chars}{{{length}}}'), false)) AS tested,
             count(*) FILTER (WHERE NOT coalesce(regexp_full_match({column}, '{chars}{{{length}}}'), false)) AS others
      FROM (SELECT DISTINCT {key}, {column} FROM {table})) t"""


DRAW_UNIFORMITY_SQL = " UNION ALL ".join(
    [_column_sql("meter_register", "meter_id", c, *code) for c, code in REGISTER_CODES.items()]
    + [_column_sql("readings", "reading_id", c, *code) for c, code in READING_CODES.items()]
) + """ UNION ALL
SELECT 'mtr_id_nbr', 0, coalesce(sum(n) FILTER (WHERE h IS NOT NULL), 0)::BIGINT, coalesce(sum(n) FILTER (WHERE h IS NULL), 0)::BIGINT,
       count(h), (sum(n * n / h) * sum(h) / nullif(sum(n) FILTER (WHERE h IS NOT NULL), 0)) - sum(n) FILTER (WHERE h IS NOT NULL)
FROM (SELECT mtr_id_nbr, count(*) AS n FROM (SELECT DISTINCT reading_id, mtr_id_nbr FROM readings) GROUP BY 1) d
FULL JOIN (SELECT meter_id_nbr, count(DISTINCT meter_id) AS h FROM meter_register GROUP BY 1) m ON m.meter_id_nbr = d.mtr_id_nbr
"""
