"""Upkeep of the meter register: repaired location paths, and the changes since an older export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.config import fresh_output_path, reliable_checkpoint
from synthgrid.operators.hierarchy import hierarchy_paths
from synthgrid.plans.analytics import distinct_meters
from synthgrid.tables import PATH_COLUMNS, REGISTER_COLUMNS, load


def _spelling(column: str) -> Column:
    """The label without edge spaces and case; postcodes also lose their leading zeros."""
    plain = F.upper(F.lower(F.trim(F.col(column))))
    return F.regexp_replace(plain, "^0+", "") if column == "postcode" else plain


def register_repair(spark: SparkSession, register: DataFrame, declarations: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Give meters the declared path that theirs misspells; return one row per meter with its status.

    A meter's missing parts match anything.  For every combination of missing parts that occurs (64 at most), the
    declared paths are counted per spelling of the other parts, so each meter meets one row however many paths fit.
    Valid and repaired meters are written below ``out_dir`` as the register, ambiguous and unknown ones as quarantine.
    """
    out_dir = out_dir or fresh_output_path(spark, "register_repair")
    missing = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(PATH_COLUMNS)), F.lit(0))
    meters = distinct_meters(register).withColumn("_missing", missing)
    paths = reliable_checkpoint(hierarchy_paths(declarations).select(*PATH_COLUMNS))
    given = lambda i, c: F.when(F.col("_missing").bitwiseAND(F.lit(1 << i)) == 0, _spelling(c)).otherwise(F.lit(""))
    key = F.array(*[given(i, c) for i, c in enumerate(PATH_COLUMNS)])
    patterns = [r[0] for r in meters.select("_missing").distinct().collect()]
    fits = (
        paths.withColumn("_missing", F.explode(F.lit(patterns).cast("array<int>")))
        .groupBy("_missing", key.alias("_key"))
        .agg(F.count(F.lit(1)).alias("_fits"), F.min(F.struct(*PATH_COLUMNS)).alias("_path"))
    )
    exact = paths.withColumn("_exact", F.lit(True))
    status = (F.when(F.col("_exact").isNotNull(), "valid").when(F.col("_fits") == 1, "repaired")
              .when(F.col("_fits") > 1, "ambiguous").otherwise("unknown"))
    found = meters.withColumn("_key", key).join(fits, ["_missing", "_key"], "left").join(exact, PATH_COLUMNS, "left")
    repaired = found.withColumn("status", status).select("status", *[
        F.when(F.col("status") == "repaired", F.col(f"_path.{c}")).otherwise(F.col(c)).alias(c) if c in PATH_COLUMNS
        else F.col(c) for c in REGISTER_COLUMNS])
    repaired = reliable_checkpoint(repaired)
    usable = F.col("status").isin("valid", "repaired")
    repaired.where(usable).select(*REGISTER_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/meter_register")
    repaired.where(~usable).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return repaired.select("meter_id", "status", *PATH_COLUMNS)


def register_repair_job(spark: SparkSession, d: str) -> DataFrame:
    """The given register repaired against the final geography declarations."""
    return register_repair(spark, load(spark, d, "meter_register"), load(spark, d, "geo_declarations"))


def _spelling_sql(column: str) -> str:
    plain = f"upper(lower(trim({column}, ' ')))"
    return f"regexp_replace({plain}, '^0+', '')" if column.endswith("postcode") else plain


def register_repair_sql(paths_sql: str) -> str:
    """DuckDB SQL for :func:`register_repair`; ``paths_sql`` selects the declared paths."""
    fits = " AND ".join(f"(m.{c} IS NULL OR {_spelling_sql('m.' + c)} = {_spelling_sql('p.' + c)})" for c in PATH_COLUMNS)
    exact = " AND ".join(f"m.{c} = p.{c}" for c in PATH_COLUMNS)
    columns = ", ".join(f"CASE WHEN status = 'repaired' THEN path.{c} ELSE {c} END AS {c}" for c in PATH_COLUMNS)
    return f"""
WITH p AS ({paths_sql}), m AS (SELECT DISTINCT * FROM meter_register),
f AS (SELECT m.meter_id, count(*) AS fits, bool_or(coalesce({exact}, false)) AS exact, any_value(p) AS path
      FROM m JOIN p ON {fits} GROUP BY 1),
s AS (SELECT m.*, f.path, CASE WHEN f.exact THEN 'valid' WHEN f.fits = 1 THEN 'repaired' WHEN f.fits > 1 THEN 'ambiguous'
                               ELSE 'unknown' END AS status FROM m LEFT JOIN f USING (meter_id))
SELECT meter_id, status, {columns} FROM s
"""


def register_changes(exported: DataFrame, register: DataFrame) -> DataFrame:
    """Meters added, removed or changed between the records of an older export and the register.

    A column has changed if any record of the meter holds another value; null equals empty text, as both are an empty
    field in the export.  Records without a meter_id belong to no meter and are left out.
    """
    columns = REGISTER_COLUMNS[1:]
    text = lambda side, c: F.nullif(F.col(f"{side}.{c}"), F.lit(""))
    old = exported.where("meter_id is not null").select("meter_id", F.struct(*columns).alias("old"))
    new = distinct_meters(register).select("meter_id", F.struct(*columns).alias("new"))
    per_meter = old.join(new, "meter_id", "full").groupBy("meter_id").agg(
        F.bool_or(F.col("old").isNull()).alias("_added"), F.bool_or(F.col("new").isNull()).alias("_removed"),
        *[F.bool_or(~text("old", c).eqNullSafe(text("new", c))).alias(c) for c in columns])
    both = ~F.col("_added") & ~F.col("_removed")
    changed = F.array_compact(F.array(*[F.when(both & F.col(c), F.lit(c)) for c in columns]))
    change = F.when(F.col("_added"), "added").when(F.col("_removed"), "removed").otherwise("changed")
    return per_meter.select("meter_id", change.alias("change"), changed.alias("changed_columns")).where(
        (F.col("change") != "changed") | (F.size("changed_columns") > 0))


def register_changes_sql(exported_sql: str) -> str:
    """DuckDB SQL for :func:`register_changes`; ``exported_sql`` selects the export's records."""
    differs = ", ".join(f"CASE WHEN bool_or(nullif(e.{c}, '') IS DISTINCT FROM nullif(m.{c}, '')) THEN '{c}' END"
                        for c in REGISTER_COLUMNS[1:])
    return f"""
WITH e AS ({exported_sql}), m AS (SELECT DISTINCT * FROM meter_register),
b AS (SELECT meter_id, list_filter([{differs}], lambda x: x IS NOT NULL) AS changed_columns
      FROM e JOIN m USING (meter_id) GROUP BY 1)
SELECT meter_id, 'changed' AS change, changed_columns FROM b WHERE len(changed_columns) > 0
UNION ALL SELECT meter_id, 'added', [] FROM m WHERE meter_id NOT IN (SELECT meter_id FROM e WHERE meter_id IS NOT NULL)
UNION ALL SELECT DISTINCT meter_id, 'removed', [] FROM e WHERE meter_id NOT IN (SELECT meter_id FROM m)
"""
