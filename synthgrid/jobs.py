"""Ready-to-run jobs over a folder of metering tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns its result as a DataFrame, with the
default parameters documented on the job.  Jobs that write files put them
under a fresh folder below :func:`synthgrid.config.output_root`.

Expected-result SQL constants (DuckDB dialect, tables as views under their names)
state what several jobs compute; tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.functions import sql_draws as sq
from synthgrid.functions.draws import ALPHANUMERIC
from synthgrid.operators import generate, hierarchy, indexing, relational, sampling
from synthgrid.config import fresh_output_path
from synthgrid.plans import analytics, batches, dimensions, incremental, quality, register
from synthgrid.plans import readings as reading_plans
from synthgrid.sources import csv_io, generated
from synthgrid.tables import (EXPORT_HEADER, PATH_COLUMNS, READINGS_COLUMNS, READINGS_SCHEMA, REGISTER_COLUMNS,
                              REGISTER_SCHEMA, load)

SEED = 42


def readings_order() -> list:
    """The readings' total order: read_dttm ascending with nulls first, then reading_id."""
    return [F.col("read_dttm").asc_nulls_first(), F.col("reading_id").asc()]


READING_WINDOW = (_dt.datetime(2026, 1, 1), _dt.datetime(2026, 4, 1))


def _readings(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "readings")


def _register(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "meter_register")


def _geo(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "geo_declarations")


def _manifest(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "batch_manifest")


# --- geography -------------------------------------------------------------

def hierarchy_edges_job(spark: SparkSession, d: str) -> DataFrame:
    """Resolved parent-to-child lookup relation of the geography declarations."""
    return hierarchy.hierarchy_edges(_geo(spark, d))


FINAL_DECLARATIONS_SQL = """
SELECT * FROM geo_declarations g
WHERE decl_order = (SELECT max(decl_order) FROM geo_declarations h
                    WHERE h.level = g.level AND h.parent = g.parent)
"""

HIERARCHY_EDGES_SQL = f"""
WITH f AS ({FINAL_DECLARATIONS_SQL})
SELECT level, parent, children[i] AS child, CAST(i - 1 AS INTEGER) AS ordinal, CAST(len(children) AS INTEGER) AS fanout
FROM f, range(1, len(children) + 1) t(i)
"""


def hierarchy_paths_job(spark: SparkSession, d: str) -> DataFrame:
    """Every root-to-leaf path of the final geography with its per-level draw probability."""
    return hierarchy.hierarchy_paths(_geo(spark, d))


_WEIGHTS_SQL = f"""
WITH e AS ({HIERARCHY_EDGES_SQL})
SELECT level, parent, child, count(*) / any_value(fanout) AS step_p FROM e GROUP BY 1, 2, 3
"""

HIERARCHY_PATHS_SQL = f"""
WITH w AS ({_WEIGHTS_SQL})
SELECT w0.child AS region, w1.child AS district, w2.child AS city, w3.child AS postcode,
       w4.child AS premise_id, w5.child AS loc_id,
       w0.step_p * w1.step_p * w2.step_p * w3.step_p * w4.step_p * w5.step_p AS probability
FROM w w0
JOIN w w1 ON w1.level = 1 AND w1.parent = w0.child
JOIN w w2 ON w2.level = 2 AND w2.parent = w1.child
JOIN w w3 ON w3.level = 3 AND w3.parent = w2.child
JOIN w w4 ON w4.level = 4 AND w4.parent = w3.child
JOIN w w5 ON w5.level = 5 AND w5.parent = w4.child
WHERE w0.level = 0
"""


def location_id_collisions_job(spark: SparkSession, d: str) -> DataFrame:
    """Location ids that end more than one path, with their summed probability."""
    return hierarchy.location_id_collisions(_geo(spark, d))


LOCATION_ID_COLLISIONS_SQL = f"""
WITH p AS ({HIERARCHY_PATHS_SQL})
SELECT loc_id, count(*) AS paths, list_reduce(list_prepend(0.0, list_sort(list(probability))), lambda a, b: a + b)
       AS probability, count(DISTINCT premise_id) AS premises
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

_REACH_SQL = f"""
WITH RECURSIVE e AS ({HIERARCHY_EDGES_SQL}),
r(level, node) AS (
  SELECT 0, child FROM e WHERE level = 0
  UNION
  SELECT e.level, e.child FROM e JOIN r ON e.level = r.level + 1 AND e.parent = r.node)
SELECT DISTINCT level, node FROM r
"""


def unreachable_declarations_job(spark: SparkSession, d: str) -> DataFrame:
    """Declarations that are superseded or whose parent no final path reaches."""
    return hierarchy.unreachable_declarations(_geo(spark, d))


UNREACHABLE_DECLARATIONS_SQL = f"""
WITH r AS ({_REACH_SQL}),
g AS (SELECT decl_order, level, parent,
             decl_order < max(decl_order) OVER (PARTITION BY level, parent) AS superseded
      FROM geo_declarations)
SELECT decl_order, level, parent, CASE WHEN superseded THEN 'superseded' ELSE 'unreachable' END AS status
FROM g WHERE superseded OR NOT (level = 0 OR EXISTS (
  SELECT 1 FROM r WHERE r.level = g.level - 1 AND r.node = g.parent))
"""


def hierarchy_validation_job(spark: SparkSession, d: str) -> DataFrame:
    """Faults among reachable nodes that break sampling or make keys ambiguous."""
    return hierarchy.hierarchy_validation(_geo(spark, d))


HIERARCHY_VALIDATION_SQL = f"""
WITH r AS ({_REACH_SQL}), e AS ({HIERARCHY_EDGES_SQL}),
pc AS (SELECT e.level, e.child, e.parent, count(*) AS times FROM e
       WHERE EXISTS (SELECT 1 FROM r WHERE r.level = e.level AND r.node = e.child) GROUP BY 1, 2, 3)
SELECT level, node, 'no_children' AS issue FROM r
 WHERE level < 5 AND NOT EXISTS (SELECT 1 FROM e WHERE e.level = r.level + 1 AND e.parent = r.node)
UNION ALL
SELECT level, child, 'shared_child' FROM pc GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL
SELECT DISTINCT level, child, 'repeated_child' FROM pc WHERE times >= 2
"""


def sample_hierarchy_job(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct meter gets a root-to-leaf path, one uniform list position per level (seed 42)."""
    meters = _register(spark, d).select("meter_id").distinct()
    edges = hierarchy.hierarchy_edges(_geo(spark, d))
    return hierarchy.sample_hierarchy(meters, edges, key="meter_id", seed=SEED).select("meter_id", *PATH_COLUMNS)


def _sample_hierarchy_sql() -> str:
    steps = []
    prev = "''"
    for level, name in enumerate(PATH_COLUMNS):
        steps.append(
            f"JOIN (SELECT parent, ordinal, child, fanout FROM e WHERE level = {level}) e{level} "
            f"ON e{level}.parent = {prev} AND e{level}.ordinal = "
            f"{sq.draw(SEED, f'level{level}', 'm.meter_id')} % e{level}.fanout"
        )
        prev = f"e{level}.child"
    cols = ", ".join(f"e{i}.child AS {c}" for i, c in enumerate(PATH_COLUMNS))
    return (f"WITH e AS ({HIERARCHY_EDGES_SQL}), m AS (SELECT DISTINCT meter_id FROM meter_register)\n"
            f"SELECT m.meter_id, {cols} FROM m\n" + "\n".join(steps))


SAMPLE_HIERARCHY_SQL = _sample_hierarchy_sql()


# --- projections and joins ----------------------------------------------------

def rename_columns_job(spark: SparkSession, d: str) -> DataFrame:
    """The register with the export header names, by position."""
    return relational.rename_columns(_register(spark, d), EXPORT_HEADER)


RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{c} AS {n}" for c, n in zip(REGISTER_COLUMNS, EXPORT_HEADER)) + " FROM meter_register"


def move_column_first_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings with ``mtr_id_nbr`` moved first."""
    return relational.move_column_first(_readings(spark, d), "mtr_id_nbr")


MOVE_COLUMN_FIRST_SQL = "SELECT mtr_id_nbr, " + ", ".join(
    c for c in READINGS_COLUMNS if c != "mtr_id_nbr") + " FROM readings"


def drop_columns_job(spark: SparkSession, d: str) -> DataFrame:
    """The register without its surrogate key and location id."""
    return relational.drop_columns(_register(spark, d), "meter_id", "loc_id")


DROP_COLUMNS_SQL = "SELECT " + ", ".join(
    c for c in REGISTER_COLUMNS if c not in ("meter_id", "loc_id")) + " FROM meter_register"


def constant_column_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings with ``load_tag = 'batch-0001'`` on every row."""
    return relational.constant_column(_readings(spark, d), "load_tag", "batch-0001")


CONSTANT_COLUMN_SQL = "SELECT *, 'batch-0001' AS load_tag FROM readings"


def enrich_readings_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings joined to their meters' register rows on the exact identifier."""
    readings, register = _readings(spark, d), _register(spark, d)
    return relational.enrich_join(readings, register, "mtr_id_nbr", "meter_id_nbr",
                                  drop=("mtr_id_nbr", "meter_id", "loc_id"))


_ENRICH_COLS = [c for c in READINGS_COLUMNS if c != "mtr_id_nbr"] + [
    c for c in REGISTER_COLUMNS if c not in ("meter_id", "loc_id")]

ENRICH_READINGS_SQL = "SELECT " + ", ".join(
    (f"r.{c}" if c in READINGS_COLUMNS else f"m.{c}") for c in _ENRICH_COLS
) + " FROM readings r JOIN meter_register m ON r.mtr_id_nbr = m.meter_id_nbr"


def distinct_location_paths_job(spark: SparkSession, d: str) -> DataFrame:
    """Distinct six-column location paths used by the register."""
    return relational.distinct_rows(_register(spark, d).select(*PATH_COLUMNS))


DISTINCT_LOCATION_PATHS_SQL = "SELECT DISTINCT " + ", ".join(PATH_COLUMNS) + " FROM meter_register"


def count_distinct_rows_job(spark: SparkSession, d: str) -> DataFrame:
    """Row count and null-safe distinct row count of the readings."""
    return relational.count_distinct_rows(_readings(spark, d))


COUNT_DISTINCT_ROWS_SQL = """
SELECT (SELECT count(*) FROM readings) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS distinct_rows
"""


def zip_by_position_job(spark: SparkSession, d: str) -> DataFrame:
    """The i-th meter (by meter_id) beside the i-th declared location (by premise, ordinal)."""
    meters = _register(spark, d).select("meter_id", "meter_id_nbr").distinct()
    locs = hierarchy.hierarchy_edges(_geo(spark, d)).where(F.col("level") == 5).select(
        F.col("parent").alias("premise_id"), F.col("child").alias("loc_id"), "ordinal"
    )
    zipped = relational.zip_by_position(meters, locs, left_order=["meter_id"], right_order=["premise_id", "ordinal"])
    return zipped.select("meter_id", "meter_id_nbr", "premise_id", "loc_id")


ZIP_BY_POSITION_SQL = f"""
WITH m AS (SELECT meter_id, meter_id_nbr, row_number() OVER (ORDER BY meter_id) AS i
           FROM (SELECT DISTINCT meter_id, meter_id_nbr FROM meter_register)),
l AS (SELECT parent AS premise_id, child AS loc_id, row_number() OVER (ORDER BY parent, ordinal) AS i
      FROM ({HIERARCHY_EDGES_SQL}) WHERE level = 5)
SELECT m.meter_id, m.meter_id_nbr, l.premise_id, l.loc_id FROM m JOIN l ON m.i = l.i
"""


# --- ordering and indexing -------------------------------------------------------

def row_index_job(spark: SparkSession, d: str) -> DataFrame:
    """All readings with a gap-free 0-based index ``ix`` by (read_dttm nulls first, reading_id)."""
    return indexing.row_index(_readings(spark, d), readings_order(), "ix")


ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY read_dttm ASC NULLS FIRST, reading_id) - 1 AS ix, * FROM readings
"""


def surrogate_key_job(spark: SparkSession, d: str) -> DataFrame:
    """Distinct register identifiers numbered 1..n in binary order."""
    ids = _register(spark, d).select("meter_id_nbr").distinct()
    return indexing.surrogate_key(ids, ["meter_id_nbr"], "meter_key")


SURROGATE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY meter_id_nbr) AS meter_key, meter_id_nbr
FROM (SELECT DISTINCT meter_id_nbr FROM meter_register)
"""


def value_pool_job(spark: SparkSession, d: str) -> DataFrame:
    """Register identifiers as a dense pool ``(ix, value)``, repeats kept."""
    pool, _ = indexing.value_pool(_register(spark, d), "meter_id_nbr", ["meter_id_nbr", "meter_id"])
    return pool


VALUE_POOL_SQL = """
SELECT row_number() OVER (ORDER BY meter_id_nbr, meter_id) - 1 AS ix, meter_id_nbr AS value FROM meter_register
"""


def global_sort_job(spark: SparkSession, d: str) -> DataFrame:
    """All readings by (read_dttm nulls first, reading_id)."""
    return relational.global_sort(_readings(spark, d), readings_order())


GLOBAL_SORT_SQL = "SELECT * FROM readings ORDER BY read_dttm ASC NULLS FIRST, reading_id"


def first_n_job(spark: SparkSession, d: str, n: int = 100) -> DataFrame:
    """The 100 earliest readings with a time, by (read_dttm, reading_id)."""
    r = _readings(spark, d).where(F.col("read_dttm").isNotNull())
    return relational.first_n(r, readings_order(), n)


FIRST_N_SQL = "SELECT * FROM readings WHERE read_dttm IS NOT NULL ORDER BY read_dttm, reading_id LIMIT 100"


# --- column synthesis ---------------------------------------------------------------

def synth_string_column_job(spark: SparkSession, d: str) -> DataFrame:
    """The register plus ``tag_code``: 12 alphanumerics drawn from seed 42 and meter_id."""
    return generate.synth_string_column(_register(spark, d), "tag_code", key="meter_id", seed=SEED,
                                        length=12, alphabet=ALPHANUMERIC)


SYNTH_STRING_COLUMN_SQL = (f"SELECT *, {sq.string(SEED, 'tag_code', 'meter_id', 12)} AS tag_code "
                           "FROM meter_register")


def synth_digit_code_column_job(spark: SparkSession, d: str) -> DataFrame:
    """The register plus ``sp_code``: 4 digits over 0-3 drawn from seed 42 and meter_id."""
    return generate.synth_digit_code_column(_register(spark, d), "sp_code", key="meter_id", seed=SEED,
                                            length=4, radix=4)


SYNTH_DIGIT_CODE_COLUMN_SQL = (f"SELECT *, {sq.digits(SEED, 'sp_code', 'meter_id', 4, 4)} AS sp_code "
                               "FROM meter_register")


def synth_decimal_column_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings plus ``reg_value``, uniform millionths in [111111111111111, 10^15)."""
    return generate.synth_decimal_column(_readings(spark, d), "reg_value", key="reading_id", seed=SEED)


SYNTH_DECIMAL_COLUMN_SQL = f"SELECT *, {sq.decimal(SEED, 'reg_value', 'reading_id')} AS reg_value FROM readings"


def synth_timestamp_column_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings plus ``read_at``, uniform whole seconds in [2026-01-01, 2026-04-01)."""
    start, end = READING_WINDOW
    return generate.synth_timestamp_column(_readings(spark, d), "read_at", key="reading_id", seed=SEED,
                                           start=start, end=end)


SYNTH_TIMESTAMP_COLUMN_SQL = (f"SELECT *, {sq.timestamp(SEED, 'read_at', 'reading_id', *READING_WINDOW)} "
                              "AS read_at FROM readings")


def generate_table_job(spark: SparkSession, d: str) -> DataFrame:
    """A table with as many rows as the register, one seeded generator per column."""
    n = _register(spark, d).count()
    start = _dt.datetime(2026, 1, 1)
    return generate.generate_table(spark, n, {
        "code": generate.StringSpec(12),
        "sp_code": generate.DigitSpec(4, 4),
        "amount": generate.DecimalSpec(),
        "read_at": generate.TimestampSpec(start, start + _dt.timedelta(days=1)),
    }, seed=SEED)


GENERATE_TABLE_SQL = f"""
SELECT range AS row_id, {sq.string(SEED, 'code', 'range', 12)} AS code,
       {sq.digits(SEED, 'sp_code', 'range', 4, 4)} AS sp_code,
       {sq.decimal(SEED, 'amount', 'range')} AS amount,
       {sq.timestamp(SEED, 'read_at', 'range', _dt.datetime(2026, 1, 1), _dt.datetime(2026, 1, 2))} AS read_at
FROM range((SELECT count(*) FROM meter_register))
"""


def sample_foreign_key_job(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct reading draws a register identifier uniformly over register rows (seed 42)."""
    ids = _readings(spark, d).select("reading_id").distinct()
    drawn = sampling.sample_foreign_key(ids, _register(spark, d), "meter_id_nbr", "drawn_meter",
                                        key="reading_id", seed=SEED, pool_order=["meter_id_nbr", "meter_id"])
    return drawn.select("reading_id", "drawn_meter")


SAMPLE_FOREIGN_KEY_SQL = f"""
WITH p AS (SELECT row_number() OVER (ORDER BY meter_id_nbr, meter_id) - 1 AS ix, meter_id_nbr AS value
           FROM meter_register),
r AS (SELECT DISTINCT reading_id FROM readings)
SELECT r.reading_id, p.value AS drawn_meter FROM r
JOIN p ON p.ix = {sq.draw(SEED, 'drawn_meter', 'r.reading_id')} % (SELECT count(*) FROM meter_register)
"""


def sample_readings_job(spark: SparkSession, d: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of readings by reading_id, copies together (seed 42)."""
    return sampling.keep_with_probability(_readings(spark, d), 0.01, key="reading_id", seed=SEED)


SAMPLE_READINGS_SQL = f"""
SELECT * FROM readings
WHERE CAST(({sq.draw(SEED, 'sample', 'reading_id')}) >> 7 AS DOUBLE) / 9007199254740992.0 < 0.01
"""


# --- analytics, quality and the batch ledger --------------------------------------

def readings_per_meter_daily_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings per meter and day with first/last time and usable-value count."""
    return analytics.readings_per_meter_daily(_readings(spark, d))


def readings_by_location_rollup_job(spark: SparkSession, d: str) -> DataFrame:
    """Reading counts by region/district/city with subtotals and a grand total."""
    return analytics.readings_by_location_rollup(_readings(spark, d), _register(spark, d))


def top_meters_by_readings_job(spark: SparkSession, d: str) -> DataFrame:
    """The ten identifiers with the most readings."""
    return analytics.top_meters_by_readings(_readings(spark, d), 10)


def meter_reading_coverage_job(spark: SparkSession, d: str) -> DataFrame:
    """Every registered meter with its reading count, zero included."""
    return analytics.meter_reading_coverage(_register(spark, d), _readings(spark, d))


def reading_gaps_job(spark: SparkSession, d: str) -> DataFrame:
    """Longest silence between consecutive readings of each identifier."""
    return analytics.reading_gaps(_readings(spark, d))


def same_second_readings_job(spark: SparkSession, d: str) -> DataFrame:
    """Identifier and second pairs with two or more distinct readings."""
    return analytics.same_second_readings(_readings(spark, d))


def reading_value_summary_job(spark: SparkSession, d: str) -> DataFrame:
    """Register value summary per unit code."""
    return analytics.reading_value_summary(_readings(spark, d))


def hourly_reading_counts_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings and active meters per clock hour."""
    return analytics.hourly_reading_counts(_readings(spark, d))


def readings_dedup_job(spark: SparkSession, d: str) -> DataFrame:
    """One row per reading_id."""
    return quality.readings_dedup(_readings(spark, d))


def orphan_readings_job(spark: SparkSession, d: str) -> DataFrame:
    """Reading identifiers unknown to the register, with counts and a trimmed-match flag."""
    return quality.orphan_readings(_readings(spark, d), _register(spark, d))


def duplicate_meter_identifiers_job(spark: SparkSession, d: str) -> DataFrame:
    """Identifiers held by two or more meters."""
    return quality.duplicate_meter_identifiers(_register(spark, d))


def register_validation_job(spark: SparkSession, d: str) -> DataFrame:
    """Validate the register, write clean rows and quarantine, return the quarantine."""
    return quality.register_validation(spark, _register(spark, d), _geo(spark, d))


REGISTER_VALIDATION_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM meter_register),
p AS (SELECT DISTINCT region, district, city, postcode, premise_id, loc_id FROM ({HIERARCHY_PATHS_SQL}))
SELECT meter_id, 'invalid_path' AS reason FROM m WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.region = m.region AND p.district = m.district AND p.city = m.city
   AND p.postcode = m.postcode AND p.premise_id = m.premise_id AND p.loc_id = m.loc_id)
UNION ALL
SELECT meter_id, 'shared_meter_id_nbr' FROM m WHERE meter_id_nbr IN (
  SELECT meter_id_nbr FROM m GROUP BY 1 HAVING count(DISTINCT meter_id) >= 2)
UNION ALL
SELECT meter_id, 'bad_sp_id' FROM m WHERE NOT regexp_full_match(coalesce(sp_id, ''), '[0-3]{{4}}')
"""


def readings_validation_job(spark: SparkSession, d: str) -> DataFrame:
    """Validate readings, write clean rows and quarantine, return the quarantine."""
    return quality.readings_validation(spark, _readings(spark, d), _register(spark, d))


def committed_readings_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings of committed batches, once each."""
    return batches.committed_readings(_readings(spark, d), _manifest(spark, d))


def late_readings_job(spark: SparkSession, d: str) -> DataFrame:
    """Readings earlier than their batch's window start."""
    return batches.late_readings(_readings(spark, d), _manifest(spark, d))


def batch_reconciliation_job(spark: SparkSession, d: str) -> DataFrame:
    """Manifest versus readings, per batch."""
    return batches.batch_reconciliation(_readings(spark, d), _manifest(spark, d))


def manifest_chain_check_job(spark: SparkSession, d: str) -> DataFrame:
    """Breaks in each feed's chain of committed windows."""
    return batches.manifest_chain_check(_manifest(spark, d))


def manifest_high_water_mark_job(spark: SparkSession, d: str) -> DataFrame:
    """Per feed, the next run's start mark and whether the stored text agrees."""
    return batches.manifest_high_water_mark(_manifest(spark, d))


# --- generation pipelines ------------------------------------------------------------

# Dimension jobs draw as many paths and meters as the register has rows, so
# their work grows with the tables.
DIMENSION_ROWS_SQL = "(SELECT count(*) FROM meter_register)"


def _dimension_rows(spark: SparkSession, d: str) -> int:
    return _register(spark, d).count()

SLICE_DAY = _dt.date(2026, 1, 15)


def location_dimension_job(spark: SparkSession, d: str) -> DataFrame:
    """Draw 1,000 paths, keep the distinct ones with attributes, write one CSV; return it."""
    return dimensions.location_dimension(spark, _geo(spark, d), seed=SEED,
                                         path=fresh_output_path(spark, "location_dimension"))


def _written_locations(spark: SparkSession, d: str) -> DataFrame:
    return dimensions.location_dimension(spark, _geo(spark, d), _dimension_rows(spark, d), seed=SEED,
                                         path=fresh_output_path(spark, "locations"))


def meter_dimension_job(spark: SparkSession, d: str) -> DataFrame:
    """One meter per register row, numbered by identifier, zipped with the written location table."""
    return dimensions.meter_dimension(spark, _written_locations(spark, d), _dimension_rows(spark, d), seed=SEED,
                                      path=fresh_output_path(spark, "meter_dimension"))


def meter_dimension_sampled_job(spark: SparkSession, d: str) -> DataFrame:
    """One meter per register row, each with a location row drawn uniformly from the written location table."""
    return dimensions.meter_dimension_sampled(spark, _written_locations(spark, d), _dimension_rows(spark, d), seed=SEED,
                                              path=fresh_output_path(spark, "meter_dimension_sampled"))


def dimension_build_job(spark: SparkSession, d: str) -> DataFrame:
    """Location and meter tables built and written in one run; returns the meter table."""

    root = fresh_output_path(spark, "dimension_build")
    return dimensions.dimension_build(spark, _geo(spark, d), _dimension_rows(spark, d), seed=SEED,
                                      location_path=f"{root}/location", meter_path=f"{root}/meter")


def readings_day_slice_job(spark: SparkSession, d: str) -> DataFrame:
    """4,000 readings on 2026-01-15 for register meters, enriched, in time order."""
    return reading_plans.readings_day_slice(spark, _register(spark, d), SLICE_DAY, seed=SEED)


# --- incremental batches and folders ----------------------------------------------------

FEED_ID = 1
BATCH_LENGTH = _dt.timedelta(days=7)


def _working_ledger(spark: SparkSession, d: str, name: str) -> tuple[str, str]:
    """A fresh working folder holding a copy of the given manifest; returns (manifest, data root)."""

    root = fresh_output_path(spark, name)
    incremental.init_manifest(spark, f"{root}/manifest", _manifest(spark, d))
    return f"{root}/manifest", f"{root}/readings"


def incremental_readings_batch_job(spark: SparkSession, d: str) -> DataFrame:
    """Feed 1's next batch: one reading per register row, from its last committed end over the next 7 days."""

    manifest_path, data_root = _working_ledger(spark, d, "incremental_readings_batch")
    mark = incremental.mark_of(incremental.read_manifest(spark, manifest_path), FEED_ID)
    return incremental.incremental_readings_batch(
        spark, _register(spark, d), manifest_path, data_root, feed_id=FEED_ID, end=mark + BATCH_LENGTH,
        rows=_register(spark, d).count(), seed=SEED)


def incremental_batch_retry_job(spark: SparkSession, d: str) -> DataFrame:
    """A batch run stopped after its data write, then rerun: readers see one copy of the batch."""

    manifest_path, data_root = _working_ledger(spark, d, "incremental_batch_retry")
    register = _register(spark, d)
    mark = incremental.mark_of(incremental.read_manifest(spark, manifest_path), FEED_ID)
    args = dict(feed_id=FEED_ID, end=mark + BATCH_LENGTH, rows=register.count(), seed=SEED)
    incremental.incremental_readings_batch(spark, register, manifest_path, data_root, commit=False, **args)
    rerun = incremental.incremental_readings_batch(spark, register, manifest_path, data_root, **args)
    batch_id = rerun.select("batch_id").first()["batch_id"]
    return incremental.visible_readings(spark, data_root, manifest_path).where(F.col("batch_id") == batch_id)


def readings_backfill_job(spark: SparkSession, d: str) -> DataFrame:
    """Weekly batches (one reading per register row each) from 2026-01-01 to 2026-04-01 into an empty ledger."""

    root = fresh_output_path(spark, "readings_backfill")
    incremental.init_manifest(spark, f"{root}/manifest")
    start, end = READING_WINDOW
    return incremental.readings_backfill(spark, _register(spark, d), f"{root}/manifest", f"{root}/readings",
                                         feed_id=FEED_ID, start=start, end=end, window=BATCH_LENGTH,
                                         rows=_register(spark, d).count(),
                                         seed=SEED)


def manifest_gap_fill_job(spark: SparkSession, d: str) -> DataFrame:
    """Generated batches for every gap in the given manifest, in a working copy of it; one row per gap."""
    manifest_path, data_root = _working_ledger(spark, d, "manifest_gap_fill")
    return incremental.fill_manifest_gaps(spark, _register(spark, d), manifest_path, data_root, seed=SEED)


def readings_source_job(spark: SparkSession, d: str) -> DataFrame:
    """Ten generated readings per register row, read from the readings source."""
    register = _register(spark, d)
    return generated.readings_source(spark, register, 10 * register.count(), seed=SEED)


def readings_batch_folders_job(spark: SparkSession, d: str) -> DataFrame:
    """Committed readings written once each into batch_id=N folders; one report row per folder."""
    return incremental.readings_batch_folders(spark, _readings(spark, d), _manifest(spark, d),
                                              fresh_output_path(spark, "readings_batch_folders"))


READINGS_BATCH_FOLDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings
           WHERE batch_id IN (SELECT batch_id FROM batch_manifest WHERE status = 'committed')),
f AS (SELECT batch_id, min(feed_id) AS feed_id FROM batch_manifest GROUP BY 1)
SELECT r.batch_id, f.feed_id, count(*) AS row_count, min(read_dttm) AS min_read_dttm, max(read_dttm) AS max_read_dttm
FROM r LEFT JOIN f ON r.batch_id = f.batch_id GROUP BY r.batch_id, f.feed_id
"""


# --- CSV sinks over the given tables ---------------------------------------------------------

SHARD_FILES = 4


def csv_sink_single_job(spark: SparkSession, d: str) -> DataFrame:
    """The register written as one CSV file sorted by meter_id, read back in file order."""
    path = fresh_output_path(spark, "csv_sink_single")
    csv_io.csv_sink_single(_register(spark, d), path, ["meter_id"])
    return csv_io.read_csv_folder(spark, path, REGISTER_SCHEMA)


CSV_SINK_SINGLE_SQL = "SELECT * FROM meter_register"


def csv_sink_sharded_job(spark: SparkSession, d: str) -> DataFrame:
    """All readings written time-ordered into 4 exact CSV shards; one report row per file."""
    path = fresh_output_path(spark, "csv_sink_sharded")
    csv_io.csv_sink_sharded(_readings(spark, d), path, files=SHARD_FILES, order_by=readings_order())
    return csv_io.shard_report(spark, path, READINGS_SCHEMA_DDL, SHARD_FILES)


READINGS_SCHEMA_DDL = ("reading_id bigint, batch_id bigint, read_dttm timestamp_ntz, mtr_config_id string, "
                       "mtr_id_nbr string, read_seq int, reg_reading string, read_type_flg string, "
                       "uom_cd string, reader_rem_cd string")

CSV_SINK_SHARDED_SQL = f"""
WITH o AS (SELECT read_dttm, reading_id,
                  row_number() OVER (ORDER BY read_dttm ASC NULLS FIRST, reading_id) - 1 AS ix,
                  count(*) OVER () AS n FROM readings),
s AS (SELECT *, n // {SHARD_FILES} AS base, n % {SHARD_FILES} AS extra FROM o),
t AS (SELECT *, CASE WHEN ix < extra * (base + 1) THEN ix // (base + 1)
                     ELSE extra + (ix - extra * (base + 1)) // greatest(base, 1) END AS shard FROM s)
SELECT CAST(shard AS INTEGER) AS shard, count(*) AS row_count,
       first(read_dttm ORDER BY ix) AS first_read_dttm, first(reading_id ORDER BY ix) AS first_reading_id,
       last(read_dttm ORDER BY ix) AS last_read_dttm, last(reading_id ORDER BY ix) AS last_reading_id
FROM t GROUP BY shard
"""


def readings_csv_roundtrip_job(spark: SparkSession, d: str) -> DataFrame:
    """All readings written to CSV and read back with the readings schema."""
    path = fresh_output_path(spark, "readings_csv_roundtrip")
    csv_io.write_csv(_readings(spark, d), path)
    return csv_io.read_csv_folder(spark, path, READINGS_SCHEMA)


READINGS_CSV_ROUNDTRIP_SQL = "SELECT * FROM readings"


ENRICH_TIEBREAK = [c for c in REGISTER_COLUMNS if c not in ("meter_id", "loc_id")]


def _readings_day_slice_sql() -> str:
    day = _dt.datetime(SLICE_DAY.year, SLICE_DAY.month, SLICE_DAY.day)
    lo, hi = "111111111111111", "1000000000000000"
    cols = {
        "read_dttm": sq.timestamp(SEED, "read_dttm", "g.id", day, day + _dt.timedelta(days=1)),
        "mtr_config_id": sq.string(SEED, "mtr_config_id", "g.id", 10),
        "read_seq": "CAST(1 AS INTEGER)",
        "reg_reading": sq.decimal(SEED, "reg_reading", "g.id", lo, hi),
        "read_type_flg": sq.string(SEED, "read_type_flg", "g.id", 2),
        "uom_cd": sq.string(SEED, "uom_cd", "g.id", 4),
        "reader_rem_cd": sq.string(SEED, "reader_rem_cd", "g.id", 4),
    }
    generated = ", ".join(f"{v} AS {k}" for k, v in cols.items())
    meter_cols = ", ".join(f"m.{c}" for c in REGISTER_COLUMNS if c not in ("meter_id", "loc_id"))
    return f"""
WITH p AS (SELECT row_number() OVER (ORDER BY meter_id_nbr) - 1 AS ix, meter_id_nbr FROM meter_register),
g AS (SELECT range AS id FROM range(4000)),
r AS (SELECT g.id, {generated},
             {sq.draw(SEED, 'mtr_id_nbr', 'g.id')} % (SELECT count(*) FROM meter_register) AS ix FROM g)
SELECT r.read_dttm, r.mtr_config_id, r.read_seq, r.reg_reading, r.read_type_flg, r.uom_cd, r.reader_rem_cd,
       {meter_cols}
FROM r JOIN p ON p.ix = r.ix JOIN meter_register m ON m.meter_id_nbr = p.meter_id_nbr
ORDER BY r.read_dttm, r.id, {", ".join(f"m.{c} NULLS FIRST" for c in ENRICH_TIEBREAK)}
"""


READINGS_DAY_SLICE_SQL = _readings_day_slice_sql()


LOCATION_DIMENSION_SQL = dimensions.location_dimension_sql(1000, SEED)
METER_DIMENSION_SQL = dimensions.meter_dimension_sql(DIMENSION_ROWS_SQL, SEED)
METER_DIMENSION_SAMPLED_SQL = dimensions.meter_dimension_sampled_sql(DIMENSION_ROWS_SQL, SEED)


def location_meter_coverage_job(spark: SparkSession, d: str) -> DataFrame:
    """Each final location path with its probability and number of registered meters."""
    return quality.location_meter_coverage(_register(spark, d), _geo(spark, d))


LOCATION_METER_COVERAGE_SQL = f"""
WITH p AS ({HIERARCHY_PATHS_SQL}),
m AS (SELECT region, district, city, postcode, premise_id, loc_id, count(*) AS meters
      FROM (SELECT DISTINCT * FROM meter_register) GROUP BY ALL)
SELECT p.region, p.district, p.city, p.postcode, p.premise_id, p.loc_id, p.probability,
       coalesce(m.meters, 0)::BIGINT AS meters
FROM p LEFT JOIN m ON p.region = m.region AND p.district = m.district AND p.city = m.city
 AND p.postcode = m.postcode AND p.premise_id = m.premise_id AND p.loc_id = m.loc_id
"""


def _next_batch_sql() -> str:
    key = "(CAST(b.batch_id AS VARCHAR) || '-' || CAST(g.range AS VARCHAR))"
    lo, hi = "111111111111111", "1000000000000000"
    span = int(BATCH_LENGTH.total_seconds())
    return f"""
WITH b AS (SELECT (SELECT max(batch_id) FROM batch_manifest) + 1 AS batch_id,
                  (SELECT max(window_end) FROM batch_manifest WHERE feed_id = {FEED_ID} AND status = 'committed') AS mark),
p AS (SELECT row_number() OVER (ORDER BY meter_id_nbr) - 1 AS ix, meter_id_nbr FROM meter_register),
g AS (SELECT range FROM range((SELECT count(*) FROM meter_register))),
r AS (SELECT b.batch_id, {key} AS k, b.mark FROM b, g)
SELECT r.batch_id,
       r.mark + to_seconds({sq.draw(SEED, 'read_dttm', 'r.k')} % {span}) AS read_dttm,
       {sq.string(SEED, 'mtr_config_id', 'r.k', 10)} AS mtr_config_id,
       p.meter_id_nbr AS mtr_id_nbr,
       CAST(1 AS INTEGER) AS read_seq,
       {sq.decimal(SEED, 'reg_reading', 'r.k', lo, hi)} AS reg_reading,
       {sq.string(SEED, 'read_type_flg', 'r.k', 2)} AS read_type_flg,
       {sq.string(SEED, 'uom_cd', 'r.k', 4)} AS uom_cd,
       {sq.string(SEED, 'reader_rem_cd', 'r.k', 4)} AS reader_rem_cd
FROM r JOIN p ON p.ix = {sq.draw(SEED, 'mtr_id_nbr', 'r.k')} % (SELECT count(*) FROM meter_register)
"""


INCREMENTAL_READINGS_BATCH_SQL = _next_batch_sql()

_BACKFILL_WINDOWS = len(incremental.backfill_windows(*READING_WINDOW, BATCH_LENGTH))
READINGS_BACKFILL_SQL = f"""
WITH w AS (SELECT i, TIMESTAMP '{READING_WINDOW[0].isoformat(sep=' ')}'
                     + to_days(CAST({BATCH_LENGTH.days} * i AS INTEGER)) AS s
           FROM range(0, {_BACKFILL_WINDOWS}) t(i))
SELECT i + 1 AS batch_id, s AS window_start,
       least(s + to_days({BATCH_LENGTH.days}), TIMESTAMP '{READING_WINDOW[1].isoformat(sep=' ')}') AS window_end,
       (SELECT count(*) FROM meter_register) AS row_count, CAST({SEED} AS BIGINT) AS seed
FROM w
"""


# The records of the .csv files directly inside meter_data/, parsed from the
# export lines: header line skipped, a trailing carriage return dropped, fields
# split by CSV quoting, an unquoted empty field null, a quoted one kept exactly.
EXPORT_RECORDS_SQL = r"""
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line FROM meter_exports
  WHERE regexp_full_match(file_path, 'meter_data/[^/._][^/]*\.csv') AND line_no > 1),
f AS (SELECT file_path, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM l),
v AS (SELECT file_path, line_no, list_transform(raw, lambda x: CASE
        WHEN x = '' THEN NULL
        WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
        ELSE x END) AS x FROM f)
SELECT CAST(x[1] AS BIGINT) AS meter_id, x[2] AS meter_id_nbr, x[3] AS meter_sr_cd, x[4] AS badge_nbr,
       x[5] AS geo_type, x[6] AS geo_value, x[7] AS sp_id, x[8] AS region, x[9] AS district, x[10] AS city,
       x[11] AS postcode, x[12] AS premise_id, x[13] AS loc_id
FROM v
"""


REGISTER_CHANGES_SQL = register.register_changes_sql(EXPORT_RECORDS_SQL)
REGISTER_REPAIR_SQL = register.register_repair_sql(HIERARCHY_PATHS_SQL)


def _meter_readings_sql() -> str:
    dt_start, dt_end = _dt.datetime(2026, 4, 1), _dt.datetime(2026, 4, 8)
    lo, hi = "111111111111111", "1000000000000000"
    cols = {
        "read_dttm": sq.timestamp(SEED, "read_dttm", "g.range", dt_start, dt_end),
        "mtr_config_id": sq.string(SEED, "mtr_config_id", "g.range", 10),
        "read_seq": "CAST(1 AS INTEGER)",
        "reg_reading": sq.decimal(SEED, "reg_reading", "g.range", lo, hi),
        "read_type_flg": sq.string(SEED, "read_type_flg", "g.range", 2),
        "uom_cd": sq.string(SEED, "uom_cd", "g.range", 4),
        "reader_rem_cd": sq.string(SEED, "reader_rem_cd", "g.range", 4),
    }
    generated = ", ".join(f"{v} AS {k}" for k, v in cols.items())
    meter_cols = ", ".join(f"m.{c}" for c in ENRICH_TIEBREAK)
    return f"""
WITH m AS ({EXPORT_RECORDS_SQL}),
p AS (SELECT row_number() OVER (ORDER BY meter_id_nbr) - 1 AS ix, meter_id_nbr FROM m),
g AS (SELECT range FROM range(4000)),
r AS (SELECT {generated}, {sq.draw(SEED, 'mtr_id_nbr', 'g.range')} % (SELECT count(*) FROM m) AS ix FROM g)
SELECT r.read_dttm, r.mtr_config_id, r.read_seq, r.reg_reading, r.read_type_flg, r.uom_cd, r.reader_rem_cd,
       {meter_cols}
FROM r JOIN p ON p.ix = r.ix JOIN m ON m.meter_id_nbr = p.meter_id_nbr
"""


METER_READINGS_SQL = _meter_readings_sql()

# The inferred read of the export files: header names, integer columns as numbers
# (codes lose leading zeros), and any empty field, quoted or not, as null.
CSV_SCAN_INFERRED_SQL = f"""
SELECT meter_id AS Meter_ID, nullif(meter_id_nbr, '') AS Meter_Id_Nbr, nullif(meter_sr_cd, '') AS Meter_Sr_Cd,
       nullif(badge_nbr, '') AS Badge_Nbr, nullif(geo_type, '') AS Geo_Type, nullif(geo_value, '') AS Geo_Value,
       CAST(sp_id AS INTEGER) AS Sp_Id, nullif(region, '') AS Region, nullif(district, '') AS District,
       nullif(city, '') AS City, CAST(postcode AS INTEGER) AS PostCode, nullif(premise_id, '') AS Premise_ID,
       nullif(loc_id, '') AS Loc_ID
FROM ({EXPORT_RECORDS_SQL})
"""
