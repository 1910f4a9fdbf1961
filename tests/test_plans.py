"""Physical plans stay in the JVM and never funnel a whole table through one partition."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from synthgrid import jobs
from synthgrid.plans import column_rules, incremental, publish

JOBS = [
    jobs.row_index_job, jobs.surrogate_key_job, jobs.value_pool_job, jobs.sample_foreign_key_job,
    jobs.sample_hierarchy_job, jobs.synth_string_column_job, jobs.synth_decimal_column_job,
    jobs.readings_per_meter_daily_job, jobs.reading_gaps_job, jobs.readings_by_location_rollup_job,
    jobs.meter_reading_coverage_job, jobs.enrich_readings_job, jobs.batch_reconciliation_job,
    jobs.readings_day_slice_job, jobs.zip_by_position_job, jobs.hierarchy_paths_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_and_no_single_partition(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.hourly_reading_counts_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<reading_id:bigint,read_dttm:timestamp_ntz,mtr_id_nbr:string>" in plan \
        or "ReadSchema: struct<reading_id:bigint,mtr_id_nbr:string,read_dttm:timestamp_ntz>" in plan


def test_first_n_pushes_its_filter_and_keeps_a_top_k(spark):
    plan = _plan(jobs.first_n_job(spark, data_dir("sf0.001")))
    assert "IsNotNull(read_dttm)" in plan.split("PushedFilters:")[1].split("]")[0]
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [jobs.hourly_reading_counts_job, jobs.readings_per_meter_daily_job,
                                 jobs.reading_gaps_job, jobs.late_readings_job, jobs.synth_timestamp_column_job],
                         ids=lambda j: j.__name__)
def test_reports_ignore_the_session_time_zone(spark, job):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(job(spark, data_dir("odd")).collect(), key=str)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        eastern = sorted(job(spark, data_dir("odd")).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == eastern


def test_generated_batches_are_not_broadcast_to_draw_their_meters(spark):
    windows = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 8), 5_000)], incremental.WINDOW_COLUMNS)
    register = spark.createDataFrame([(f"m{i}",) for i in range(500)], "meter_id_nbr string")
    made = incremental.generate_batches(register, windows, seed=1)
    assert len(made.collect()) == 5_000
    assert "BroadcastHashJoin [_pool_ix" not in _plan(made)


def test_rules_with_the_same_determinants_are_tested_together(spark, monkeypatch):
    tests, tested = [], column_rules._tested
    monkeypatch.setattr(column_rules, "_tested", lambda rows, part, columns: tests.append(part) or tested(rows, part, columns))
    table = spark.createDataFrame([(i, i % 5, i % 5 + 10, i % 5 * 2, i % 3) for i in range(60)], "a int, b int, c int, d int, e int")
    found = {tuple(r) for r in column_rules.column_rules(table).collect()}
    assert found == {(x, y) for x in "bcd" for y in "bcd" if x != y}
    assert tests and all(len({part[0] for part in listed}) == len(listed) for listed in tests)


def test_stand_ins_hash_each_text_once(spark):
    frame = spark.createDataFrame([("x",), ("x ",), ("",), (None,)], "t string").select(
        publish.stand_in(42, "t", F.col("t"), 30).alias("t"))
    texts = [r.t for r in frame.collect()]
    assert [t and len(t) for t in texts] == [30, 30, 30, None] and len(set(texts)) == 4
    # A branch would hide the common hash from Spark, which then takes it again for every letter.
    assert "CASE WHEN" not in _plan(frame)
