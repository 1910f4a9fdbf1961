"""Every job that has expected-result SQL must return the same rows as DuckDB running it."""

import pytest

from compare import assert_same_rows, duck
from conftest import data_dir
from synthgrid import jobs
from synthgrid.plans import analytics, batches, quality, register

CASES = {
    "hierarchy_edges": (jobs.hierarchy_edges_job, jobs.HIERARCHY_EDGES_SQL),
    "hierarchy_paths": (jobs.hierarchy_paths_job, jobs.HIERARCHY_PATHS_SQL),
    "location_id_collisions": (jobs.location_id_collisions_job, jobs.LOCATION_ID_COLLISIONS_SQL),
    "unreachable_declarations": (jobs.unreachable_declarations_job, jobs.UNREACHABLE_DECLARATIONS_SQL),
    "hierarchy_validation": (jobs.hierarchy_validation_job, jobs.HIERARCHY_VALIDATION_SQL),
    "sample_hierarchy": (jobs.sample_hierarchy_job, jobs.SAMPLE_HIERARCHY_SQL),
    "rename_columns": (jobs.rename_columns_job, jobs.RENAME_COLUMNS_SQL),
    "move_column_first": (jobs.move_column_first_job, jobs.MOVE_COLUMN_FIRST_SQL),
    "drop_columns": (jobs.drop_columns_job, jobs.DROP_COLUMNS_SQL),
    "constant_column": (jobs.constant_column_job, jobs.CONSTANT_COLUMN_SQL),
    "enrich_readings": (jobs.enrich_readings_job, jobs.ENRICH_READINGS_SQL),
    "distinct_location_paths": (jobs.distinct_location_paths_job, jobs.DISTINCT_LOCATION_PATHS_SQL),
    "count_distinct_rows": (jobs.count_distinct_rows_job, jobs.COUNT_DISTINCT_ROWS_SQL),
    "zip_by_position": (jobs.zip_by_position_job, jobs.ZIP_BY_POSITION_SQL),
    "row_index": (jobs.row_index_job, jobs.ROW_INDEX_SQL),
    "surrogate_key": (jobs.surrogate_key_job, jobs.SURROGATE_KEY_SQL),
    "value_pool": (jobs.value_pool_job, jobs.VALUE_POOL_SQL),
    "first_n": (jobs.first_n_job, jobs.FIRST_N_SQL),
    "synth_string_column": (jobs.synth_string_column_job, jobs.SYNTH_STRING_COLUMN_SQL),
    "synth_digit_code_column": (jobs.synth_digit_code_column_job, jobs.SYNTH_DIGIT_CODE_COLUMN_SQL),
    "synth_decimal_column": (jobs.synth_decimal_column_job, jobs.SYNTH_DECIMAL_COLUMN_SQL),
    "synth_timestamp_column": (jobs.synth_timestamp_column_job, jobs.SYNTH_TIMESTAMP_COLUMN_SQL),
    "generate_table": (jobs.generate_table_job, jobs.GENERATE_TABLE_SQL),
    "sample_foreign_key": (jobs.sample_foreign_key_job, jobs.SAMPLE_FOREIGN_KEY_SQL),
    "sample_readings": (jobs.sample_readings_job, jobs.SAMPLE_READINGS_SQL),
    "readings_per_meter_daily": (jobs.readings_per_meter_daily_job, analytics.READINGS_PER_METER_DAILY_SQL),
    "readings_by_location_rollup": (jobs.readings_by_location_rollup_job, analytics.READINGS_BY_LOCATION_ROLLUP_SQL),
    "top_meters_by_readings": (jobs.top_meters_by_readings_job, analytics.TOP_METERS_BY_READINGS_SQL),
    "meter_reading_coverage": (jobs.meter_reading_coverage_job, analytics.METER_READING_COVERAGE_SQL),
    "reading_gaps": (jobs.reading_gaps_job, analytics.READING_GAPS_SQL),
    "same_second_readings": (jobs.same_second_readings_job, analytics.SAME_SECOND_READINGS_SQL),
    "reading_value_summary": (jobs.reading_value_summary_job, analytics.READING_VALUE_SUMMARY_SQL),
    "hourly_reading_counts": (jobs.hourly_reading_counts_job, analytics.HOURLY_READING_COUNTS_SQL),
    "readings_dedup": (jobs.readings_dedup_job, quality.READINGS_DEDUP_SQL),
    "orphan_readings": (jobs.orphan_readings_job, quality.ORPHAN_READINGS_SQL),
    "duplicate_meter_identifiers": (jobs.duplicate_meter_identifiers_job, quality.DUPLICATE_METER_IDENTIFIERS_SQL),
    "register_validation": (jobs.register_validation_job, jobs.REGISTER_VALIDATION_SQL),
    "readings_validation": (jobs.readings_validation_job, quality.READINGS_VALIDATION_SQL),
    "committed_readings": (jobs.committed_readings_job, batches.COMMITTED_READINGS_SQL),
    "late_readings": (jobs.late_readings_job, batches.LATE_READINGS_SQL),
    "batch_reconciliation": (jobs.batch_reconciliation_job, batches.BATCH_RECONCILIATION_SQL),
    "manifest_chain_check": (jobs.manifest_chain_check_job, batches.MANIFEST_CHAIN_CHECK_SQL),
    "location_meter_coverage": (jobs.location_meter_coverage_job, jobs.LOCATION_METER_COVERAGE_SQL),
}

ORDERED = {"first_n"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_result_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql, ordered=name in ORDERED)
