"""Reports over a few built rows, with the expected rows written out by hand.

The rows hold a copied reading, null meters and times, an unknown identifier, and an identifier that two meters share.
"""

import datetime as dt

import pytest

from synthgrid.operators import hierarchy
from synthgrid.plans import analytics, batches, quality
from synthgrid.tables import MANIFEST_SCHEMA, PATH_COLUMNS, READINGS_SCHEMA, REGISTER_SCHEMA


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def reading(number, batch, time, meter, value="10.000000"):
    return (number, batch, time, "c", meter, 1, value, "AC", "CUMT", None)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        reading(1, 1, at(1, 0, 5), "A"), reading(1, 1, at(1, 0, 5), "A"), reading(2, 1, at(1, 0, 5), "A", "20.000000"),
        reading(3, 1, at(1, 4, 0), "A", "NaN"), reading(4, 2, at(2, 1, 0), "A"), reading(5, 2, at(2, 1, 0), "S"),
        reading(6, 2, at(1, 9, 0), " A"), reading(7, 3, None, "A"), reading(8, 3, at(3), None),
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


@pytest.fixture(scope="module")
def register(spark):
    def meter(number, identifier, city):
        return (number, identifier, "s", "b", "g", "v", "0123", "R", "D", city, "1", "p", "l")

    rows = [meter(1, "A", "C1"), meter(1, "A", "C1"), meter(2, "S", "C1"), meter(3, "S", "C2"), meter(4, "Z", "C2")]
    return spark.createDataFrame(rows, REGISTER_SCHEMA)


@pytest.fixture(scope="module")
def manifest(spark):
    def row(batch, attempt, status, start, end):
        return (batch, attempt, 1, start, end, 2, 2, 7, status, end.isoformat(), end)

    rows = [row(1, 1, "started", at(1), at(2)), row(1, 2, "committed", at(1), at(2)), row(2, 1, "committed", at(2), at(3)),
            row(9, 1, "committed", at(3), at(4))]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_reports_per_meter(readings, register):
    assert rows_of(analytics.readings_per_meter_daily(readings)) == sorted([
        ("A", at(1).date(), 3, at(1, 0, 5), at(1, 4), 2), ("A", at(2).date(), 1, at(2, 1), at(2, 1), 1),
        ("S", at(2).date(), 1, at(2, 1), at(2, 1), 1), (" A", at(1).date(), 1, at(1, 9), at(1, 9), 1)], key=str)
    assert rows_of(analytics.meter_reading_coverage(register, readings), "meter_id", "readings", "last_read") == [
        (1, 5, at(2, 1)), (2, 1, at(2, 1)), (3, 1, at(2, 1)), (4, 0, None)]
    assert rows_of(analytics.reading_gaps(readings)) == sorted([
        ("A", 4, 21 * 3600, at(1, 4)), ("S", 1, None, None), (" A", 1, None, None)], key=str)
    top = analytics.top_meters_by_readings(readings, 1).first()
    assert (top["mtr_id_nbr"], top["readings"]) == ("A", 5)


def test_reports_per_time_and_value(readings):
    seconds = analytics.same_second_readings(readings).collect()
    assert [(r["mtr_id_nbr"], r["readings"]) for r in seconds] == [("A", 2)]
    hours = {tuple(r)[:3] for r in analytics.hourly_reading_counts(readings).collect()}
    assert hours == {(at(1, 0), 2, 1), (at(1, 4), 1, 1), (at(1, 9), 1, 1), (at(2, 1), 2, 2), (at(3), 1, 0)}
    summary = analytics.reading_value_summary(readings).first().asDict()
    assert summary["uom_cd"] == "CUMT" and {8, 7} <= set(summary.values())


def test_identifier_reports(readings, register):
    assert rows_of(quality.orphan_readings(readings, register)) == [(" A", 1, True)]
    assert rows_of(quality.duplicate_meter_identifiers(register)) == [("S", 2, 2, 3)]


def test_batch_reports(readings, manifest):
    assert rows_of(batches.batch_reconciliation(readings, manifest)) == [
        (1, True, 4, 4, 3, 0, 2), (2, True, 4, 3, 3, 1, 1), (3, False, None, 2, 2, None, 0), (9, True, 4, 0, 0, 0, 1)]
    assert rows_of(batches.committed_readings(readings, manifest), "reading_id") == [(i,) for i in range(1, 7)]
    assert rows_of(batches.late_readings(readings, manifest)) == [(6, 2, at(1, 9), at(2), 15 * 3600)]


def test_location_rollup(readings, register):
    # Both meters that share identifier S count its reading.
    assert rows_of(analytics.readings_by_location_rollup(readings, register)) == [
        (0, None, None, None, 7), (1, "R", None, None, 7), (2, "R", "D", None, 7), (3, "R", "D", "C1", 6), (3, "R", "D", "C2", 1)]


def test_location_reports(spark, register):
    lists = [(1, 0, "", ["R"]), (2, 1, "R", ["D"]), (3, 2, "D", ["C1", "C3"]), (4, 3, "C1", ["1"]), (5, 3, "C3", ["2"]),
             (6, 4, "1", ["p"]), (7, 4, "2", ["q"]), (8, 5, "p", ["l"]), (9, 5, "q", ["l", "m", "m", "m"])]
    declared = spark.createDataFrame(lists, "decl_order int, level int, parent string, children array<string>")
    assert rows_of(hierarchy.location_id_collisions(declared)) == [("l", 2, 0.625, 2)]
    coverage = quality.location_meter_coverage(register, declared)
    assert rows_of(coverage, *PATH_COLUMNS[2:], "probability", "meters") == [
        ("C1", "1", "p", "l", 0.5, 2), ("C3", "2", "q", "l", 0.125, 0), ("C3", "2", "q", "m", 0.375, 0)]
