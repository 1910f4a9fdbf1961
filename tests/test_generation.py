"""Laws of the generation pipelines on an invented geography and small built tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from synthgrid.plans import dimensions, readings
from synthgrid.tables import LOCATION_COLUMNS, PATH_COLUMNS, REGISTER_COLUMNS
from test_operators import _declarations


def _path(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_dimension_build_laws(spark, scratch):
    decl = _declarations(spark)
    loc_path, meter_path = _path(scratch, "loc"), _path(scratch, "meter")
    meters = dimensions.dimension_build(spark, decl, 300, seed=5, location_path=loc_path, meter_path=meter_path)
    locations = spark.read.option("header", True).csv(loc_path).collect()
    rows = meters.collect()
    assert len(rows) == len(locations) == 5  # 300 draws find all five paths of the invented geography
    assert [r.meter_id for r in rows] == list(range(1, 6))
    ids = [r.meter_id_nbr for r in rows]
    assert ids == sorted(ids) and all(len(i) == 30 for i in ids)
    written = {tuple(r[c] for c in LOCATION_COLUMNS) for r in locations}
    used = [tuple(r[c] for c in LOCATION_COLUMNS) for r in rows]
    assert set(used) == written and len(set(used)) == len(used)
    assert all(len(r.sp_id) == 4 and set(r.sp_id) <= set("0123") for r in rows)
    assert meters.columns == REGISTER_COLUMNS


def test_dimension_sizes_and_errors(spark, scratch):
    decl = _declarations(spark)
    assert dimensions.location_rows(spark, decl, 0, seed=1).count() == 0
    with pytest.raises(ValueError):
        dimensions.location_rows(spark, decl, -1, seed=1)
    locs = dimensions.location_rows(spark, decl, 200, seed=1)
    few = dimensions.meter_dimension_rows(spark, locs, 3, seed=1).orderBy("meter_id").collect()
    assert [r.meter_id for r in few] == [1, 2, 3]
    # The three survivors are the three smallest of the same three identifiers drawn for n = 3.
    drawn = sorted(r.meter_id_nbr for r in dimensions.meter_rows(spark, 3, seed=1).collect())
    assert [r.meter_id_nbr for r in few] == drawn
    sampled = dimensions.meter_dimension_sampled_rows(spark, locs, 500, seed=1)
    assert sampled.count() == 500 and sampled.select(*PATH_COLUMNS).distinct().count() <= 5
    with pytest.raises(ValueError):
        dimensions.meter_dimension_sampled_rows(spark, locs.limit(0), 5, seed=1)
    assert dimensions.meter_dimension_sampled_rows(spark, locs, 0, seed=1).count() == 0


def test_day_slice_readings(spark):
    # Made-up register: identifier M1 is held by two meters, so its readings repeat.
    register = spark.createDataFrame(
        [(i, f"M{i % 5}" if i != 6 else "M1", "s", "b", "g", "v", "0123", "r", "d", "c", "01234", "p", "l")
         for i in range(10)], ", ".join(f"{c} {'bigint' if c == 'meter_id' else 'string'}" for c in REGISTER_COLUMNS))
    day = dt.date(2026, 3, 8)
    out = readings.readings_day_slice(spark, register, day, seed=3, n=2000)
    rows = out.collect()
    assert len(rows) > 2000
    assert all(dt.datetime(2026, 3, 8) <= r.read_dttm < dt.datetime(2026, 3, 9) for r in rows)
    assert [r.read_dttm for r in rows] == sorted(r.read_dttm for r in rows)
    assert all(r.sp_id == "0123" and r.postcode == "01234" for r in rows)
    lo, hi = 111111111111111, 10**15
    assert all(lo <= r.reg_reading < hi for r in rows)
    again = readings.readings_day_slice(spark, register.repartition(3), day, seed=3, n=2000).collect()
    assert again == rows
    assert out.where(F.col("read_seq") != 1).count() == 0


def test_meter_dimension_with_nothing_to_pair(spark):
    locs = dimensions.location_rows(spark, _declarations(spark), 50, seed=2)
    assert dimensions.meter_dimension_rows(spark, locs, 0, seed=2).count() == 0
    assert dimensions.meter_dimension_rows(spark, locs.limit(0), 10, seed=2).count() == 0
    with pytest.raises(ValueError):
        dimensions.meter_dimension_rows(spark, locs, -1, seed=2)
