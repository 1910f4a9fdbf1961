"""Publishing, masking, register upkeep, gap filling and geography growth on small built tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from conftest import data_dir
from synthgrid.plans import geography, incremental, publish, register, uniformity
from synthgrid.tables import MANIFEST_SCHEMA, READINGS_SCHEMA, REGISTER_COLUMNS, REGISTER_SCHEMA, load

PATH = ("North", "Dé", "City", "0012", "p1", "l1")


def meters(spark, paths, identifier="M{}"):
    return spark.createDataFrame(
        [(i, identifier.format(i), "s", "", "g", "v", "0123", *path) for i, path in enumerate(paths)], REGISTER_SCHEMA)


def declarations(spark, *paths):
    lists = {}
    for path in paths:
        for level, child in enumerate(path):
            children = lists.setdefault((level, path[level - 1] if level else ""), [])
            children += [child] if child not in children else []
    return spark.createDataFrame([(i, *key, children) for i, (key, children) in enumerate(lists.items())],
                                 "decl_order int, level int, parent string, children array<string>")


def test_misspelt_paths_are_repaired_once(spark):
    other = ("North", "Dé", "City", "0012", "p1", "l2")
    given = [PATH, (" NORTH", "dÉ ", "city", "12", None, "L1"), (*PATH[:5], None), ("North", "De", *PATH[2:]), (None,) * 6]
    declared = declarations(spark, PATH, other)
    out = register.register_repair(spark, meters(spark, given), declared)
    found = {r.meter_id: (r.status, tuple(r)[2:]) for r in out.collect()}
    assert found == {0: ("valid", PATH), 1: ("repaired", PATH), 2: ("ambiguous", given[2]), 3: ("unknown", given[3]),
                     4: ("ambiguous", given[4])}
    again = register.register_repair(spark, meters(spark, [found[i][1] for i in range(5)]), declared)
    assert {r.meter_id: (r.status, tuple(r)[2:]) for r in again.collect()} == found | {1: ("valid", PATH)}


def test_register_changes(spark):
    new = meters(spark, [PATH] * 4)
    old = new.where("meter_id <> 3").withColumn("postcode", F.when(F.col("meter_id") == 1, "12").otherwise(F.col("postcode")))
    old = old.withColumn("badge_nbr", F.lit(None).cast("string")).union(old.where("meter_id = 1").withColumn("city", F.lit("x")))
    old = old.union(old.where("meter_id = 0").withColumn("meter_id", F.lit(9)))
    got = sorted(tuple(r) for r in register.register_changes(old, new).collect())
    assert got == [(1, "changed", ["city", "postcode"]), (3, "added", []), (9, "removed", [])]


def test_published_and_quarantined_readings(spark, scratch):
    time = dt.datetime(2026, 1, 1)
    rows = [(i, batch, when, "c", meter, 1, value, "AC", "CUMT", None) for i, batch, when, meter, value in [
        (1, 1, time, "M0", "5.000000"), (1, 1, time, "M0", "5.000000"), (2, 2, None, None, "1,5"),
        (3, 1, time, "S", "5.000000"), (4, 1, time, "M0 ", "1234567890123456.000000")]]
    ledger = spark.createDataFrame([(1, 1, 1, time, time, 1, 1, 1, "committed", "", time)], MANIFEST_SCHEMA)
    register_rows = meters(spark, [PATH]).union(meters(spark, [PATH, PATH], "S").withColumn("meter_id", F.col("meter_id") + 7))
    folder = os.path.join(scratch, f"publish-{uuid.uuid4().hex[:8]}")
    out = publish.readings_publish(spark, spark.createDataFrame(rows, READINGS_SCHEMA), ledger, register_rows, folder)
    assert [(r.reading_id, r.meter_id_nbr, float(r.reg_reading)) for r in out.collect()] == [(1, "M0", 5.0)]
    refused = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/quarantine").collect())
    assert refused == [(2, "bad_value"), (2, "no_meter"), (2, "null_time"), (2, "uncommitted_batch"), (3, "shared_meter"),
                       (4, "bad_value"), (4, "no_meter")]


def test_masked_tables_join_as_before(spark, scratch):
    d = data_dir("odd")
    readings, meters_given = load(spark, d, "readings"), load(spark, d, "meter_register")
    folder = os.path.join(scratch, f"masked-{uuid.uuid4().hex[:8]}")
    masked = publish.masked_release(spark, readings, meters_given, seed=3, out_dir=folder)
    masked_meters = spark.read.parquet(f"{folder}/meter_register")
    pairs = lambda r, m: r.join(m, r.mtr_id_nbr == m.meter_id_nbr).select("reading_id", "meter_id")
    before, after = pairs(readings, meters_given), pairs(masked, masked_meters)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty() and not before.isEmpty()
    assert masked_meters.columns == REGISTER_COLUMNS
    assert masked.select("mtr_id_nbr").distinct().count() == readings.select("mtr_id_nbr").distinct().count()
    assert masked.join(meters_given, masked.mtr_id_nbr == meters_given.meter_id_nbr).isEmpty()


def test_gaps_are_filled_once(spark, scratch):
    day = lambda d: dt.datetime(2026, 1, d)
    row = lambda batch, feed, start, end, status="committed": (batch, 1, feed, start, end, 5, 2, 7, status, "", end)
    given = [row(1, 1, day(1), day(3)), row(2, 1, day(2), day(4)), row(3, 1, day(7), day(8)), row(4, 2, day(1), day(2)),
             row(5, 1, day(4), day(7), "started"), row(6, 2, day(2), day(3))]
    folder = os.path.join(scratch, f"gaps-{uuid.uuid4().hex[:8]}")
    incremental.init_manifest(spark, f"{folder}/manifest", spark.createDataFrame(given, MANIFEST_SCHEMA))
    fill = lambda: incremental.fill_manifest_gaps(spark, meters(spark, [PATH] * 3), f"{folder}/manifest", f"{folder}/data", seed=1)
    assert [tuple(r) for r in fill().collect()] == [(7, 1, day(4), day(7), 15)]
    written = incremental.visible_readings(spark, f"{folder}/data", f"{folder}/manifest")
    assert written.count() == 15 and written.where((F.col("read_dttm") < day(4)) | (F.col("read_dttm") >= day(7))).isEmpty()
    assert fill().count() == 0 and incremental.read_manifest(spark, f"{folder}/manifest").count() == 7


def test_grown_geography_has_the_declared_list_lengths(spark):
    declared = load(spark, data_dir("sf0.001"), "geo_declarations")
    grown = geography.geography_growth(spark, declared, 40, seed=5).cache()
    assert grown.where("level = 0").count() == 40
    assert grown.groupBy("level", "child").count().where("count > 1").isEmpty()
    learned = geography.list_lengths(declared)
    for level, fanout in grown.where("level > 0").select("level", "fanout").distinct().collect():
        assert fanout in dict(learned[level])
    children = grown.select((F.col("level") - 1).alias("level"), F.col("parent").alias("child")).distinct()
    assert grown.where("level < 5").join(children, ["level", "child"], "left_anti").isEmpty()
    assert geography.geography_growth(spark, declared, 0, seed=5).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uniformity_matches_expected_result_sql(spark, folder):
    d = data_dir(folder)
    places = 6
    rounded = uniformity.draw_uniformity_job(spark, d).withColumn("chi_square", F.round("chi_square", places))
    assert_same_rows(rounded, duck(d), f"SELECT * REPLACE (round(chi_square, {places}) AS chi_square) FROM ({uniformity.DRAW_UNIFORMITY_SQL})")
