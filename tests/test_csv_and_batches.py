"""CSV round trips and sinks, incremental batches and recovery, on rows the tests build."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from synthgrid.plans import incremental
from synthgrid.sources import csv_io
from synthgrid.tables import READINGS_SCHEMA, REGISTER_SCHEMA

# Made-up readings with awkward text: edge spaces, quotes, commas, empty text and nulls.
ODD_READINGS = [
    (1, 10, dt.datetime(2026, 1, 1, 0, 0, 0, 123456), "a,b", "M1 ", 1, "  123.000000 ", "AC", "CUMT ", None),
    (2, 10, None, 'q"x', "", 2, "NaN", "ac", "cumt", ""),
    (2, 10, None, 'q"x', "", 2, "NaN", "ac", "cumt", ""),
    (3, 11, dt.datetime(2026, 3, 8, 2, 30), "Ünï", None, None, "1,5", "CN", "GALN", "x"),
]


def _scratch(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_readings_round_trip_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_READINGS, READINGS_SCHEMA)
    path = _scratch(scratch, "roundtrip")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_folder(spark, path, READINGS_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_line_breaks_and_nul_survive_csv(spark, scratch):
    texts = ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "\u0000", "x\u0000y", "", None, ' "q", ', "null"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, v string")
    path = _scratch(scratch, "breaks")
    csv_io.write_csv(df, path)
    assert [r.v for r in csv_io.read_csv_folder(spark, path, df.schema).orderBy("i").collect()] == texts


def test_fewer_rows_than_shards_still_gives_every_file(spark, scratch):
    df = spark.createDataFrame([(7, dt.datetime(2026, 1, 2)), (8, None)], "reading_id bigint, read_dttm timestamp_ntz")
    for rows in (df, df.limit(0)):
        path = _scratch(scratch, "few")
        csv_io.csv_sink_sharded(rows, path, files=4, order_by=[F.col("read_dttm").asc_nulls_first(), F.col("reading_id")])
        files = sorted(glob.glob(os.path.join(path, "shard=*", "*.csv")))
        assert [open(f).readline() for f in files] == ["reading_id,read_dttm\n"] * 4
        report = csv_io.shard_report(spark, path, df.schema, 4).orderBy("shard").collect()
        found = [8, 7, None, None] if rows is df else [None] * 4
        assert [r.first_reading_id for r in report] == found
        assert [r.row_count for r in report] == [int(i is not None) for i in found]


def test_single_file_sink(spark, scratch):
    df = spark.createDataFrame([(i % 50, f"m{i}") for i in range(500)], "meter_id long, v string").repartition(7)
    path = _scratch(scratch, "single")
    csv_io.csv_sink_single(df, path, ["meter_id"])
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "meter_id,v"
    keys = [int(x.split(",")[0]) for x in lines[1:]]
    assert keys == sorted(keys) and len(keys) == 500


def test_sharded_sink_exact_sizes_and_order(spark, scratch):
    df = spark.range(10000).select(((F.col("id") * 7919) % 10000).alias("reading_id"),
                                   F.timestamp_seconds(F.col("id") % 977).cast("timestamp_ntz").alias("read_dttm"))
    path = _scratch(scratch, "sharded")
    order = [F.col("read_dttm").asc_nulls_first(), F.col("reading_id")]
    csv_io.csv_sink_sharded(df, path, files=4, order_by=order)
    files = sorted(glob.glob(os.path.join(path, "shard=*", "*.csv")))
    assert len(files) == 4
    sequence = []
    for f in files:
        lines = open(f, encoding="utf-8").read().splitlines()
        assert lines[0] == "reading_id,read_dttm"
        assert len(lines) - 1 == 2500
        sequence += [(x.split(",")[1], int(x.split(",")[0])) for x in lines[1:]]
    assert sequence == sorted(sequence)


@pytest.mark.parametrize("text", ["plain, text", 'a "quoted"\nline\r\nbreak'])
def test_many_tasks_fill_and_read_each_file_of_the_sharded_sink(spark, scratch, monkeypatch, text):
    # Small limits, so that a file takes several pieces and blocks, and a block several pieces.
    monkeypatch.setattr(csv_io, "RECORDS_PER_PIECE", 100)
    monkeypatch.setattr(csv_io, "BLOCK_BYTES", 7000)
    values = [text, "", None, " x ", '"', "\u0000"]
    rows = [(i, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i), values[i % 6]) for i in range(1201)]
    df = spark.createDataFrame(rows, "reading_id long, read_dttm timestamp_ntz, v string")
    path = _scratch(scratch, "pieces")
    for _ in range(2):  # the second run overwrites the first
        csv_io.csv_sink_sharded(df.repartition(5), path, files=2, order_by=["reading_id"])
    files = sorted(glob.glob(os.path.join(path, "**", "*.csv"), recursive=True))
    assert [os.path.relpath(os.path.dirname(f), path) for f in files] == ["shard=00000", "shard=00001"]
    whole = _scratch(scratch, "whole")
    csv_io.csv_sink_single(df, whole, ["reading_id"])
    header, body = open(glob.glob(os.path.join(whole, "*.csv"))[0], "rb").read().split(b"\n", 1)
    written = [open(f, "rb").read().split(b"\n", 1) for f in files]
    assert [w[0] for w in written] == [header] * 2 and written[0][1] + written[1][1] == body
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        back = csv_io.read_sharded_csv(spark, path, df.schema)
        assert (back.rdd.getNumPartitions() > 2) == ("\n" not in text)
        assert sorted(tuple(r) for r in back.select("reading_id", "read_dttm", F.coalesce("v", F.lit("null"))).collect()) == [
            (i, t, "null" if v is None else v) for i, t, v in rows]
        report = csv_io.shard_report(spark, path, df.schema, 2).orderBy("shard").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.row_count, r.first_reading_id, r.last_reading_id) for r in report] == [(601, 0, 600), (600, 601, 1200)]


def test_directory_scan_reads_only_direct_csv_files(spark, scratch):
    root = _scratch(scratch, "exports")
    os.makedirs(os.path.join(root, "archive"))
    header = ",".join(f.name for f in REGISTER_SCHEMA.fields) + "\n"
    row = '1,N1,S, b ,g,v,0123,r,d,c,"01234",p,l\r\n'
    for name, text in {"a.csv": header + row, "b.csv": header + row.replace("1,N1", "2,N2"),
                       "c.csv.bak": header + row, "notes.txt": "hello\n", "archive/old.csv": header + row}.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = csv_io.csv_scan_directory(spark, root, REGISTER_SCHEMA).orderBy("meter_id").collect()
    assert [r.meter_id for r in rows] == [1, 2]
    assert rows[0].sp_id == "0123" and rows[0].postcode == "01234" and rows[0].badge_nbr == " b "
    assert rows[0].loc_id == "l"
    inferred = csv_io.csv_scan_inferred(spark, root).orderBy("meter_id").collect()
    assert inferred[0].sp_id == 123
    empty = _scratch(scratch, "no-csv")
    os.makedirs(empty)
    with open(os.path.join(empty, "x.txt"), "w") as fh:
        fh.write("x\n")
    with pytest.raises(FileNotFoundError):
        csv_io.csv_scan_directory(spark, empty, REGISTER_SCHEMA)


def _register(spark):
    return spark.createDataFrame([(i, f"M{i % 7}") for i in range(20)], "meter_id long, meter_id_nbr string")


def test_backfill_chain_retry_and_resume(spark, scratch):
    root = _scratch(scratch, "ledger")
    manifest, data = f"{root}/manifest", f"{root}/readings"
    incremental.init_manifest(spark, manifest)
    start, end = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 20)
    out = incremental.readings_backfill(spark, _register(spark), manifest, data, feed_id=1, start=start, end=end,
                                        window=dt.timedelta(days=7), rows=50, seed=1).orderBy("batch_id").collect()
    assert [(r.window_start, r.window_end) for r in out] == [
        (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 8)), (dt.datetime(2026, 1, 8), dt.datetime(2026, 1, 15)),
        (dt.datetime(2026, 1, 15), dt.datetime(2026, 1, 20))]
    visible = incremental.visible_readings(spark, data, manifest)
    assert visible.count() == 150
    for r in out:
        b = visible.where(F.col("batch_id") == r.batch_id)
        assert b.where((F.col("read_dttm") < F.lit(r.window_start)) | (F.col("read_dttm") >= F.lit(r.window_end))).count() == 0
    again = incremental.readings_backfill(spark, _register(spark), manifest, data, feed_id=1, start=start, end=end,
                                          window=dt.timedelta(days=7), rows=50, seed=1)
    assert again.count() == 3 and incremental.visible_readings(spark, data, manifest).count() == 150

    # A run that stops after its data write leaves no committed row; the rerun rewrites the same batch.
    args = dict(feed_id=1, end=dt.datetime(2026, 1, 27), rows=40, seed=1)
    stopped = incremental.incremental_readings_batch(spark, _register(spark), manifest, data, commit=False, **args)
    first_rows = sorted(stopped.collect())
    rerun = incremental.incremental_readings_batch(spark, _register(spark), manifest, data, **args)
    assert sorted(rerun.collect()) == first_rows
    batch_id = first_rows[0].batch_id
    seen = incremental.visible_readings(spark, data, manifest).where(F.col("batch_id") == batch_id)
    assert seen.count() == 40
    ledger = incremental.read_manifest(spark, manifest)
    assert ledger.where(F.col("batch_id") == batch_id).count() == 1
    assert incremental.mark_of(ledger, 1) == dt.datetime(2026, 1, 27)
    with pytest.raises(ValueError):
        incremental.incremental_readings_batch(spark, _register(spark), manifest, data, feed_id=1,
                                               end=dt.datetime(2026, 1, 27), rows=1, seed=1)


def test_backfill_completes_a_window_that_was_cut_short(spark, scratch):
    root = _scratch(scratch, "cut")
    incremental.init_manifest(spark, f"{root}/manifest")
    day = lambda d: dt.datetime(2026, 1, d)
    for end in (20, 29):
        out = incremental.readings_backfill(spark, _register(spark), f"{root}/manifest", f"{root}/readings", feed_id=1,
                                            start=day(1), end=day(end), window=dt.timedelta(days=7), rows=5, seed=1)
    rows = out.orderBy("batch_id").collect()
    assert [(r.window_start.day, r.window_end.day) for r in rows] == [(1, 8), (8, 15), (15, 20), (20, 22), (22, 29)]
    assert incremental.visible_readings(spark, f"{root}/readings", f"{root}/manifest").count() == 25


def test_backfill_gives_a_missing_window_its_place(spark, scratch):
    root = _scratch(scratch, "missing")
    manifest, data = f"{root}/manifest", f"{root}/readings"
    incremental.init_manifest(spark, manifest)
    day = lambda d: dt.datetime(2026, 1, d)
    run = lambda end, length=2: incremental.readings_backfill(
        spark, _register(spark), manifest, data, feed_id=1, start=day(1), end=day(end), window=dt.timedelta(days=length),
        rows=5, seed=1).orderBy("window_start").collect()
    first = run(9)
    lost = incremental.read_manifest(spark, manifest).where(F.col("window_start").isin(day(3), day(5))).collect()
    kept = incremental.read_manifest(spark, manifest).where(~F.col("window_start").isin(day(3), day(5))).collect()
    assert len(lost) == len(kept) == 2
    incremental.init_manifest(spark, manifest, spark.createDataFrame(kept, incremental.LEDGER_SCHEMA))
    # Another feed takes ids in between; the lost windows come back under their old ids, and a later end goes on above.
    incremental.incremental_readings_batch(spark, _register(spark), manifest, data, feed_id=2, rows=1, seed=1,
                                           initial_start=day(1), end=day(2))
    assert run(9) == first
    later = run(14)
    assert later[:4] == first and [r.batch_id for r in later] == sorted(r.batch_id for r in later)
    assert [(r.window_start.day, r.window_end.day) for r in later[4:]] == [(9, 11), (11, 13), (13, 14)]
    assert incremental.visible_readings(spark, data, manifest).count() == 5 * 7 + 1


def test_claims_are_ranges_of_ids(spark, scratch):
    manifest = f"{_scratch(scratch, 'claims')}/manifest"
    incremental.init_manifest(spark, manifest)
    claim = lambda feed, count: incremental.claim_batch_ids(spark, manifest, feed, count)
    assert [claim(1, 1000), claim(2, 5), claim(1, 1000), claim(1, 3), claim(2, 5)] == [1, 1001, 1, 1006, 1001]
    incremental.append_manifest(spark, manifest, [incremental._manifest_row(
        500, 1, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), 1, 1, dt.datetime(2026, 1, 2))])
    assert claim(3, 1) == 1009


def test_batches_of_two_feeds_of_no_rows_and_of_very_many(spark, scratch):
    root = _scratch(scratch, "feeds")
    manifest, data = f"{root}/manifest", f"{root}/readings"
    incremental.init_manifest(spark, manifest)
    args = dict(rows=3, seed=1, initial_start=dt.datetime(2026, 1, 1), end=dt.datetime(2026, 1, 2))
    run = lambda **more: incremental.incremental_readings_batch(spark, _register(spark), manifest, data, **args | more)
    # Feed 1 has written but not committed when feed 2 runs; then feed 1 starts again.
    first, second = run(feed_id=1, commit=False).first(), run(feed_id=2).first()
    assert (first.batch_id, second.batch_id) == (1, 2)
    assert run(feed_id=1, rows=0, end=dt.datetime(2026, 1, 3)).count() == 0
    ids = [r.batch_id for r in incremental.read_manifest(spark, manifest).orderBy("batch_id").collect()]
    assert len(set(ids)) == len(ids) == 2
    huge = incremental._manifest_row(9, 3, args["initial_start"], args["end"], 3_000_000_019, 1, args["end"])
    incremental.append_manifest(spark, manifest, [huge])
    assert incremental.read_manifest(spark, manifest).where("batch_id = 9").first().rows_per_file == 3_000_000_019


def test_sharded_sink_range_mode_keeps_order_across_files(spark, scratch):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("reading_id"))
    path = _scratch(scratch, "ranged")
    csv_io.csv_sink_sharded(df, path, files=3, order_by=[F.col("reading_id")], exact=False)
    files = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert 1 <= len(files) <= 3
    sequence = []
    for f in files:
        lines = open(f, encoding="utf-8").read().splitlines()
        assert lines[0] == "reading_id"
        sequence += [int(x) for x in lines[1:]]
    assert sequence == list(range(5000))


def test_single_file_sink_overwrites(spark, scratch):
    path = _scratch(scratch, "overwrite")
    first = spark.createDataFrame([(i, "a") for i in range(30)], "meter_id long, v string").repartition(4)
    csv_io.csv_sink_single(first, path, ["meter_id"])
    second = spark.createDataFrame([(i, "b") for i in range(5)], "meter_id long, v string")
    csv_io.csv_sink_single(second, path, ["meter_id"])
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    back = csv_io.read_csv_folder(spark, path, "meter_id long, v string").collect()
    assert [(r.meter_id, r.v) for r in back] == [(i, "b") for i in range(5)]


def test_batch_folders_one_per_committed_batch(spark, scratch):
    from conftest import data_dir
    from synthgrid.tables import load

    d = data_dir("odd")
    root = _scratch(scratch, "folders")
    report = incremental.readings_batch_folders(spark, load(spark, d, "readings"), load(spark, d, "batch_manifest"),
                                                root).collect()
    folders = sorted(int(name.split("=")[1]) for name in os.listdir(root) if name.startswith("batch_id="))
    committed = sorted(r.batch_id for r in load(spark, d, "batch_manifest").where(F.col("status") == "committed")
                       .select("batch_id").distinct().collect()
                       if r.batch_id in {x.batch_id for x in load(spark, d, "readings").select("batch_id").distinct().collect()})
    assert folders == sorted(r.batch_id for r in report) == committed
    # Writing again replaces the folders rather than adding copies.
    incremental.readings_batch_folders(spark, load(spark, d, "readings"), load(spark, d, "batch_manifest"), root)
    assert spark.read.parquet(root).count() == sum(r.row_count for r in report)


def test_many_batch_folders_take_few_tasks(spark, scratch):
    # Made-up readings: 200 batches of three, each row twice, and one batch that was never committed.
    rows = spark.range(1206).select(
        (F.col("id") % 603).alias("reading_id"), (F.col("id") % 603 % 201).alias("batch_id"),
        F.timestamp_seconds(F.col("id") % 603).cast("timestamp_ntz").alias("read_dttm"))
    day = dt.datetime(2026, 1, 1)
    manifest = spark.createDataFrame(
        [incremental._manifest_row(b, 7, day, day, 3, 1, day) for b in range(200)], incremental.LEDGER_SCHEMA)
    group, context = uuid.uuid4().hex, spark.sparkContext
    context.setJobGroup(group, "batch folders")
    try:
        report = incremental.readings_batch_folders(spark, rows, manifest, _scratch(scratch, "many")).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((r.batch_id, r.feed_id, r.row_count) for r in report) == [(b, 7, 3) for b in range(200)]
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 4 * context.defaultParallelism


def test_no_committed_batch_gives_an_empty_report(spark, scratch):
    rows = spark.createDataFrame([(1, 5, None)], "reading_id bigint, batch_id bigint, read_dttm timestamp_ntz")
    manifest = spark.createDataFrame([], incremental.LEDGER_SCHEMA)
    assert incremental.readings_batch_folders(spark, rows, manifest, _scratch(scratch, "none")).collect() == []


def test_chain_breaks_and_mark_text(spark):
    from synthgrid.plans import batches
    from synthgrid.tables import MANIFEST_SCHEMA

    t = dt.datetime
    # Made-up ledger: feed 1 has a gap then an overlap; feed 2's last mark text is not ISO.
    rows = [
        (1, 1, 1, t(2026, 1, 1), t(2026, 1, 8), 10, 1, 7, "committed", "2026-01-08T00:00", t(2026, 1, 8)),
        (2, 1, 1, t(2026, 1, 9), t(2026, 1, 15), 10, 1, 7, "committed", "2026-01-15T00:00:00 \n", t(2026, 1, 15)),
        (3, 1, 1, t(2026, 1, 14), t(2026, 1, 20), 10, 1, 7, "failed", None, t(2026, 1, 20)),
        (3, 2, 1, t(2026, 1, 14), t(2026, 1, 20), 10, 1, 7, "committed", " 2026-01-20T00:00:00.000 ", t(2026, 1, 20)),
        (4, 1, 2, t(2026, 1, 1), t(2026, 1, 8), 10, 1, 7, "committed", "2026-01-08", t(2026, 1, 8)),
    ]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    breaks = {(r.feed_id, r.batch_id): (r.prev_batch_id, r.gap_seconds)
              for r in batches.manifest_chain_check(manifest).collect()}
    assert breaks == {(1, 2): (1, 86400), (1, 3): (2, -86400)}
    marks = {r.feed_id: (r.mark, r.last_batch_id, r.batches, r.mark_ok)
             for r in batches.manifest_high_water_mark(manifest).collect()}
    assert marks == {1: (t(2026, 1, 20), 3, 3, True), 2: (t(2026, 1, 8), 4, 1, False)}


def test_reading_reasons_on_built_rows(spark):
    from synthgrid.plans import quality

    t = dt.datetime(2026, 1, 2)
    # Made-up readings, one per kind of fault, and a copy of a clean one.
    rows = [
        (1, 1, t, "c", "M1", 1, "123.000001", "AC", "CUMT", None),
        (1, 1, t, "c", "M1", 1, "123.000001", "AC", "CUMT", None),
        (2, 1, t, "c", None, 1, "1.000000", "AC", "CUMT", None),
        (3, 1, t, "c", "M1 ", 1, "1.000000", "AC", "CUMT", None),
        (4, 1, None, "c", "M1", 1, "1.000000", "AC", "CUMT", None),
        (5, 1, t, "c", "M1", 1, "1.00000", "AC", "CUMT", None),
        (6, 1, None, "c", None, 1, "1,000000", "AC", "CUMT", None),
        (7, 1, t, "c", "M1", 1, "123.000000\n", "AC", "CUMT", None),
        (8, 1, t, "c", "M1", 1, "-1.000000", "AC", "CUMT", None),
    ]
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    register = spark.createDataFrame([(1, "M1")], "meter_id long, meter_id_nbr string")
    clean, quarantine = quality.readings_checks(readings, register)
    reasons = sorted((r.reading_id, r.reason) for r in quarantine.collect())
    assert reasons == [(2, "null_meter"), (3, "unknown_meter"), (4, "null_time"), (5, "bad_value"),
                       (6, "bad_value"), (6, "null_meter"), (6, "null_time"), (7, "bad_value"), (8, "bad_value")]
    kept = clean.collect()
    assert [r.reading_id for r in kept] == [1] and str(kept[0].reg_reading) == "123.000001"


def test_register_reasons_on_built_rows(spark):
    from synthgrid.plans import quality
    from synthgrid.tables import REGISTER_COLUMNS
    from test_operators import _declarations

    good = ["A", "A", "C2", "P2", "R2", "L3"]
    # Made-up meters: a valid one (repeated), a city with a trailing space, a null premise,
    # two meters sharing an identifier, and a service point code outside 0-3.
    rows = [
        (1, "N1", "s", "b", "g", "v", "0123", *good),
        (1, "N1", "s", "b", "g", "v", "0123", *good),
        (2, "N2", "s", "b", "g", "v", "0123", "A", "A", "C2 ", "P2", "R2", "L3"),
        (3, "N3", "s", "b", "g", "v", "3210", "A", "A", "C2", "P2", None, "L3"),
        (4, "N4", "s", "b", "g", "v", "0123", *good),
        (5, "N4", "s", "b", "g", "v", "0124", *good),
    ]
    register = spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'meter_id' else 'string'}" for c in REGISTER_COLUMNS))
    clean, quarantine = quality.register_checks(register, _declarations(spark))
    assert sorted((r.meter_id, r.reason) for r in quarantine.collect()) == [
        (2, "invalid_path"), (3, "invalid_path"), (4, "shared_meter_id_nbr"), (5, "bad_sp_id"),
        (5, "shared_meter_id_nbr")]
    assert [r.meter_id for r in clean.collect()] == [1]
