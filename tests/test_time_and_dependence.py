"""Jobs that match times, carry values, find rules and learn dependencies, on small rows that the tests make up."""

import collections
import datetime as dt
import functools
import glob
import itertools
import json
import math
import os
import random
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

import compare
from synthgrid.plans import column_rules
from synthgrid.sources import generated
from synthgrid.streaming import jobs as streams
from synthgrid.tables import MANIFEST_SCHEMA, READINGS_SCHEMA, load

T0 = dt.datetime(2026, 1, 1)


def _folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def reading(i, meter, minutes, *, batch=1, value="1.000000", unit="CUMT"):
    moment = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (i, batch, moment, "c", meter, 1, value, "RM", unit, None)


def manifest_row(batch, feed, start, end, status="committed", attempt=1):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    return (batch, attempt, feed, at(start), at(end), 1, 1, 1, status, None, at(end))


# Windows and carried values ----------------------------------------------------------------------------------------


# Rules and dependencies --------------------------------------------------------------------------------------------


def _rules_by_brute_force(rows, names):
    key = lambda row, s: tuple(row[c] for c in s)
    found = []
    for dependent in range(len(names)):
        others = [c for c in range(len(names)) if c != dependent]
        smallest = []
        for size in range(len(names)):
            for s in itertools.combinations(others, size):
                if any(set(part) <= set(s) for part in smallest):
                    continue
                if len({key(r, s) for r in rows}) == len({key(r, (*s, dependent)) for r in rows}):
                    smallest.append(s)
                    if not s or len({key(r, s) for r in rows}) < len(rows):
                        found.append((",".join(names[c] for c in s), names[dependent]))
    return sorted(found)


@pytest.mark.parametrize("sample_rows", [5, 1000])
def test_column_rules_match_brute_force(spark, monkeypatch, sample_rows):
    monkeypatch.setattr(column_rules, "SAMPLE_ROWS", sample_rows)
    choice = random.Random(sample_rows)
    rows = []
    for i in range(150):
        a, b = choice.randrange(6), choice.choice([None, "", "x", "y"])
        rows.append((i, str(a), b, str(a // 2), f"{a}{b}", "same", str(choice.randrange(40))))
    names = ["id", "a", "b", "half", "both", "same", "free"]
    table = spark.createDataFrame(rows, "id bigint, " + ", ".join(f"{c} string" for c in names[1:]))
    got = sorted(map(tuple, column_rules.column_rules(table).collect()))
    assert got == _rules_by_brute_force(rows, names)
    assert {("", "same"), ("a", "half"), ("a,b", "both"), ("both", "a")} <= set(got)
    assert column_rules.column_rules(table.limit(0)).collect() == []


def _chi_square_score(real, made):
    """How many standard deviations the two-sample statistic lies above its mean (Wilson and Hilferty's approximation)."""
    a, b = sum(real.values()), sum(made.values())
    cells, rest = [], [0, 0]
    for value in real.keys() | made.keys():
        pair = [real[value], made[value]]
        if sum(pair) * min(a, b) / (a + b) < 5:
            rest = [x + y for x, y in zip(rest, pair)]
        else:
            cells.append(pair)
    cells += [rest] if sum(rest) else []
    expected = [(sum(pair) * a / (a + b), sum(pair) * b / (a + b)) for pair in cells]
    statistic = sum((x - e) ** 2 / e for pair, es in zip(cells, expected) for x, e in zip(pair, es))
    free = len(cells) - 1
    return ((statistic / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)) if free else 0


# Streams -----------------------------------------------------------------------------------------------------------


def _waves(spark, scratch, run, waves, schema=READINGS_SCHEMA):
    """Lands each wave and runs the stream again on the same checkpoint; returns the sink's rows after each."""
    work, out = _folder(scratch, "stream"), []
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(f"{work}/in")
        run(f"{work}/in", f"{work}/out", f"{work}/checkpoint")
        out.append(sorted(map(tuple, spark.read.parquet(f"{work}/out").collect()), key=str))
    return out


def test_silence_alerts_follow_late_readings(spark, scratch):
    day, at = 24 * 60, lambda d: T0 + dt.timedelta(days=d)
    waves = [[reading(1, "a", 0), reading(2, "a", 20 * day), reading(3, "b", 0), reading(4, "b", 7 * day), reading(5, None, 1)],
             [reading(6, "a", 6 * day), reading(2, "a", 20 * day), reading(7, "b", 27 * day), reading(8, "c", None)]]
    first, second = _waves(spark, scratch, functools.partial(streams.silence_alerts_stream, spark), waves)
    assert first == sorted([("a", at(0), at(20)), ("b", at(7), None)], key=str)
    assert second == sorted([("a", at(6), at(20)), ("b", at(7), at(27))], key=str)  # a was last heard exactly a week ago


def test_bursts_join_over_late_readings(spark, scratch):
    at = lambda m: T0 + dt.timedelta(minutes=m)
    waves = [[reading(1, "a", 0), reading(2, "a", 10), reading(3, "a", 25), reading(4, "a", 30), reading(5, "b", 0)],
             [reading(6, "a", 18), reading(1, "a", 0), reading(7, "b", 11), reading(8, "b", 11)]]
    first, second = _waves(spark, scratch, functools.partial(streams.reading_bursts_stream, spark), waves)
    assert first == [("a", at(0), at(10), 2), ("a", at(25), at(30), 2)]
    assert second == [("a", at(0), at(30), 5), ("b", at(11), at(11), 2)]


def test_readings_wait_for_their_commit(spark, scratch):
    manifest = _folder(scratch, "manifest")
    logs = iter([[manifest_row(1, 1, 0, 9, "failed"), manifest_row(2, 1, 9, 18)],
                 [manifest_row(1, 1, 0, 9, attempt=2), manifest_row(2, 1, 9, 18)], [manifest_row(3, 1, 0, 9, "failed")]])

    def run(source, sink, checkpoint):
        spark.createDataFrame(next(logs), MANIFEST_SCHEMA).write.mode("append").parquet(manifest)
        streams.release_committed_stream(spark, source, manifest, sink, checkpoint)

    waves = [[reading(1, "a", 0), reading(2, "a", None, batch=2), reading(3, "a", 0, batch=3)],
             [reading(1, "a", 0), reading(2, "a", None, batch=2), reading(4, "a", 1)], [reading(5, "a", 1, batch=2), reading(4, "a", 1)]]
    assert [[r[0] for r in rows] for rows in _waves(spark, scratch, run, waves)] == [[2], [1, 2, 4], [1, 2, 4, 5]]


@pytest.mark.parametrize("job, sql", [(streams.silence_alerts_stream, streams.SILENCE_ALERTS_SQL),
                                      (streams.reading_bursts_stream, streams.READING_BURSTS_SQL)])
def test_streams_match_expected_result_sql(spark, scratch, tables_root, job, sql):
    folder, work = os.path.join(tables_root, "odd"), _folder(scratch, "stream")
    readings = load(spark, folder, "readings")
    for part in (1, 0):  # readings come out of order
        readings.where(F.pmod(F.xxhash64("reading_id"), F.lit(2)) == part).write.mode("append").parquet(f"{work}/in")
        job(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint")
    compare.assert_same_rows(spark.read.parquet(f"{work}/out"), compare.duck(folder), sql)


def test_commit_release_matches_expected_result_sql(spark, scratch, tables_root):
    folder, work = os.path.join(tables_root, "odd"), _folder(scratch, "release")
    paths = [f"{work}/{name}" for name in ("readings", "batch_manifest")]
    for path in paths:
        load(spark, folder, os.path.basename(path)).write.parquet(path)
    streams.release_committed_stream(spark, *paths, f"{work}/out", f"{work}/checkpoint")
    compare.assert_same_rows(spark.read.parquet(f"{work}/out"), compare.duck(folder), streams.COMMIT_RELEASE_SQL)


def _counted_rows(checkpoint):
    """For each part of the state and its latest version: how many rows it says it has, -1 if they were not counted."""
    parts = collections.defaultdict(dict)
    for path in glob.glob(f"{checkpoint}/state/*/*/**/*.zip", recursive=True):
        with zipfile.ZipFile(path) as stored:
            about = json.loads(stored.read("metadata").split(b"\n", 1)[1])
        parts[os.path.dirname(path)][int(os.path.basename(path).split(".")[0].split("_")[0])] = about["numKeys"]
    return [versions[max(versions)] for versions in parts.values()]


@pytest.mark.parametrize("job", ["bursts", "release"])
def test_disk_state_is_not_counted_and_counted_state_goes_on(spark, scratch, monkeypatch, job):
    counted = []
    tracking = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    manifest = _folder(scratch, "manifest")
    spark.createDataFrame([manifest_row(1, 1, 0, 9), manifest_row(1, 1, 0, 9)], MANIFEST_SCHEMA).write.parquet(manifest)

    def run(source, sink, checkpoint):
        with monkeypatch.context() as patch:
            if not counted:  # a checkpoint from when rows were counted
                patch.setitem(streams.DISK_STATE_CONF, tracking, "true")
            if job == "bursts":
                streams.reading_bursts_stream(spark, source, sink, checkpoint)
            else:
                streams.release_committed_stream(spark, source, manifest, sink, checkpoint)
        counted.append(_counted_rows(checkpoint))

    # Made-up readings: copies in both waves, and some without a meter, a time or a batch.
    waves = [[reading(1, "a", 0), reading(1, "a", 0), reading(2, "a", 20), reading(3, None, 1), reading(4, "a", None)],
             [reading(1, "a", 0), reading(5, "a", 10), reading(6, "a", 11, batch=None), reading(3, None, 1)]]
    first, second = _waves(spark, scratch, run, waves)
    if job == "bursts":
        assert first == [] and second == [("a", T0, T0 + dt.timedelta(minutes=20), 4)]
    else:
        assert [r[0] for r in first] == [1, 2, 3, 4] and [r[0] for r in second] == [1, 2, 3, 4, 5]
    assert min(counted[0]) >= 0 and set(counted[1]) == {-1}
    assert spark.conf.get(tracking, None) is None  # the session is left as it was


def test_readings_source_gives_streams_the_same_rows(spark, scratch):
    register = spark.createDataFrame([(i, f"M{i % 7}") for i in range(20)], "meter_id long, meter_id_nbr string")
    rows = generated.readings_source(spark, register, 1000, seed=5, partitions=3)
    want = sorted(map(tuple, rows.collect()))
    assert [r[0] for r in want] == list(range(1000)) and rows.rdd.getNumPartitions() >= 1
    assert sorted(map(tuple, generated.readings_source(spark, register, 400, seed=5, partitions=8).collect())) == want[:400]
    assert sorted(map(tuple, generated.readings_source(spark, register, 400, seed=6).collect())) != want[:400]
    work, steps = _folder(scratch, "source"), []

    def run(size):
        stream = generated.readings_source(spark, register, size, seed=5, stream_step=150)
        query = (stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
                 .format("parquet").option("path", f"{work}/out").start())
        query.processAllAvailable()
        steps.append(sum(p["numInputRows"] > 0 for p in query.recentProgress))
        query.stop()

    run(600)
    run(1000)  # a restart goes on where the first run stopped
    assert sorted(map(tuple, spark.read.parquet(f"{work}/out").collect())) == want
    assert steps[0] == 4
    assert generated.readings_source(spark, register.limit(0), 0, seed=1).collect() == []
    with pytest.raises(ValueError):
        generated.readings_source(spark, register.limit(0), 1, seed=1)
