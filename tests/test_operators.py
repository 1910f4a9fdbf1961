"""Row index, zip, relational helpers and hierarchy operators on small built tables."""

import pytest
from pyspark.sql import functions as F

from synthgrid.operators import hierarchy, indexing, relational, sampling


def test_row_index_matches_a_global_numbering(spark):
    # Keys in shuffled order, with repeated identical rows and nulls in the first order column.
    rows = [(None if i % 17 == 0 else (i * 7919) % 101, i) for i in range(3000)] + [(5, 42), (5, 42)]
    df = spark.createDataFrame(rows, "a int, b long").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b")]
    got = indexing.row_index(df, order, "ix", partitions=6).orderBy("ix").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert [r.ix for r in got] == list(range(len(rows)))
    assert [(r.a, r.b) for r in got] == expected


def test_surrogate_key_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("Z",), ("a",)], "v string").distinct()
    got = {r.v: r.k for r in indexing.surrogate_key(df, ["v"], "k").collect()}
    assert got == {"B": 1, "Z": 2, "a": 3, "b": 4}


def test_zip_by_position_lengths(spark):
    left = spark.createDataFrame([(i, f"m{i}") for i in range(5)], "id long, name string")
    right = spark.createDataFrame([(i, f"l{i}") for i in range(3)], "pos long, loc string")
    z = relational.zip_by_position(left, right, left_order=["id"], right_order=["pos"]).orderBy("id").collect()
    assert [(r.id, r.loc) for r in z] == [(0, "l0"), (1, "l1"), (2, "l2")]
    empty = right.limit(0)
    assert relational.zip_by_position(left, empty, left_order=["id"], right_order=["pos"]).count() == 0


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, `b.x` int, c int")
    assert relational.move_column_first(df, "b.x").columns == ["b.x", "a", "c"]
    assert relational.move_column_first(df, "a").columns == ["a", "b.x", "c"]
    with pytest.raises(ValueError):
        relational.move_column_first(df, "nope")
    assert relational.drop_columns(df, "A", "missing").columns == ["b.x", "c"]
    with pytest.raises(ValueError):
        relational.rename_columns(df, ["x", "y"])
    assert relational.constant_column(df, "a", "k").columns == ["a", "b.x", "c"]


def test_count_distinct_rows_counts_null_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    row = relational.count_distinct_rows(df).first()
    assert (row.row_count, row.distinct_rows) == (3, 2)


def test_enrich_join_exact_keys(spark):
    fact = spark.createDataFrame([(1, "X"), (2, "X "), (3, None), (4, "Y")], "id int, k string")
    dim = spark.createDataFrame([("X", "a"), ("Y", "b"), ("Y", "c")], "key string, attr string")
    out = relational.enrich_join(fact, dim, "k", "key", drop=("k",)).collect()
    assert sorted((r.id, r.attr) for r in out) == [(1, "a"), (4, "b"), (4, "c")]


def test_sample_foreign_key_weights_and_empty_pool(spark):
    pool = spark.createDataFrame([("x",), ("x",), ("y",)], "v string")
    rows = spark.range(30000).withColumnRenamed("id", "k")
    drawn = sampling.sample_foreign_key(rows, pool, "v", "d", key="k", seed=3)
    counts = {r.d: r["count"] for r in drawn.groupBy("d").count().collect()}
    assert abs(counts["x"] - 20000) < 5 * (30000 * (2 / 9)) ** 0.5
    with pytest.raises(ValueError):
        sampling.sample_foreign_key(rows, pool.limit(0), "v", "d", key="k", seed=3)


def _declarations(spark):
    # Invented two-branch geography: postcode P1 is declared twice (the later list wins),
    # one city lists a postcode twice, and premise R9 sits under two postcodes.
    decl = [
        (0, 0, "", ["A", "B"]),
        (1, 1, "A", ["A"]), (2, 1, "B", ["B"]),
        (3, 2, "A", ["C1", "C2"]), (4, 2, "B", ["C3"]),
        (5, 3, "C1", ["P1"]), (6, 3, "C2", ["P2", "P2"]), (7, 3, "C3", ["P3"]),
        (8, 4, "P1", ["R0"]), (9, 4, "P2", ["R2"]), (10, 4, "P3", ["R3"]), (11, 4, "P1", ["R9"]),
        (12, 4, "P2x", ["R9"]),
        (13, 5, "R0", ["L0"]), (14, 5, "R9", ["L1", "L2"]), (15, 5, "R2", ["L3"]), (16, 5, "R3", ["L4", "L1"]),
    ]
    return spark.createDataFrame(decl, "decl_order int, level int, parent string, children array<string>")


def test_hierarchy_paths_and_probabilities(spark):
    paths = hierarchy.hierarchy_paths(_declarations(spark)).collect()
    got = {tuple(r[c] for c in ["city", "postcode", "premise_id", "loc_id"]): r.probability for r in paths}
    assert got == pytest.approx({
        ("C1", "P1", "R9", "L1"): 0.5 * 0.5 * 0.5, ("C1", "P1", "R9", "L2"): 0.5 * 0.5 * 0.5,
        ("C2", "P2", "R2", "L3"): 0.5 * 0.5,
        ("C3", "P3", "R3", "L4"): 0.5 * 0.5, ("C3", "P3", "R3", "L1"): 0.5 * 0.5,
    })
    assert sum(got.values()) == pytest.approx(1.0)


def test_hierarchy_checks(spark):
    decl = _declarations(spark)
    status = {r.decl_order: r.status for r in hierarchy.unreachable_declarations(decl).collect()}
    assert status == {8: "superseded", 12: "unreachable", 13: "unreachable"}
    issues = {(r.level, r.node, r.issue) for r in hierarchy.hierarchy_validation(decl).collect()}
    assert (3, "P2", "repeated_child") in issues
    assert (5, "L1", "shared_child") in issues


def test_sample_hierarchy_valid_paths_and_dead_end(spark):
    decl = _declarations(spark)
    edges = hierarchy.hierarchy_edges(decl)
    drawn = hierarchy.sample_hierarchy(spark.range(2000).withColumnRenamed("id", "k"), edges, key="k", seed=1)
    valid = {tuple(r[c] for c in ["region", "district", "city", "postcode", "premise_id", "loc_id"])
             for r in hierarchy.hierarchy_paths(decl).collect()}
    got = drawn.collect()
    assert len(got) == 2000
    assert all(tuple(r[c] for c in ["region", "district", "city", "postcode", "premise_id", "loc_id"]) in valid
               for r in got)
    broken = decl.where(F.col("decl_order") != 15)
    with pytest.raises(Exception):
        hierarchy.sample_hierarchy(spark.range(200).withColumnRenamed("id", "k"),
                                   hierarchy.hierarchy_edges(broken), key="k", seed=1).collect()


def test_enrich_join_with_a_hot_key(spark):
    # One key holds a third of the fact rows; another has no dimension row; some keys are null.
    fact = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 7 == 0, F.lit("LONE"))
        .when(F.col("id") % 11 != 0, F.lit("k1")).alias("k"))
    dim = spark.createDataFrame([("HOT", 1), ("HOT", 2), ("k1", 3), (None, 5)], "key string, v int")
    got = relational.enrich_join(fact, dim, "k", "key").groupBy("k", "v").count().collect()
    singles = sum(1 for i in range(3000) if i % 3 and i % 7 and i % 11)
    assert sorted(map(tuple, got)) == [("HOT", 1, 1000), ("HOT", 2, 1000), ("k1", 3, singles)]


def test_row_index_with_many_partitions(spark):
    df = spark.range(500).select(((F.col("id") * 37) % 500).alias("k"))
    got = indexing.row_index(df, ["k"], "ix", partitions=9).orderBy("ix").collect()
    assert [(r.ix, r.k) for r in got] == [(i, i) for i in range(500)]


def test_prefix_surrogate_key_matches_the_general_one(spark):
    from synthgrid.functions import draws

    ids = spark.range(5000).select(draws.draw_string(4, "id", F.col("id"), 12).alias("v")).distinct()
    a = {r.v: r.k for r in indexing.surrogate_key_by_prefix(ids, "v", "k").collect()}
    b = {r.v: r.k for r in indexing.surrogate_key(ids, ["v"], "k").collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))
