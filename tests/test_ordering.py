"""Distributed ranking helpers against brute force on small rows built here, including a hot
group holding most rows, ties and NULLs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwatch.operators import ordering
from rankwatch.operators.ordering import exact_medians, running_sums, top_k, top_k_per_group, with_bucket


def test_running_sums_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, float(rnd.randint(0, 50)), rnd.randint(1, 5)) for g in ["hot"] * 400 + ["a"] * 30 + ["b"] * 3
            for _ in [0]]
    keyed = {}
    for g, v, c in rows:
        keyed[(g, v)] = keyed.get((g, v), 0) + c
    df = spark.createDataFrame([(g, v, c) for (g, v), c in keyed.items()], "g string, v double, c long")
    out = {(r["g"], r["v"]): r["c_before"] for r in running_sums(df, ["v"], ["c"], partition_cols=["g"], buckets=8, rows_per_bucket=10).collect()}
    for (g, v), _ in keyed.items():
        expect = sum(c for (g2, v2), c in keyed.items() if g2 == g and v2 < v)
        assert out[(g, v)] == expect


def test_running_sums_without_groups_and_empty(spark):
    df = spark.createDataFrame([(float(i % 7), 1) for i in range(50)], "v double, c int").groupBy("v").agg(F.sum("c").alias("c"))
    got = sorted((r["v"], r["c_before"]) for r in running_sums(df, ["v"], ["c"], buckets=4, rows_per_bucket=2).collect())
    acc, expect = 0, []
    for v, c in sorted((r["v"], r["c"]) for r in df.collect()):
        expect.append((v, acc))
        acc += c
    assert got == expect
    empty = df.where("v < 0")
    assert running_sums(empty, ["v"], ["c"]).count() == 0


def test_more_buckets_than_first_asked_for_and_a_null_group(spark):
    df = spark.createDataFrame([(g, float(i), 1) for g in ("a", None) for i in range(300)], "g string, v double, c long")
    sizes = with_bucket(df, F.col("v"), ["g"], buckets=4, rows_per_bucket=20)[0].groupBy("g", "_bucket").count().collect()
    assert len(sizes) == 30 and max(r["count"] for r in sizes) <= 25
    sums = running_sums(df, ["v"], ["c"], ["g"], buckets=4, rows_per_bucket=20).collect()
    assert len(sums) == 600 and all(r["c_before"] == r["v"] for r in sums)
    assert {r["g"]: r["median"] for r in exact_medians(df, "v", ["g"]).collect()} == {"a": 149.5, None: 149.5}


def test_top_k_per_group_hot_group_and_ties(spark):
    rows = [("hot", i, float(i % 5)) for i in range(1000)] + [("small", i, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, s double")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("id")], 10, salt_key=F.col("id"), salts=8)
    res = {(r["g"], r["rank"]): r["id"] for r in got.collect()}
    hot = sorted(rows[:1000], key=lambda r: (-r[2], r[1]))[:10]
    assert [res[("hot", i + 1)] for i in range(10)] == [r[1] for r in hot]
    assert sorted(v for (g, _), v in res.items() if g == "small") == [0, 1, 2]


def test_top_k_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(5)], "id long, s double")
    out = top_k(df, [F.col("s").desc(), F.col("id")], 100).collect()
    assert [r["id"] for r in out] == [4, 3, 2, 1, 0]
    assert [r["rank"] for r in out] == [1, 2, 3, 4, 5]


def test_exact_medians_even_odd_nulls(spark):
    rows = [("odd", float(v)) for v in [5, 1, 3]] + [("even", float(v)) for v in [1, 2, 3, 4]] + \
           [("dup", 2.0)] * 500 + [("dup", 9.0)] * 3 + [("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for per_bucket in (1, 1_000_000):
        got = {r["g"]: r["median"] for r in exact_medians(df, "v", ["g"], rows_per_bucket=per_bucket).collect()}
        assert got == {"odd": 3.0, "even": 2.5, "dup": 2.0}
    vals = [float(x) for x in np.random.default_rng(1).normal(size=101)]
    one = spark.createDataFrame([(v,) for v in vals], "v double")
    assert abs(exact_medians(one, "v", rows_per_bucket=7).first()["median"] - float(np.median(vals))) < 1e-12


def test_medians_of_many_groups_need_no_cut_points(spark):
    df = spark.range(200_000).select((F.col("id") % 100_000).alias("g"), F.col("id").cast("double").alias("v"))
    bad = exact_medians(df, "v", ["g"]).where(F.col("median") != F.col("g") + 50_000)
    assert bad.count() == 0 and exact_medians(df, "v", ["g"]).count() == 100_000


@pytest.mark.parametrize("few", [5, 100_000])
def test_kth_row_equals_a_sort(spark, monkeypatch, few):
    monkeypatch.setattr(ordering, "SORTED_ROWS", few)
    monkeypatch.setattr(ordering, "BINS", 7)
    rnd = random.Random(3)
    rows = [(rnd.choice([5, 5, 5, -9, rnd.randrange(10**12)]), rnd.randrange(4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "a long, b long")
    assert [ordering.kth_row(df, ["a", "b"], k) for k in (1, 57, 200, 399, 400)] == [sorted(rows)[k - 1] for k in (1, 57, 200, 399, 400)]
    with pytest.raises(ValueError):
        ordering.kth_row(df, ["a", "b"], 401)


@pytest.mark.parametrize("small", [0, 1000])
def test_join_per_value_splits_frequent_values(spark, monkeypatch, small):
    monkeypatch.setattr(ordering, "BROADCAST_ROWS", small)
    df = spark.createDataFrame([(i, 1.0 if i % 3 else float(i)) for i in range(3000)] + [(-1, None)], "id long, v double")
    values = df.where("v is not null").groupBy("v").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    found = {r.id: r.top for r in ordering.join_per_value(df, values, "v", "n").collect()}
    assert found == {i: 2999 if i % 3 else i for i in range(3000)} | {-1: None}
