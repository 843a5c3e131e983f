"""Exact, partition-independent sampling and seeded draws on rows built here."""

from rankwatch.operators import sampling as samp


def labelled(spark, n=1000, pos_every=4):
    return spark.createDataFrame([(1000 + 7 * i, int(i % pos_every == 0)) for i in range(n)],
                                 "startup_id long, high_traction int")


def test_split_sizes_and_quotas():
    assert samp.split_sizes(30000) == (4500, 4500)
    q = samp.class_quotas({0: 750, 1: 250}, 150)
    assert q == {0: 112, 1: 38} and sum(q.values()) == 150


def test_split_exact_disjoint_and_partition_independent(spark):
    df = labelled(spark)
    a = {r["startup_id"]: r["split"] for r in samp.stratified_split(df).collect()}
    b = {r["startup_id"]: r["split"] for r in samp.stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 1000
    t, v = samp.split_sizes(1000)
    counts = {s: sum(1 for x in a.values() if x == s) for s in ("train", "validation", "test")}
    assert counts == {"test": t, "validation": v, "train": 1000 - t - v}


def test_folds_balanced(spark):
    df = labelled(spark, 1003, 3)
    f = samp.stratified_folds(df).groupBy("high_traction", "fold").count().collect()
    per_class = {}
    for r in f:
        per_class.setdefault(r["high_traction"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per_class.values())
    sizes = samp.stratified_folds(df).groupBy("fold").count().collect()
    assert max(r["count"] for r in sizes) - min(r["count"] for r in sizes) <= 1


def test_sample_exact_is_seeded(spark):
    df = labelled(spark)
    a = [r["startup_id"] for r in samp.sample_exact(df, 100, 99).collect()]
    b = [r["startup_id"] for r in samp.sample_exact(df.repartition(5), 100, 99).collect()]
    assert len(set(a)) == 100 and sorted(a) == sorted(b)
    assert samp.sample_exact(df.limit(10), 100).count() == 10
