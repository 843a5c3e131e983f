"""Ranking metrics on small scored tables built here: ties across the cut, fewer rows than K,
empty input, one class only, and the exact AUC against all pairs."""

import itertools

from pyspark.sql import functions as F

from rankwatch.operators import evaluation as ev

SCHEMA = "run_id string, startup_id long, score double, high_traction int, sector string, location string, tier1_location int"


def scored(spark, rows):
    return spark.createDataFrame([("r", i, s, y, "A", "X", 1) for i, s, y in rows], SCHEMA)


def test_precision_at_k_ties_cut_by_id(spark):
    rows = [(1, 0.9, 1), (2, 0.5, 0), (3, 0.5, 1), (4, 0.5, 1), (5, 0.1, 0)]
    r = ev.precision_at_k(scored(spark, rows), 2).first()
    assert (r["k_used"], r["positives"], r["precision_at_k"]) == (2, 1, 0.5)


def test_precision_at_k_small_and_empty(spark):
    r = ev.precision_at_k(scored(spark, [(1, 0.2, 1), (2, 0.1, 0)]), 100).first()
    assert (r["k_used"], r["precision_at_k"]) == (2, 0.5)
    e = ev.precision_at_k(scored(spark, [(1, 0.2, 1)]).where("score < 0"), 100).first()
    assert e["k_used"] == 0 and e["precision_at_k"] is None


def brute_auc(rows):
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y != 1]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_roc_auc_matches_all_pairs_and_negation(spark):
    rows = [(i, round((i * 37 % 11) / 10, 1), int(i % 3 == 0)) for i in range(60)]
    df = scored(spark, rows)
    auc = ev.roc_auc(df).first()["roc_auc"]
    assert abs(auc - brute_auc(rows)) < 1e-12
    neg = ev.roc_auc(df.withColumn("score", -F.col("score"))).first()["roc_auc"]
    assert abs(neg - (1 - auc)) < 1e-12


def test_roc_auc_one_class(spark):
    r = ev.roc_auc(scored(spark, [(1, 0.3, 1), (2, 0.2, 1)])).first()
    assert r["roc_auc"] is None and r["negatives"] == 0


def test_roc_curve_ends_and_drops_collinear(spark):
    rows = [(1, 0.9, 1), (2, 0.8, 1), (3, 0.7, 1), (4, 0.6, 0), (5, 0.5, 0)]
    pts = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in ev.roc_curve(scored(spark, rows)).collect())
    assert pts[0] == (0, float("inf"), 0.0, 0.0)
    assert [p[1] for p in pts[1:]] == [0.9, 0.7, 0.5]
    assert pts[-1][2:] == (1.0, 1.0)
    assert ev.roc_curve(scored(spark, [(1, 0.3, 1)])).count() == 0


def test_threshold_sweep_rows(spark):
    rows = [(i, i / 100, int(i % 2 == 0)) for i in range(1, 100)]
    out = {round(r["threshold"], 2): r for r in ev.threshold_sweep(scored(spark, rows), 10).collect()}
    assert len(out) == 80 and out[0.1]["best"] and not out[0.11]["best"]
    assert out[0.95 if 0.95 in out else 0.89]["selected"] == 10
