"""Calibration, stability of the champion and onset of drift against plain Python over the same rows, odd ones included."""

import datetime as dt
import math
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankwatch.operators import evaluation as ev
from rankwatch.operators import fairness, onset, review_value
from rankwatch.plans import jobs
from rankwatch.sources import tables as tb

SCORED = "run_id string, startup_id long, score double, high_traction int"


def isotonic(points):
    """Pools of neighbours that violate the order, from (score, rows, positives) in ascending order of score."""
    pools = []
    for score, rows, positives in points:
        pools.append([rows, positives, [score]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] > pools[-1][1] * pools[-2][0]:
            rows, positives, scores = pools.pop()
            pools[-1] = [pools[-1][0] + rows, pools[-1][1] + positives, pools[-1][2] + scores]
    return {s: p / n for n, p, scores in pools for s in scores}


def test_calibrated_rates_equal_pooled_neighbours(spark, data_root):
    runs = {}
    for r in jobs.calibrate_scores(spark, f"{data_root}/odd").collect():
        runs.setdefault(r["run_id"], []).append(r)
    assert runs
    for rows in runs.values():
        rows.sort(key=lambda r: r["score"])
        want = isotonic([(r["score"], r["rows"], r["positives"]) for r in rows])
        assert all(r["calibrated"] == pytest.approx(want[r["score"]], abs=1e-9) for r in rows)
        assert sum(r["rows"] * r["calibrated"] for r in rows) == pytest.approx(sum(r["positives"] for r in rows))


def test_calibration_of_rising_rates_single_scores_and_no_rows(spark):
    rows = [("a", i, s, y) for i, (s, y) in enumerate([(0.1, 0), (0.1, 0), (0.2, 0), (0.2, 1), (0.9, 1)])] + [("b", 9, 0.4, 1)]
    scored = spark.createDataFrame(rows, SCORED)
    found = {(r["run_id"], r["score"]): (r["calibrated"], r["confidence"], r["calibrated_confidence"]) for r in review_value.calibrate_scores(scored).collect()}
    assert found == {("a", 0.1): (0.0, "Very Low", "Very Low"), ("a", 0.2): (0.5, "Low", "High"), ("a", 0.9): (1.0, "Very High", "Very High"),
                     ("b", 0.4): (1.0, "Medium", "Very High")}
    assert review_value.calibrate_scores(scored.where("score > 1")).collect() == []


def resampled_brute(scored, names, startups, k, times, seed):
    """Shares and quantiles from drawing whole tables of startups."""
    rng = np.random.default_rng(seed)
    order = sorted(names, key=lambda run: (ev.model_place(names[run]), run))
    ranked = {run: sorted((r for r in scored if r[0] == run), key=lambda r: (-r[2], r[1])) for run in order}
    wins, values = Counter(), {run: [] for run in order}
    for _ in range(times):
        drawn = Counter(rng.choice(startups, len(startups)).tolist())
        best = None
        for run in order:
            head = [r[3] for r in ranked[run] for _ in range(drawn[r[1]])][:k]
            if head:
                values[run].append(sum(head) / len(head))
                if best is None or values[run][-1] > best[0]:
                    best = (values[run][-1], run)
        wins[best[1]] += 1
    return {run: (np.quantile(v, 0.025), np.quantile(v, 0.975), wins[run] / times) for run, v in values.items() if v}


def test_champion_shares_agree_with_drawing_whole_tables(spark):
    rng = np.random.default_rng(7)
    ids = list(range(400))
    truth = rng.random(400) < 0.4
    names = {"r1": "random_forest", "r2": "logistic_regression", "r3": "decision_tree"}
    scored = [(run, i, round(float(truth[i] * lift + rng.random()), 2), int(truth[i])) for run, lift in (("r1", 0.30), ("r2", 0.25)) for i in ids if run == "r1" or i % 3]
    runs = spark.createDataFrame(list(names.items()), "run_id string, model_name string")  # r3 has no usable scores
    table = spark.createDataFrame([(i,) for i in ids], "startup_id long")
    job = lambda: {r["run_id"]: tuple(r)[1:] for r in review_value.champion_stability(spark.createDataFrame(scored, SCORED), runs, table, k=30).collect()}
    found = job()
    assert found == job() and found["r3"] == ("decision_tree", None, None, None, 0.0)
    assert sum(r[-1] for r in found.values()) == pytest.approx(1)
    for run, (low, high, share) in resampled_brute(scored, names, ids, 30, 2000, 1).items():
        assert found[run][2:4] == (pytest.approx(low, abs=0.04), pytest.approx(high, abs=0.04)) and found[run][4] == pytest.approx(share, abs=0.06)


def test_champions_of_stored_runs(spark, data_root):
    d = f"{data_root}/odd"
    rows = {r["run_id"]: r for r in jobs.champion_stability(spark, d).collect()}
    for r in jobs.select_champion(spark, d).collect():
        assert rows[r["run_id"]]["precision_at_100"] == r["precision_at_100"]
        assert rows[r["run_id"]]["low"] <= r["precision_at_100"] <= rows[r["run_id"]]["high"]


def test_runs_without_usable_scores_are_listed(spark):
    scored = spark.createDataFrame([("a", i, i / 20, i % 2, "S", "L", 1) for i in range(20)], SCORED + ", sector string, location string, tier1_location int")
    runs = spark.createDataFrame([("a", "random_forest"), ("b", "logistic_regression")], "run_id string, model_name string")
    assert [(r["run_id"], r["rank"]) for r in ev.select_champion(scored, runs).orderBy("rank").collect()] == [("a", 1), ("b", 2)]
    empty = {r["metric"]: r["value"] for r in ev.model_comparison(scored, runs).where("run_id = 'b'").collect()}
    assert empty == {"accuracy": None, "precision": 0, "recall": 0, "f1": 0, "roc_auc": None, "precision_at_100": None}
    assert {(r["dimension"], r["segments"], r["passes"]) for r in fairness.fairness_by_run(scored, runs).where("run_id = 'b'").collect()} == {
        ("sector", 0, False), ("location", 0, False)}


def distance(a, b, numeric):
    p, q = Counter(a), Counter(b)
    if numeric:
        most = x = y = 0
        for value in sorted(p.keys() | q.keys()):
            x, y = x + p[value], y + q[value]
            most = max(most, abs(x / len(a) - y / len(b)))
        return most
    total = 0.0
    for level in p.keys() | q.keys():
        x, y = p[level] / len(a), q[level] / len(b)
        total += sum(z * math.log(2 * z / (x + y)) for z in (x, y) if z) / 2
    return math.sqrt(max(total, 0))


def onset_brute(rows, column):
    numeric = column in onset.NUMERIC_WATCHED
    values = [(r["ts"].astimezone(dt.timezone.utc).date(), r[column]) for r in rows if r["prediction"] is not None and r["probability"] is not None
              and r[column] is not None and not (numeric and math.isnan(r[column]))]
    cuts = []
    for day in sorted({d for d, _ in values})[:-1]:
        before, after = [v for d, v in values if d <= day], [v for d, v in values if d > day]
        far = distance(before, after, numeric)
        cuts.append((far * math.sqrt(len(before) * len(after)) / len(values), day + dt.timedelta(days=1), len(before), len(after), far))
    most = max(c[0] for c in cuts)
    return next(c[1:] for c in cuts if c[0] >= most - 1e-6)


@pytest.mark.parametrize("rows_per_bucket", [onset.ROWS_PER_BUCKET, 60])
def test_onset_equals_a_comparison_of_all_cuts(spark, data_root, rows_per_bucket):
    log = tb.read_table(spark, f"{data_root}/odd", "score_log")
    log = log.where(F.col("ts") < log.agg(F.min("ts") + F.expr("interval 60 days")).first()[0]).where("log_id % 5 = 0 OR sector IS NULL OR isnan(probability)")
    rows = log.collect()
    assert len(rows) > 100
    found = {r["column_name"]: tuple(r)[1:] for r in onset.drift_onset(log, rows_per_bucket).collect()}
    assert len(found) == 6
    for column, (day, before, after, far) in found.items():
        assert (day, before, after) == onset_brute(rows, column)[:3] and far == pytest.approx(onset_brute(rows, column)[3], abs=1e-9)


def test_onset_needs_little_memory_for_a_full_range():
    # made-up values of half a year
    n, days = onset.ROWS_PER_BUCKET, np.arange(20_000, 20_180)
    rows = pd.DataFrame({"column_name": "probability", "value": np.arange(n) / n, "level": None, "day": np.resize(days, n), "n": 1})
    compare = onset._compare({"probability": (days, np.bincount(rows["day"] - days[0]))})
    tracemalloc.start()
    try:
        assert len(compare(rows)) == len(days) - 1
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_onset_without_a_cut(spark, data_root):
    log = tb.read_table(spark, f"{data_root}/odd", "score_log")
    for few in (log.limit(0), log.where("probability IS NOT NULL AND prediction IS NOT NULL").limit(1)):
        assert [tuple(r)[1:] for r in onset.drift_onset(few).collect()] == [(None,) * 4] * 6
