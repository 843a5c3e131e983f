"""Jobs around the scoring service against plain Python over the same rows, odd ones included."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankwatch.operators import fairness
from rankwatch.plans import jobs
from rankwatch.sources import tables as tb

CATEGORY = [*tb.CATEGORY_COLUMNS, "has_customers", "tier1_location", "hot_sector"]


def present(rows, name):
    return [r[name] for r in rows if r[name] is not None and not (isinstance(r[name], float) and not math.isfinite(r[name]))]


def distance(a, b, category):
    if not a or not b:
        return None
    if category:
        p, q = Counter(a), Counter(b)
        total = 0.0
        for level in p.keys() | q.keys():
            x, y = p[level] / len(a), q[level] / len(b)
            total += sum(z * math.log(2 * z / (x + y)) for z in (x, y) if z) / 2
        return math.sqrt(max(total, 0))
    p, q = Counter(a), Counter(b)
    most = x = y = 0
    for value in sorted(p.keys() | q.keys()):
        x, y = x + p[value], y + q[value]
        most = max(most, abs(x / len(a) - y / len(b)))
    return most


def test_a_batch_of_scores_grows_the_log(spark, data_root):
    d = f"{data_root}/odd"
    log = tb.read_table(spark, d, "score_log")
    grown = jobs.log_append(spark, d)
    assert grown.schema == log.schema and log.exceptAll(grown).count() == 0
    batch = grown.exceptAll(log).collect()
    runs = {r["run_id"]: r for r in tb.load_model_runs(spark, d).collect()}
    scores = [r for r in tb.load_model_scores(spark, d).collect() if r["run_id"] in runs and runs[r["run_id"]]["model_name"] == "random_forest"]
    run = max({r["run_id"] for r in scores}, key=lambda i: (runs[i]["started_at"], i))
    startups = {r["startup_id"]: r for r in tb.read_table(spark, d, "startups").collect()}
    used = Counter((r["startup_id"], r["score"]) for r in scores if r["run_id"] == run and r["score"] is not None and not math.isnan(r["score"]) and r["startup_id"] in startups)
    assert Counter((r["startup_id"], r["probability"]) for r in batch) == used
    assert len({r["log_id"] for r in batch}) == len(batch) and not {r["log_id"] for r in batch} & {r["log_id"] for r in log.select("log_id").collect()}
    for r in batch:
        s = startups[r["startup_id"]]
        funding = s["initial_funding_amount"]
        assert r["sector"] == ("SaaS" if s["sector"] is None else s["sector"]) and r["team_size"] == (8 if s["team_size"] is None else s["team_size"])
        assert r["initial_funding"] == (funding if funding is not None and math.isfinite(funding) else 500000.0)
        assert r["prediction"] == (r["probability"] >= 0.5) and r["model_version"] == run and r["high_traction"] == s["high_traction"]


def test_review_list_follows_the_audit(spark):
    segments = spark.createDataFrame([("sector", "low", True, 0.2), ("sector", "high", True, 0.5), ("sector", "tiny", False, None), ("location", "edge", True, 0.3)],
                                     "dimension string, segment string, sufficient boolean, precision_at_k double")
    listed = spark.createDataFrame([("sector", "high", True), ("sector", "tiny", True), ("location", "gone", False), ("location", "gone", False)],
                                   "dimension string, level string, active boolean")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in fairness.refreshed_segments(segments, listed).collect()}
    assert rows == {("sector", "low"): (0.2, False, True), ("sector", "high"): (0.5, True, False), ("sector", "tiny"): (None, True, True),
                    ("location", "gone"): (None, False, False)}


def test_review_list_is_written_for_scoring(spark, data_root):
    rows = jobs.refresh_review_segments(spark, f"{data_root}/odd").collect()
    assert rows and len({(r["dimension"], r["level"]) for r in rows}) == len(rows)
    assert all(r["active"] == (r["precision_at_100"] < 0.3) for r in rows if r["precision_at_100"] is not None)


def test_quality_report_lists_every_check_and_the_verdict(spark, data_root):
    from rankwatch.operators import quality
    table = tb.read_table(spark, f"{data_root}/odd", "startups")
    rows = {r["check"]: r["passed"] for r in quality.quality_report(table).collect()}
    assert list(rows) == [*quality.REPORT_CHECKS, "overall"] and rows["overall"] == all(rows[c] for c in quality.REPORT_CHECKS)
    found = {r["check"]: r for r in quality.check_completeness(table).collect()}
    own = table.collect()
    missing = lambda c: len(own) - len(present(own, c))
    assert found["no_missing_critical"]["observed"] == sum(map(missing, quality.CRITICAL_COLUMNS))
    assert found["missing_values_controlled"]["observed"] == pytest.approx(max(missing(c) for c in table.columns if c not in quality.CRITICAL_COLUMNS) / len(own))


def test_one_cohort_alone_does_not_pass(spark):
    rows = [(i, 0.9, 1, "A", "B", 1) for i in range(20)]
    scored = spark.createDataFrame(rows, "startup_id long, score double, high_traction int, sector string, location string, tier1_location int")
    found = {r["dimension"]: r for r in fairness.fairness_audit(scored)[0].collect()}
    assert (found["tier_cohort"]["passes_floor"], found["tier_cohort"]["passes_variance"]) == (False, False)


def test_the_log_keeps_infinite_values(spark, data_root, tmp_path):
    log = tb.read_table(spark, f"{data_root}/odd", "score_log").limit(3)
    odd = log.withColumn("initial_funding", F.lit(float("inf"))).withColumn("probability", F.lit(float("nan")))
    odd.write.parquet(str(tmp_path / "score_log.parquet"))
    assert {(r["initial_funding"], r["probability"]) for r in tb.load_score_log(spark, str(tmp_path)).collect()} == {(math.inf, None)}
