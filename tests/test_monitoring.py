"""Log windows, drift statistics and service bands on small logs built here, including copies
that straddle the window cut and an odd row count."""

import datetime as dt

from pyspark.sql import functions as F

from rankwatch.functions import stats
from rankwatch.functions.columns import confidence_band, decision
from rankwatch.operators import monitoring as mon
from rankwatch.sources.tables import SCORE_LOG_SCHEMA


def log(spark, rows):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    full = [(lid, t0 + dt.timedelta(minutes=m), None, sec, "NYC", "Seed", 5, 1000.0 * m, pred, prob, False, 1, "v1")
            for lid, m, sec, pred, prob in rows]
    return spark.createDataFrame(full, SCORE_LOG_SCHEMA)


def test_windows_split_copies_at_the_cut(spark):
    rows = [(1, 1, "A", 1, 0.9), (2, 2, "A", 0, 0.1), (3, 3, "B", 1, 0.8), (3, 3, "B", 1, 0.8), (3, 3, "B", 1, 0.8),
            (4, 4, "B", 0, 0.2), (5, 5, "B", None, None)]
    w = mon.log_time_windows(log(spark, rows)).collect()
    assert len(w) == 6
    base = sorted(r["log_id"] for r in w if r["window"] == "baseline")
    assert base == [1, 2, 3]
    d = mon.prediction_drift(log(spark, rows)).first()
    assert (d["baseline_rows"], d["current_rows"]) == (3, 3)
    assert abs(d["baseline_positive_rate"] - 2 / 3) < 1e-12 and abs(d["current_positive_rate"] - 2 / 3) < 1e-12


def test_identical_windows_do_not_drift(spark):
    rows = [(i, i, "A" if i % 2 else "B", i % 2, 0.1 * (i % 10)) for i in range(100)]
    rows += [(100 + i, 100 + i, "A" if i % 2 else "B", i % 2, 0.1 * (i % 10)) for i in range(100)]
    lg = log(spark, rows)
    ks = {r["column_name"]: r for r in mon.ks_drift(lg).collect()}
    assert ks["probability"]["statistic"] == 0.0 and ks["probability"]["p_value"] == 1.0
    js = {r["column_name"]: r["distance"] for r in mon.js_drift(lg).collect()}
    assert js["sector"] < 1e-9
    rep = mon.drift_report(lg).collect()
    assert len(rep) == 6 and not rep[0]["dataset_drifted"]


def test_tail_probabilities():
    assert abs(stats.chi2_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(stats.chi2_sf(5.991464547107979, 2) - 0.05) < 1e-9
    assert abs(stats.kolmogorov_sf(1.3580986393225505) - 0.05) < 1e-6
    assert abs(stats.kolmogorov_sf(0.5) - 0.9639452436648751) < 1e-9
    assert abs(stats.normal_two_sided(1.959963984540054) - 0.05) < 1e-12


def test_bands_at_boundaries(spark):
    probs = [0.15, 0.30, 0.50, 0.70, 0.49996, 0.1499]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    out = [(r["b"], r["d"], r["r"]) for r in df.select(confidence_band(F.col("p")).alias("b"), decision(F.col("p")).alias("d"),
                                                       F.round("p", 4).alias("r")).collect()]
    assert out == [("Low", 0, 0.15), ("Medium", 0, 0.3), ("High", 1, 0.5), ("Very High", 1, 0.7),
                   ("Medium", 0, 0.5), ("Very Low", 0, 0.1499)]


def test_live_segments_skip_small_and_no_positive(spark):
    rows = [(i, i, "A", 1 if i < 4 else 0, 0.5) for i in range(10)] + [(20 + i, 20 + i, "S", 1, 0.9) for i in range(4)]
    out = {(r["dimension"], r["segment"]): r for r in mon.live_segment_precision(log(spark, rows)).collect()}
    assert ("sector", "S") not in out and out[("sector", "A")]["predicted_positive"] == 4


def test_empty_windows_give_null_statistics(spark):
    rows = [(i, i, "A" if i % 2 else "B", i % 2, 0.1 * (i % 10)) for i in range(40)]
    half = F.when(F.col("log_id") >= 20, F.col("initial_funding"))
    for lg in (log(spark, rows).withColumn("initial_funding", half), log(spark, rows).where("false")):
        for drift, value in ((mon.ks_drift, "statistic"), (mon.wasserstein_drift, "distance"), (mon.chi_square_drift, "statistic"), (mon.js_drift, "distance")):
            found = {r["column_name"]: r[value] for r in drift(lg).collect()}
            assert found.get("initial_funding") is None
        assert mon.drift_report(lg).count() > 0


def test_a_column_without_values_is_a_category(spark):
    rows = [(i, i, "A" if i % 2 else "B", i % 2, 0.1 * (i % 10)) for i in range(40)]
    for n, test in ((40, "chi_square"), (3000, "jensen_shannon")):
        many = [(i, i, *rows[i % 40][2:]) for i in range(n)]
        report = {r["column_name"]: r for r in mon.drift_report(log(spark, many).withColumn("team_size", F.lit(None).cast("int"))).collect()}
        assert (report["team_size"]["test"], report["team_size"]["statistic"], report["team_size"]["drifted"]) == (test, None, None)
        assert report["probability"]["test"] == ("ks" if n == 40 else "wasserstein")


def test_one_instant_and_one_repeated_call_fill_the_log(spark):
    rows = [(7, 5, "A", 1, 0.9)] * 9 + [(i, 5, "B", 0, 0.1) for i in (3, 9)]
    lg = log(spark, rows)
    windows = [(r["log_id"], r["window"]) for r in mon.log_time_windows(lg).collect()]
    assert sorted(windows) == [(3, "baseline")] + [(7, "baseline")] * 4 + [(7, "current")] * 5 + [(9, "current")]
    d = mon.prediction_drift(lg).first()
    assert (d["baseline_positive_rate"], d["current_positive_rate"]) == (4 / 5, 5 / 6)
