"""Model invariants and stream behaviour on the smallest tables: probabilities in [0, 1],
exact validation size, importances summing to one, a reloaded model scoring the same, a stream
that adds nothing on restart, and the live-precision stream equal to its batch form."""

import math
import random

from pyspark.ml.linalg import Vectors

from conftest import same_rows
from rankwatch.operators import monitoring as mon
from rankwatch.operators.sampling import split_sizes
from rankwatch.plans import jobs, training
from rankwatch.sources import tables as tb


def test_forest_scores_validation_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    n = tb.load_startups(spark, d).count()
    t, v = split_sizes(n)
    out = jobs.train_forest(spark, d)
    rows = out.collect()
    assert len(rows) == v
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == int(r["probability"] >= 0.5) for r in rows)


def test_rows_keep_their_place_in_trees_that_stay_the_same(spark):
    draw = random.Random(5)
    rows = [(float(draw.random() < 0.4), 1.0, Vectors.dense([draw.random() for _ in range(4)])) for _ in range(400)]
    train = spark.createDataFrame(rows, [training.TARGET, training.WEIGHT, training.FEATURES])
    for estimator in (training.tree(6, 5, "gini"), training.forest(n_trees=4, min_leaf=5)):
        assert estimator.getCacheNodeIds()
        kept, walked = (e.fit(train).toDebugString.split("\n", 1)[1] for e in (estimator, estimator.copy().setCacheNodeIds(False)))
        assert kept == walked


def test_metrics_by_split_agree_with_validation_scores(spark, data_root):
    from rankwatch.operators import evaluation as ev
    from pyspark.sql import functions as F
    d = f"{data_root}/sf0.001"
    rows = {r["split"]: r for r in jobs.metrics_by_split(spark, d).collect()}
    assert set(rows) == {"train", "validation"}
    for r in rows.values():
        assert all(r[c] is None or 0.0 <= r[c] <= 1.0 for c in
                   ["precision_at_100", "roc_auc", "f1", "accuracy", "precision", "recall"])
    scored = jobs.train_forest(spark, d).select("startup_id", "high_traction", F.col("probability").alias("score"))
    assert math.isclose(rows["validation"]["roc_auc"], ev.roc_auc(scored).first()["roc_auc"], abs_tol=1e-12)


def test_importances_and_coefficients(spark, data_root):
    d = f"{data_root}/sf0.001"
    imp = jobs.feature_importance(spark, d).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9 and all(r["importance"] >= 0 for r in imp)
    coef = jobs.top_coefficients(spark, d).collect()
    mags = [abs(r["coefficient"]) for r in coef]
    assert len(coef) == 10 and mags == sorted(mags, reverse=True)


def test_score_stream_restart_adds_nothing(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = jobs.score_stream(spark, d).select("request_id", "probability").collect()
    second = jobs.score_stream(spark, d).select("request_id", "probability").collect()
    assert sorted(first) == sorted(second) and len(first) > 0
    batch = jobs.batch_scoring(spark, d).select("request_id", "probability").collect()
    assert sorted(first) == sorted(batch)


def test_monitor_stream_equals_batch(spark, data_root):
    d = f"{data_root}/sf0.001"
    streamed = jobs.monitor_stream(spark, d).collect()
    batch = mon.live_segment_precision(tb.read_table(spark, d, "score_log")).collect()
    assert same_rows(streamed, batch)
    again = jobs.monitor_stream(spark, d).collect()
    assert same_rows(again, batch)


def test_tracked_runs_are_numbered(spark, data_root):
    d = f"{data_root}/sf0.001"
    runs = jobs.experiment_tracking(spark, d).collect()
    assert sorted(r["model_name"] for r in runs) == ["decision_tree", "logistic_regression", "random_forest"]
    assert sum(r["best"] for r in runs) == 1 and all(r["fit_seconds"] > 0 for r in runs)
    assert all(r["version"] >= 1 for r in runs)
    assert all(r["val_roc_auc"] is None or 0 <= r["val_roc_auc"] <= 1 for r in runs)
    assert not any(isinstance(r["val_f1"], float) and math.isnan(r["val_f1"]) for r in runs)


def test_changed_data_is_trained_on_anew(spark, data_root):
    from pyspark.sql import functions as F
    from rankwatch.plans import modeling
    table = tb.load_startups(spark, f"{data_root}/sf0.001")
    more = table.unionByName(table.withColumn("startup_id", F.col("startup_id") + 10_000_000))
    first, second = (modeling.prepared_for(spark, t, "one name").sizes for t in (table, more))
    assert second["train"] == 2 * first["train"]


def test_split_limit_and_leaf_limit_are_separate(spark, data_root):
    """With 100 rows to split and 10 a leaf, a leaf may hold 10 to 49 rows, and no smaller node is split."""
    from pyspark.sql import functions as F

    from rankwatch.plans import training as tr
    train = tr.prepare(tb.load_startups(spark, f"{data_root}/sf0.01")).train
    model = tr.split_limited_tree(train, 10, 100, 10, "gini")
    tree = model.stages[0]
    scores = tr.leaf_probabilities(tree, 100)
    assert len(set(tr.leaf_probabilities(tree, 1))) > len(set(scores)) > 1
    rows = model.transform(train).groupBy("p1").agg(F.count("*").alias("n"), F.avg("label_value").alias("rate")).collect()
    assert {r["p1"] for r in rows} == set(scores)
    assert min(r["n"] for r in rows) >= 10 and any(r["n"] < 50 for r in rows)


def test_every_grid_setting_is_ranked(spark, data_root):
    rows = jobs.tune_tree_grid_search(spark, f"{data_root}/sf0.001").collect()
    assert len({tuple(r)[:4] for r in rows}) == len(rows) == 72
    assert min(r["rank"] for r in rows) == 1 and all(0 <= r["mean_cv_auc"] <= 1 for r in rows)


def test_grid_search_reads_every_tree_once(spark, data_root, monkeypatch):
    """All settings are cut from 30 fitted trees; each has its nodes read in one go, however many settings share it."""
    from rankwatch.plans import modeling
    from rankwatch.plans import training as tr
    read, found = tr.tree_nodes, []
    monkeypatch.setattr(tr, "tree_nodes", lambda model: found.append(read(model)) or found[-1])
    ranked, _ = modeling._grid_search(tr.prepare(tb.load_startups(spark, f"{data_root}/sf0.001")), 8)
    assert len(ranked) == 72 and len(found) == 30
    assert all([n["id"] for n in nodes] == list(range(len(nodes))) for nodes in found)


def test_training_tasks_follow_the_rows_not_the_session(spark, data_root):
    """The forest's bootstrap depends on the tasks, so a session setting must not change their number."""
    from rankwatch.plans import training as tr
    table, before = tb.load_startups(spark, f"{data_root}/sf0.001"), spark.conf.get("spark.sql.shuffle.partitions")
    tasks = set()
    try:
        for setting in ("5", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", setting)
            tasks.add(tr.prepare(table).train.rdd.getNumPartitions())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks == {tr.LEAST_TASKS}


def test_quality_scores_every_row_once(spark):
    """Six metrics of made-up rows, whose probability counts how often it is computed."""
    from pyspark.sql import functions as F

    from rankwatch.plans import training as tr
    computed = spark.sparkContext.accumulator(0)

    def probability(i):
        computed.add(1)
        return i / 200

    rows = spark.range(200).select(F.col("id").alias("startup_id"), (F.col("id") % 2).cast("int").alias("high_traction"),
                                   F.udf(probability, "double")("id").alias("probability"))
    assert tr.quality(rows)["precision_at_100"] == 0.5 and computed.value == 200


def test_a_saved_run_scores_like_the_session(spark, data_root):
    import pytest

    from rankwatch.plans import modeling
    d = f"{data_root}/sf0.001"
    rows = jobs.model_load(spark, d).collect()
    assert len(rows) == split_sizes(tb.load_startups(spark, d).count())[1] and len({r["run_id"] for r in rows}) == 1
    assert all(r["session_probability"] == r["loaded_probability"] and r["prediction"] == (r["loaded_probability"] >= 0.5) for r in rows)
    with pytest.raises(LookupError):
        modeling.load_run(spark, jobs._runs_path(spark), "0" * 32)


def test_an_unchanged_run_is_recorded_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    ids = {jobs.train_production_model(spark, d).first()["run_id"] for _ in range(2)}
    runs = spark.read.parquet(jobs._runs_path(spark)).where(f"run_id = '{ids.pop()}'")
    assert not ids and runs.count() == 1 and "f1_score" in {m["key"] for m in runs.first()["metrics"]}


def test_tracked_versions_follow_the_order_of_the_runs(spark, data_root):
    d = f"{data_root}/sf0.001"
    first, second = ({r["model_name"]: r["version"] for r in jobs.experiment_tracking(spark, d).collect()} for _ in range(2))
    assert all(second[name] == version + 1 for name, version in first.items())


def test_one_deep_tree_holds_the_shallow_ones(spark, data_root):
    from pyspark.sql import functions as F

    from rankwatch.plans import training as tr
    train = tr.prepare(tb.load_startups(spark, f"{data_root}/sf0.01")).train
    model = tr.tree(15, 10, "entropy").fit(train).setLeafCol("leaf")
    rows = model.transform(train).groupBy("leaf").agg(F.count("*").alias("n"), F.sum("label_value").alias("pos")).collect()
    for depth, split in ((5, 20), (7, 100), (15, 20)):
        scores, nodes = tr.leaf_probabilities(model, split, depth), {}
        for r in rows:
            nodes.setdefault(scores[int(r["leaf"])], []).append(r["n"])
        assert len(nodes) <= 2 ** depth and min(map(sum, nodes.values())) >= 10
    assert len(set(tr.leaf_probabilities(model, 20, 5))) < len(set(tr.leaf_probabilities(model, 20, 15)))


def test_the_best_setting_is_no_worse_than_the_fixed_tree(spark, data_root):
    rows = {r["model"]: r for r in jobs.grid_search_refit(spark, f"{data_root}/sf0.001").collect()}
    assert rows["tuned_decision_tree"]["mean_cv_auc"] >= rows["decision_tree"]["mean_cv_auc"]
    assert tuple(rows["decision_tree"])[1:5] == (10, 50, 20, "gini")
    assert all(0 <= v <= 1 for r in rows.values() for v in tuple(r)[5:])


def test_the_fixed_tree_keeps_its_leaf_limit(spark, data_root):
    from rankwatch.plans import training as tr
    train = tr.prepare(tb.load_startups(spark, f"{data_root}/sf0.01")).train
    tree = tr.split_limited_tree(train, **tr.TREE)
    sizes = [r["count"] for r in tree.transform(train).groupBy("leaf").count().collect()]
    assert 20 <= min(sizes) < 25
