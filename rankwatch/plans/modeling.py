"""Training jobs: per-family fits scored on validation rows, coefficients and importances, the
production forest with its saved artifacts, the four-model comparison, the cross-validated
tree grid, tracked experiment runs and the initial exploration.

Fitted preparations and models are kept for the life of the Spark application, so several
reports over the same table train each model once.
"""

from __future__ import annotations

import dataclasses
import itertools
import logging
import math
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwatch.functions.columns import decision
from rankwatch.operators import profiling as prof
from rankwatch.operators import sampling as samp
from rankwatch.operators import tracking as trk
from rankwatch.plans import training as tr
from rankwatch.plans.scoring import score_records
from rankwatch.session import checkpoint_dir
from rankwatch.sources.files import path_exists
from rankwatch.sources.tables import KEY, LABEL, MODEL_RUNS_SCHEMA

log = logging.getLogger(__name__)

_PREPARED: dict = {}
_FITTED: dict = {}
_TUNED: dict = {}

MODEL_FAMILIES = ["logistic_regression", "decision_tree", "random_forest"]
COMPARED = ["logistic_regression", "decision_tree", "tuned_decision_tree", "random_forest"]
REGISTERED_NAMES = {"logistic_regression": "traction-ranker-lr", "decision_tree": "traction-ranker-dt",
                    "random_forest": "traction-ranker"}
# The tree grid searched by five-fold cross-validation on training rows.
GRID = {"max_depth": [5, 7, 10, 15], "min_split": [20, 50, 100], "min_leaf": [10, 20, 30],
        "criterion": ["gini", "entropy"]}
CV_FOLDS = 5


def _key(spark: SparkSession, startups: DataFrame, source: str) -> tuple:
    """The table's contents are part of the key, so that changed data is always trained on anew."""
    state = startups.agg(F.count("*"), F.sum(F.xxhash64(*startups.columns).cast("decimal(38,0)"))).first()
    return (spark.sparkContext.applicationId, source, *state)


def _prepared(startups: DataFrame, key: tuple) -> tr.Prepared:
    if key not in _PREPARED:
        checkpoint_dir(startups.sparkSession)
        _PREPARED[key] = tr.prepare(startups)
    return _PREPARED[key]


def prepared_for(spark: SparkSession, startups: DataFrame, source: str) -> tr.Prepared:
    return _prepared(startups, _key(spark, startups, source))


def fitted_for(spark: SparkSession, startups: DataFrame, source: str, family: str) -> tuple[tr.Prepared, tr.Fitted]:
    key = _key(spark, startups, source)
    prepared = _prepared(startups, key)
    if (*key, family) not in _FITTED:
        _FITTED[*key, family] = tr.fit(family, prepared)
    return prepared, _FITTED[*key, family]


def validation_scores(spark: SparkSession, startups: DataFrame, source: str, family: str) -> DataFrame:
    prepared, fitted = fitted_for(spark, startups, source, family)
    return tr.score_split(fitted.model, prepared.validation)


def top_coefficients(spark: SparkSession, startups: DataFrame, source: str, k: int = 10) -> DataFrame:
    """The k logistic features with the largest |coefficient| (ties by name), signed."""
    prepared, fitted = fitted_for(spark, startups, source, "logistic_regression")
    coefs = fitted.model.coefficients.toArray().tolist()
    rows = sorted(zip(prepared.feature_names, coefs), key=lambda p: (-abs(p[1]), p[0]))[:k]
    schema = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame([(i + 1, f, float(c)) for i, (f, c) in enumerate(rows)], schema)


def feature_importance(spark: SparkSession, startups: DataFrame, source: str) -> DataFrame:
    """Every design-matrix feature of the forest with its normalised impurity importance."""
    prepared, fitted = fitted_for(spark, startups, source, "random_forest")
    imp = fitted.model.featureImportances.toArray().tolist()
    pairs = sorted(zip(prepared.feature_names, imp), key=lambda p: (-p[1], p[0]))
    schema = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)], schema)


def train_production_model(spark: SparkSession, startups: DataFrame, source: str, model_dir: str,
                           runs_path: str, experiment: str = "production") -> DataFrame:
    """Fit the production forest, evaluate it on validation rows, save the model with its
    preprocessing under its run id, record the run and make it the one that serves.

    Unchanged data give the same run again, which is neither saved nor recorded twice.
    """
    prepared, fitted = fitted_for(spark, startups, source, "random_forest")
    quality = tr.quality(tr.score_split(fitted.model, prepared.validation))
    metrics = {("f1_score" if name == "f1" else name): value for name, value in quality.items()}
    path = f"{model_dir}/{fitted.run_id}"
    if not path_exists(spark, path):
        tr.serving_model(prepared, fitted).save(path)
    tr.append_run(tr.run_record(spark, fitted, prepared, metrics | {"training_time": fitted.fit_seconds}, experiment,
                                REGISTERED_NAMES["random_forest"], path), runs_path)
    let_serve(spark, fitted.run_id, model_dir)
    s = prepared.sizes
    return spark.createDataFrame(
        [(fitted.run_id, s.get("train", 0), s.get("validation", 0), s.get("test", 0), len(prepared.feature_names),
          quality["precision_at_100"], quality["roc_auc"], quality["f1"], quality["accuracy"])],
        "run_id string, train_rows bigint, val_rows bigint, test_rows bigint, n_features int, "
        "precision_at_100 double, roc_auc double, f1 double, accuracy double")


def let_serve(spark: SparkSession, run_id: str, model_dir: str) -> None:
    """Make a run's model the one that scores requests."""
    spark.createDataFrame([(run_id,)], "run_id string").coalesce(1).write.mode("overwrite").text(model_dir + "/run_id")


def serving_run(spark: SparkSession, model_dir: str) -> str:
    return spark.read.text(model_dir + "/run_id").first()["value"]


def load_run(spark: SparkSession, runs_path: str, run_id: str) -> PipelineModel:
    """The model of a run, found through the run registry; an unknown run or a missing model is an error."""
    return PipelineModel.load(trk.resolve_artifact(spark.read.schema(MODEL_RUNS_SCHEMA).parquet(runs_path), run_id))


def ensure_serving_model(spark: SparkSession, startups: DataFrame, source: str, model_dir: str,
                         runs_path: str) -> tuple[PipelineModel, str]:
    """The saved production model and its run id, after training and saving it where none exists."""
    if not path_exists(spark, model_dir + "/run_id"):
        train_production_model(spark, startups, source, model_dir, runs_path)
    run_id = serving_run(spark, model_dir)
    return load_run(spark, runs_path, run_id), run_id


def production_forest(spark: SparkSession, startups: DataFrame, source: str, model_dir: str, runs_path: str) -> tuple[PipelineModel, str]:
    """The saved production forest and its path, whichever model serves: the serving run if it is a forest, else the latest one
    under ``model_dir``; trained and saved where none exists."""
    def saved() -> DataFrame:
        runs = spark.read.schema(MODEL_RUNS_SCHEMA).parquet(runs_path)
        return runs.where((F.col("model_name") == "random_forest") & F.col("artifact_path").startswith(model_dir + "/"))

    if not path_exists(spark, runs_path) or saved().isEmpty():
        train_production_model(spark, startups, source, model_dir, runs_path)
    serves = F.col("run_id") == (serving_run(spark, model_dir) if path_exists(spark, model_dir + "/run_id") else "")
    path = saved().orderBy(serves.desc(), F.col("started_at").desc(), "run_id").first()["artifact_path"]
    return PipelineModel.load(path), path


def reloaded_scores(spark: SparkSession, startups: DataFrame, stored: DataFrame, source: str, model_dir: str,
                    runs_path: str) -> DataFrame:
    """Validation rows scored by the production forest in session, and by its saved copy from the ``stored`` records.

    The copy is found by its run id alone and gets the records as they are, gaps and raw text included.
    """
    run_id = train_production_model(spark, startups, source, model_dir, runs_path).first()["run_id"]
    prepared, fitted = fitted_for(spark, startups, source, "random_forest")
    session = tr.score_split(fitted.model, prepared.validation).select(KEY, LABEL, F.col("probability").alias("session_probability"))
    records = stored.drop(LABEL).join(session, KEY)
    scored = score_records(records, load_run(spark, runs_path, run_id))
    return scored.select(F.lit(run_id).alias("run_id"), KEY, LABEL, "session_probability", F.col("p1").alias("loaded_probability"),
                         decision(F.col("p1")).alias("prediction"))


def _leaf_auc(leaves: list, scores: list[float]) -> float:
    """ROC AUC (ties count one half) from rows of leaf, positives, negatives; 0.5 where a class is absent."""
    by: dict[float, list[int]] = {}
    for leaf, pos, neg in leaves:
        both = by.setdefault(scores[int(leaf)], [0, 0])
        both[0] += pos
        both[1] += neg
    below = won = 0
    for _, (pos, neg) in sorted(by.items()):
        won += pos * (below + neg / 2)
        below += neg
    pairs = sum(pos for pos, _ in by.values()) * below
    return won / pairs if pairs else 0.5


def tune_tree_grid_search(spark: SparkSession, startups: DataFrame, source: str,
                          parallelism: int = 8) -> tuple[DataFrame, dict]:
    """Cross-validated ROC AUC of every grid setting; returns (ranked table, best setting).

    Folds are exact stratified folds of the training rows. Settings that differ only in depth or in the rows
    needed to split share one deep fit, from which each cuts its own tree. Fits run as concurrent Spark jobs.
    The result is kept like the fitted models.
    """
    key = _key(spark, startups, source)
    if key not in _TUNED:
        _TUNED[key] = _grid_search(_prepared(startups, key), parallelism)
    ranked, best = _TUNED[key]
    schema = ("max_depth int, min_split int, min_leaf int, criterion string, mean_cv_auc double, "
              "std_cv_auc double, mean_train_auc double, rank int")
    return spark.createDataFrame(ranked, schema), best


def _grid_search(prepared: tr.Prepared, parallelism: int) -> tuple[list[tuple], dict]:
    folds = samp.stratified_folds(prepared.train.select(KEY, LABEL)).select(KEY, "fold")
    tasks = math.ceil(prepared.sizes.get("train", 0) / tr.ROWS_PER_TASK) or 1
    data = prepared.train.join(folds, KEY).repartition(tasks, KEY).sortWithinPartitions(KEY).persist()
    settings = [dict(zip(GRID, vals)) for vals in itertools.product(*GRID.values())]
    grown = list(itertools.product(GRID["min_leaf"], GRID["criterion"]))

    def run(task):
        (leaf, crit), k = task
        model = tr.tree(max(GRID["max_depth"]), leaf, crit).fit(data.where(F.col("fold") != k)).setLeafCol("leaf")
        counts = (model.transform(data).groupBy((F.col("fold") == k).alias("held"), "leaf")
                  .agg(F.count_if(F.col(tr.TARGET) == 1).alias("pos"), F.count_if(F.col(tr.TARGET) == 0).alias("neg")).collect())
        held, train = ([r[1:] for r in counts if r["held"] == side] for side in (True, False))
        nodes = tr.tree_nodes(model)
        for depth, split in itertools.product(GRID["max_depth"], GRID["min_split"]):
            scores = tr.cut_leaves(nodes, split, depth)
            yield (depth, split, leaf, crit), (_leaf_auc(held, scores), _leaf_auc(train, scores))

    by = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for found in pool.map(lambda task: list(run(task)), [(g, k) for g in grown for k in range(CV_FOLDS)]):
            for setting, aucs in found:
                by.setdefault(setting, []).append(aucs)
    data.unpersist()
    rows = []
    for s in settings:
        vals = by[(s["max_depth"], s["min_split"], s["min_leaf"], s["criterion"])]
        held = [v[0] for v in vals]
        mean = sum(held) / len(held)
        std = math.sqrt(sum((h - mean) ** 2 for h in held) / len(held))
        rows.append((s["max_depth"], s["min_split"], s["min_leaf"], s["criterion"], mean, std,
                     sum(v[1] for v in vals) / len(vals)))
    ordered = sorted(rows, key=lambda r: -r[4])
    ranked = []
    for r in rows:
        rank = 1 + sum(1 for o in ordered if o[4] > r[4])
        ranked.append((*r, rank))
    best_row = min(ranked, key=lambda r: (r[7], r[0], r[1], r[2], r[3]))
    best = {"max_depth": best_row[0], "min_split": best_row[1], "min_leaf": best_row[2], "criterion": best_row[3]}
    return ranked, best


def refit_best_setting(spark: SparkSession, startups: DataFrame, source: str, model_dir: str) -> DataFrame:
    """The best tree of the grid, fitted on all training rows and saved, beside the fixed tree: settings,
    cross-validated ROC AUC and quality on validation rows."""
    table, best = tune_tree_grid_search(spark, startups, source)
    aucs = {tuple(r)[:4]: r["mean_cv_auc"] for r in table.collect()}
    prepared, fixed = fitted_for(spark, startups, source, "decision_tree")
    tuned = tr.split_limited_tree(prepared.train, **best)
    PipelineModel(stages=[*prepared.preprocessing.stages, *tuned.stages]).write().overwrite().save(model_dir)
    rows = []
    for name, setting, model in (("tuned_decision_tree", best, tuned), ("decision_tree", tr.TREE, fixed.model)):
        q = tr.quality(tr.score_split(model, prepared.validation))
        own = tuple(setting[k] for k in GRID)
        rows.append((name, *own, aucs[own], *(q[m] for m in ("accuracy", "precision", "recall", "f1", "roc_auc", "precision_at_100"))))
    return spark.createDataFrame(
        rows, "model string, max_depth int, min_split int, min_leaf int, criterion string, mean_cv_auc double, accuracy double, "
              "precision double, recall double, f1 double, roc_auc double, precision_at_100 double")


class Comparison(NamedTuple):
    """The compared models with their quality on validation rows, and the best one's name."""

    prepared: tr.Prepared
    fitted: dict[str, tr.Fitted]
    quality: dict[str, dict]
    champion: str


def compared_models(spark: SparkSession, startups: DataFrame, source: str) -> Comparison:
    """Logistic, fixed tree, grid-tuned tree and forest, fitted on training rows; the champion has the highest Precision@100 on
    validation rows, ties by the order of ``COMPARED``."""
    prepared = prepared_for(spark, startups, source)
    fitted = {f: fitted_for(spark, startups, source, f)[1] for f in MODEL_FAMILIES}
    _, best = tune_tree_grid_search(spark, startups, source)
    start = time.time()
    tuned = tr.split_limited_tree(prepared.train, **best)
    end = time.time()
    fitted["tuned_decision_tree"] = tr.Fitted(uuid.uuid4().hex, "tuned_decision_tree", tuned, end - start,
                                              {k: str(v) for k, v in best.items()}, start, end)
    quality = {name: tr.quality(tr.score_split(fitted[name].model, prepared.validation)) for name in COMPARED}
    champion = max(COMPARED, key=lambda name: -1 if quality[name]["precision_at_100"] is None else quality[name]["precision_at_100"])
    return Comparison(prepared, fitted, quality, champion)


def compare_models(spark: SparkSession, startups: DataFrame, source: str, out_dir: str) -> DataFrame:
    """Logistic, fixed tree, grid-tuned tree and forest on one split, compared on validation
    rows; writes the validation predictions, the 4-decimal comparison and the champion."""
    prepared, fitted, quality, champ = compared_models(spark, startups, source)
    scores = {name: tr.score_split(fitted[name].model, prepared.validation) for name in COMPARED}
    rows = [(name, *(quality[name][m] for m in ("accuracy", "precision", "recall", "f1", "roc_auc", "precision_at_100"))) for name in COMPARED]
    table = spark.createDataFrame(
        [(*r, r[0] == champ) for r in rows],
        "model string, accuracy double, precision double, recall double, f1 double, roc_auc double, "
        "precision_at_100 double, champion boolean")
    wide = None
    for name in COMPARED:
        s = scores[name].select(KEY, LABEL, F.col("probability").alias(f"{name}_probability"))
        wide = s if wide is None else wide.join(s.drop(LABEL), KEY)
    wide = wide.withColumn("best_model_probability", F.col(f"{champ}_probability"))
    wide.write.mode("overwrite").parquet(out_dir + "/validation_predictions")
    table.select("model", *[F.round(c, 4).alias(c) for c in
                            ["accuracy", "precision", "recall", "f1", "roc_auc", "precision_at_100"]],
                 "champion").coalesce(1).write.mode("overwrite").csv(out_dir + "/comparison", header=True)
    tr.serving_model(prepared, fitted[champ]).write().overwrite().save(
        out_dir + "/champion")
    return table


def experiment_tracking(spark: SparkSession, startups: DataFrame, source: str, runs_path: str,
                        artifacts_dir: str, experiment: str = "tracked-training") -> DataFrame:
    """The three families as tracked runs: records appended, models stored as artifacts,
    versions numbered per registered name (earlier registrations count), best run marked and
    the experiment summary written as JSON."""
    prepared = prepared_for(spark, startups, source)
    out = []
    for family in MODEL_FAMILIES:
        _, fitted = fitted_for(spark, startups, source, family)
        # each tracked run has its own id and start, even when the fitted model is shared with other reports
        fitted = dataclasses.replace(fitted, run_id=uuid.uuid4().hex, started_at=time.time())
        val = tr.quality(tr.score_split(fitted.model, prepared.validation))
        train_auc = tr.quality(tr.score_split(fitted.model, prepared.train))["roc_auc"]
        metrics = {"precision_at_100": val["precision_at_100"], "roc_auc": val["roc_auc"], "f1_score": val["f1"],
                   "accuracy": val["accuracy"], "precision": val["precision"], "recall": val["recall"],
                   "train_roc_auc": train_auc, "training_time": fitted.fit_seconds}
        fitted.ended_at = time.time()
        path = f"{artifacts_dir}/{fitted.run_id}/model"
        tr.serving_model(prepared, fitted).write().overwrite().save(path)
        tr.append_run(tr.run_record(spark, fitted, prepared, metrics, experiment, REGISTERED_NAMES[family], path),
                      runs_path)
        out.append((fitted.run_id, family, fitted.fit_seconds, val, train_auc))
    registry = spark.read.schema(MODEL_RUNS_SCHEMA).parquet(runs_path)
    versions = {r["run_id"]: r["version"] for r in trk.model_versions(registry).collect()}
    order = {n: i for i, n in enumerate(MODEL_FAMILIES)}
    best = min(out, key=lambda r: (-(r[3]["precision_at_100"] or -1), order[r[1]]))[0]
    s = prepared.sizes
    rows = [(rid, fam, s.get("train", 0), s.get("validation", 0), s.get("test", 0), secs,
             v["precision_at_100"], v["roc_auc"], v["f1"], v["accuracy"], tauc, versions.get(rid), rid == best)
            for rid, fam, secs, v, tauc in out]
    trk.experiment_summary(registry.where(F.col("experiment") == experiment)).coalesce(1).write.mode(
        "overwrite").json(artifacts_dir + "/experiment_summary")
    return spark.createDataFrame(
        rows, "run_id string, model_name string, train_rows bigint, val_rows bigint, test_rows bigint, "
              "fit_seconds double, val_precision_at_100 double, val_roc_auc double, val_f1 double, "
              "val_accuracy double, train_roc_auc double, version int, best boolean")


def initial_exploration(spark: SparkSession, startups: DataFrame, source: str, out_dir: str) -> DataFrame:
    """Profile, label rates, split summary and top coefficients as side tables, then the
    logistic baseline's validation predictions (also written)."""
    prof.table_profile(startups).write.mode("overwrite").json(out_dir + "/profile")
    prof.stage_label_rates(startups).write.mode("overwrite").json(out_dir + "/stage_label_rates")
    prof.label_rate_by_group(startups).write.mode("overwrite").json(out_dir + "/label_rates")
    prepared = prepared_for(spark, startups, source)
    split = prepared.train.select("split", LABEL).unionByName(prepared.validation.select("split", LABEL)).unionByName(
        prepared.test.select("split", LABEL))
    samp.split_summary(split).write.mode("overwrite").json(out_dir + "/split_summary")
    top_coefficients(spark, startups, source).write.mode("overwrite").json(out_dir + "/top_coefficients")
    preds = validation_scores(spark, startups, source, "logistic_regression").select(
        KEY, F.col(LABEL).alias("true_label"), F.col("prediction").alias("predicted_label"),
        F.col("probability").alias("predicted_probability"))
    preds.write.mode("overwrite").parquet(out_dir + "/validation_predictions")
    return preds
