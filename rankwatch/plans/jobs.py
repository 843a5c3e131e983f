"""Ready-to-run jobs: each takes a SparkSession and the folder holding the project's Parquet
tables, reads what it needs and returns the result DataFrame (lazily, except for the small
aggregates some plans need as literals).

These are the entry points a data team schedules; the operators they compose live in
``rankwatch.operators`` and ``rankwatch.plans``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.operators import evaluation as ev
from rankwatch.operators import fairness as fair
from rankwatch.operators import features as feat
from rankwatch.operators import monitoring as mon
from rankwatch.operators import onset as ons
from rankwatch.operators import profiling as prof
from rankwatch.operators import quality as qual
from rankwatch.operators import requests as req
from rankwatch.operators import review_value as val
from rankwatch.operators import sampling as samp
from rankwatch.operators import synthesis as syn
from rankwatch.operators import tracking as trk
from rankwatch.plans import explaining
from rankwatch.plans import modeling as mdl
from rankwatch.plans import release
from rankwatch.plans import scoring
from rankwatch.plans import training
from rankwatch.streaming import jobs as stream
from rankwatch.session import work_dir
from rankwatch.sources import files
from rankwatch.sources import tables as tb


# ---------------------------------------------------------------- stored-score evaluation

def _one_run(spark: SparkSession, tables_dir: str, run_id: str | None = None,
             model_name: str = "random_forest") -> DataFrame:
    scores = tb.load_model_scores(spark, tables_dir)
    runs = tb.load_model_runs(spark, tables_dir)
    run = run_id or ev.resolve_run(scores, runs, model_name)
    return ev.scored_rows(scores, tb.load_startups(spark, tables_dir), run)


def _all_runs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    scores = tb.load_model_scores(spark, tables_dir)
    runs = ev.scored_runs(scores, tb.load_model_runs(spark, tables_dir))
    return ev.scored_rows(scores, tb.load_startups(spark, tables_dir)), runs


def top_k(spark: SparkSession, tables_dir: str, run_id: str | None = None, k: int = 100) -> DataFrame:
    """The K highest-scored startups of one run (default: the stored random-forest run)."""
    scored = _one_run(spark, tables_dir, run_id)
    return ev.top_k(scored, ev.rank_order(), k).select(
        F.col("rank").cast("int"), "startup_id", "score", "high_traction")


def top_k_per_group(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                    k: int = 100, dimension: str = "sector") -> DataFrame:
    """The K highest-scored startups inside each segment of a dimension."""
    scored = _one_run(spark, tables_dir, run_id).where(F.col(dimension).isNotNull())
    scored = scored.withColumnRenamed(dimension, "segment")
    ranked = ev.top_k_per_group(scored, ["segment"], ev.rank_order(), k, salt_key=F.col("startup_id"))
    return ranked.select("segment", F.col("rank").cast("int"), "startup_id", "score", "high_traction")


def confusion_matrix(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                     threshold: float = 0.5) -> DataFrame:
    return ev.confusion_matrix(_one_run(spark, tables_dir, run_id), threshold)


def classification_metrics(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                           threshold: float = 0.5) -> DataFrame:
    return ev.classification_metrics(_one_run(spark, tables_dir, run_id), threshold)


def roc_auc(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    return ev.roc_auc(_one_run(spark, tables_dir, run_id))


def roc_curve(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    return ev.roc_curve(_one_run(spark, tables_dir, run_id))


def precision_at_k(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                   k: int = 100) -> DataFrame:
    return ev.precision_at_k(_one_run(spark, tables_dir, run_id), k)


def lift_vs_baselines(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                      k: int = 100) -> DataFrame:
    return ev.lift_vs_baselines(_one_run(spark, tables_dir, run_id), k)


def threshold_sweep(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                    k: int = 100) -> DataFrame:
    return ev.threshold_sweep(_one_run(spark, tables_dir, run_id), k)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.model_comparison(*_all_runs(spark, tables_dir))


def select_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.select_champion(*_all_runs(spark, tables_dir))


def deployment_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.deployment_gate(ev.select_champion(*_all_runs(spark, tables_dir)))


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The success rate behind every distinct score of every run, with the confidence bands of both."""
    scored, _ = _all_runs(spark, tables_dir)
    return val.calibrate_scores(scored.where(~F.isnan("score")))


def champion_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each run would be champion, had other startups been drawn, and the spread of its Precision@100."""
    return val.champion_stability(*_all_runs(spark, tables_dir), _startups(spark, tables_dir))


# ---------------------------------------------------------------- fairness

def segment_precision_at_k(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                           k: int = 100) -> DataFrame:
    return fair.segment_precision(_one_run(spark, tables_dir, run_id), k)


def rank_segments(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Sectors and locations ordered by their Precision@100 and by their size, as the audit
    reports them."""
    return fair.rank_segments(fair.segment_precision(_one_run(spark, tables_dir, run_id)))


def segment_dispersion(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    segs = fair.segment_precision(_one_run(spark, tables_dir, run_id))
    return fair.segment_dispersion(segs).drop("all_above_floor")


def fairness_gate(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    segs = fair.segment_precision(_one_run(spark, tables_dir, run_id))
    return fair.fairness_gate(fair.segment_dispersion(segs))


def cohort_gap(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    return fair.cohort_gap(_one_run(spark, tables_dir, run_id))


def fairness_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fair.fairness_by_run(*_all_runs(spark, tables_dir))


def fairness_audit(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                   details_path: str | None = None) -> DataFrame:
    """Audit summary; the per-segment details table is written as CSV beside the reports."""
    summary, details = fair.fairness_audit(_one_run(spark, tables_dir, run_id))
    path = details_path or work_dir(spark, "reports", "fairness_details")
    details.coalesce(1).write.mode("overwrite").csv(path, header=True)
    return summary


# ---------------------------------------------------------------- prediction log

def _raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_table(spark, tables_dir, "score_log")


def load_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log under its schema with unknown labels as NULL; fails when the log is missing."""
    return tb.load_score_log(spark, tables_dir)


def confidence_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.confidence_bands(_raw_log(spark, tables_dir))


def review_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.review_flags(_raw_log(spark, tables_dir), tb.load_review_segments(spark, tables_dir))


def weekly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate of every past week's 100 best-scored startups, beside the heuristic rule and chance."""
    return val.weekly_backtest(_raw_log(spark, tables_dir))


def drift_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each watched log column changed most."""
    return ons.drift_onset(_raw_log(spark, tables_dir))


def log_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.log_confusion_matrix(_raw_log(spark, tables_dir))


def live_segment_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.live_segment_precision(_raw_log(spark, tables_dir))


def log_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.log_time_windows(_raw_log(spark, tables_dir))


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.prediction_drift(_raw_log(spark, tables_dir))


def mean_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.mean_drift(_raw_log(spark, tables_dir))


def ks_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.ks_drift(_raw_log(spark, tables_dir))


def wasserstein_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.wasserstein_drift(_raw_log(spark, tables_dir))


def chi_square_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.chi_square_drift(_raw_log(spark, tables_dir))


def js_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.js_drift(_raw_log(spark, tables_dir))


def drift_report(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Per-column drift tests and the dataset verdict, also written as a JSON report."""
    report = mon.drift_report(_raw_log(spark, tables_dir))
    path = report_path or work_dir(spark, "reports", "drift_report")
    report.coalesce(1).write.mode("overwrite").json(path)
    return report


def monitor_log(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Window drift of the positive rate and three watched means, with the live segment check
    (written beside the drift report, which is also written)."""
    log = _raw_log(spark, tables_dir)
    summary = mon.monitor_summary(log)
    base = report_path or work_dir(spark, "reports", "monitor")
    summary.coalesce(1).write.mode("overwrite").json(base + "/drift")
    mon.live_segment_precision(log).coalesce(1).write.mode("overwrite").json(base + "/live_segments")
    return summary


# ---------------------------------------------------------------- training table: loading, profiling, quality

def load_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The startup table under its declared schema (a mismatched file is rejected), with NaN
    and infinities as NULL and text exactly as stored."""
    return tb.load_startups(spark, tables_dir)


def _startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.load_startups(spark, tables_dir)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.table_profile(tb.read_table(spark, tables_dir, "startups"))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.null_profile(tb.read_table(spark, tables_dir, "startups"))


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.value_frequencies(_startups(spark, tables_dir))


def class_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_imbalance(_startups(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.numeric_summary(_startups(spark, tables_dir))


def flag_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.flag_prevalence(_startups(spark, tables_dir))


def group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.group_median(_startups(spark, tables_dir))


def approx_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_group_median(_startups(spark, tables_dir))


def label_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.label_rate_by_group(_startups(spark, tables_dir))


def cohort_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.cohort_contrast(_startups(spark, tables_dir))


def stage_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.stage_label_rates(_startups(spark, tables_dir))


def check_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.check_distributions(_startups(spark, tables_dir))


def check_orderings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.check_orderings(_startups(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.check_ranges(_startups(spark, tables_dir))


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.check_completeness(tb.read_table(spark, tables_dir, "startups"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.quality_report(tb.read_table(spark, tables_dir, "startups"))


# ---------------------------------------------------------------- features

def derived_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.derived_features(_startups(spark, tables_dir))


def traction_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.traction_prior(_startups(spark, tables_dir))


def percentile_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.percentile_rank(_startups(spark, tables_dir))


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.median_impute(_startups(spark, tables_dir))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.one_hot_encode(_startups(spark, tables_dir))


def encode_fixed_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.encode_fixed_vocab(_startups(spark, tables_dir))


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.balanced_weights(_startups(spark, tables_dir))


def heuristic_rule_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.heuristic_rule_precision(_startups(spark, tables_dir))


def attach_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = tb.load_model_scores(spark, tables_dir)
    runs = tb.load_model_runs(spark, tables_dir)
    families = {fam: ev.resolve_run(scores, runs, fam) for fam in ev.MODEL_ORDER}
    return feat.attach_model_scores(_startups(spark, tables_dir), scores, families)


# ---------------------------------------------------------------- sampling and synthesis

def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samp.stratified_split(_startups(spark, tables_dir)).select("startup_id", "high_traction", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samp.split_summary(samp.stratified_split(_startups(spark, tables_dir)))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samp.stratified_folds(_startups(spark, tables_dir)).select("startup_id", "high_traction", "fold")


def sample_exact(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = samp.SAMPLE_SEED) -> DataFrame:
    return samp.sample_exact(tb.read_table(spark, tables_dir, "startups"), n, seed)


def weighted_category_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syn.weighted_category_draw(_startups(spark, tables_dir).select("startup_id"))


def clipped_lognormal_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syn.clipped_lognormal_draw(_startups(spark, tables_dir))


def conditional_integer_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syn.conditional_integer_draw(syn.clipped_lognormal_draw(_startups(spark, tables_dir)))


def bernoulli_label_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syn.bernoulli_label_draw(feat.traction_prior(_startups(spark, tables_dir)))


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    startups = _startups(spark, tables_dir)
    speed = feat.derived_features(startups).select("startup_id", "progression_speed")
    base = startups.select("startup_id", "team_size", "months_since_founded", "capital_efficiency").join(
        speed, "startup_id")
    return syn.inject_nulls(base)


# ---------------------------------------------------------------- scoring requests

def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.parse_requests(tb.load_score_requests(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Violations of every request; invalid requests are also written to a quarantine table."""
    checked = req.checked_once(tb.load_score_requests(spark, tables_dir))
    req.split_checked(checked)[1].write.mode("overwrite").parquet(quarantine_path or work_dir(spark, "quarantine", "requests"))
    return req.verdicts(checked)


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.quarantine_reasons(tb.load_score_requests(spark, tables_dir))


def coerce_replay_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.replay_payloads(tb.read_table(spark, tables_dir, "startups"))


# ---------------------------------------------------------------- training run registry

def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.run_log(tb.load_model_runs(spark, tables_dir))


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.model_versions(tb.load_model_runs(spark, tables_dir))


def experiment_summary(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Nested per-experiment summary of the run registry, also written as JSON."""
    summary = trk.experiment_summary(tb.load_model_runs(spark, tables_dir))
    summary.coalesce(1).write.mode("overwrite").json(out_path or work_dir(spark, "reports", "experiment_summary"))
    return summary


# ---------------------------------------------------------------- model training

def dataset_tag(tables_dir: str) -> str:
    """A short stable name for a table folder, so artifacts of different datasets never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _models_dir(spark: SparkSession, tables_dir: str) -> str:
    return work_dir(spark, "models", dataset_tag(tables_dir))


def _runs_path(spark: SparkSession) -> str:
    return work_dir(spark, "tracking", "runs")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced logistic regression; validation rows scored. The fitted model with its
    preprocessing is saved under the work folder."""
    return _train_family(spark, tables_dir, "logistic_regression")


def train_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_family(spark, tables_dir, "decision_tree")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_family(spark, tables_dir, "random_forest")


def _train_family(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    startups = _startups(spark, tables_dir)
    prepared, fitted = mdl.fitted_for(spark, startups, tables_dir, family)
    training.serving_model(prepared, fitted).write().overwrite().save(f"{_models_dir(spark, tables_dir)}/{family}")
    return training.score_split(fitted.model, prepared.validation)


def top_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.top_coefficients(spark, _startups(spark, tables_dir), tables_dir)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.feature_importance(spark, _startups(spark, tables_dir), tables_dir)


def train_production_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.train_production_model(spark, _startups(spark, tables_dir), tables_dir,
                                      f"{_models_dir(spark, tables_dir)}/production", _runs_path(spark))


def tune_tree_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tree setting ranked by cross-validated ROC AUC; the best one is fitted on all training rows and saved."""
    grid_search_refit(spark, tables_dir)
    return mdl.tune_tree_grid_search(spark, _startups(spark, tables_dir), tables_dir)[0]


def grid_search_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best cross-validated tree, fitted on all training rows and saved, beside the fixed tree."""
    return mdl.refit_best_setting(spark, _startups(spark, tables_dir), tables_dir, f"{_models_dir(spark, tables_dir)}/tuned_decision_tree")


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows scored in session and by the saved model that the run registry finds by its run id."""
    return mdl.reloaded_scores(spark, _startups(spark, tables_dir), tb.read_table(spark, tables_dir, "startups"), tables_dir,
                               f"{_models_dir(spark, tables_dir)}/production", _runs_path(spark))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.compare_models(spark, _startups(spark, tables_dir), tables_dir, work_dir(spark, "reports", "comparison"))


def release_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the best compared model once on the test rows; it serves from then on if it passes."""
    return release.release_model(spark, _startups(spark, tables_dir), tables_dir, f"{_models_dir(spark, tables_dir)}/production", _runs_path(spark))


def experiment_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.experiment_tracking(spark, _startups(spark, tables_dir), tables_dir, _runs_path(spark),
                                   work_dir(spark, "tracking", "artifacts"))


def initial_exploration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.initial_exploration(spark, _startups(spark, tables_dir), tables_dir,
                                   work_dir(spark, "reports", "exploration"))


# ---------------------------------------------------------------- scoring

def serving_model(spark: SparkSession, tables_dir: str):
    """The saved production model and its run id, trained from the startup table if absent."""
    return mdl.ensure_serving_model(spark, _startups(spark, tables_dir), tables_dir,
                                    f"{_models_dir(spark, tables_dir)}/production", _runs_path(spark))


def batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw requests, quarantine the invalid ones and score the rest with the saved
    production model; responses and quarantine are written under the work folder."""
    model, run_id = serving_model(spark, tables_dir)
    requests = tb.load_score_requests(spark, tables_dir)
    review = tb.load_review_segments(spark, tables_dir)
    responses, quarantined = scoring.score_requests(requests, review, model, run_id)
    batch = uuid.uuid4().hex  # a folder for each call, so that earlier results stay readable
    quarantined.write.parquet(work_dir(spark, "quarantine", batch))
    responses.write.parquet(work_dir(spark, "responses", batch))
    return spark.read.parquet(work_dir(spark, "responses", batch))



def explain_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the 22 fields adds to the production forest's rating of every valid request; invalid ones are quarantined."""
    model, path = mdl.production_forest(spark, _startups(spark, tables_dir), tables_dir, f"{_models_dir(spark, tables_dir)}/production", _runs_path(spark))
    valid, quarantined = req.split_valid(tb.load_score_requests(spark, tables_dir))
    quarantined.write.parquet(work_dir(spark, "quarantine", uuid.uuid4().hex))
    return explaining.explain_requests(valid, model, path)


def weekly_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most promising requests of every week by the saved production model; invalid ones are quarantined."""
    model, _ = serving_model(spark, tables_dir)
    best, quarantined = scoring.weekly_shortlist(tb.load_score_requests(spark, tables_dir), tb.load_review_segments(spark, tables_dir), model)
    quarantined.write.parquet(work_dir(spark, "quarantine", uuid.uuid4().hex))
    return best


def serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each of the 22 model inputs differs between the training table and valid scoring requests."""
    valid, _ = req.split_valid(tb.load_score_requests(spark, tables_dir))
    category = [*tb.CATEGORY_COLUMNS, *req.FLAG_FIELDS]
    return mon.input_skew(tb.read_table(spark, tables_dir, "startups"), valid, [c for c in req.REQUEST_FIELDS if c not in category], category)


def log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log with the stored scores of the latest forest run appended as one batch."""
    scores = tb.load_model_scores(spark, tables_dir)
    run_id = ev.latest_run(scores, tb.load_model_runs(spark, tables_dir))
    return scoring.append_scores(_raw_log(spark, tables_dir), scores, tb.read_table(spark, tables_dir, "startups"),
                                 tb.load_review_segments(spark, tables_dir), run_id, work_dir(spark, "logs", "batches", uuid.uuid4().hex))


def refresh_review_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new review list after an audit of the latest forest run, also written in the list's own schema for scoring to read."""
    scores, listed = tb.load_model_scores(spark, tables_dir), tb.load_review_segments(spark, tables_dir)
    run_id = ev.latest_run(scores, tb.load_model_runs(spark, tables_dir))
    scored = ev.scored_rows(scores.where(~F.isnan("score")), _startups(spark, tables_dir), run_id or "")
    fresh = mon.collected(fair.refreshed_segments(fair.segment_precision(scored), listed))
    note = F.concat(F.lit("Precision@100 "), F.coalesce(F.round("precision_at_100", 2).cast("string"), F.lit("not judged")))
    fresh.select("dimension", "level", "active", F.current_timestamp().alias("listed_at"), note.alias("note")).coalesce(1).write.parquet(
        work_dir(spark, "review_segments", uuid.uuid4().hex))
    return fresh


# ---------------------------------------------------------------- streams

def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table as a file stream into an append-only prediction log; returns the
    log rows. Rerunning resumes from the checkpoint and adds nothing already scored."""
    model, run_id = serving_model(spark, tables_dir)
    base = work_dir(spark, "streams", dataset_tag(tables_dir), "score")
    stream.score_stream(spark, stream.exact_file_glob(tables_dir, "score_requests"),
                        tb.load_review_segments(spark, tables_dir), model, run_id,
                        base + "/log", base + "/quarantine", base + "/checkpoint")
    return stream.read_stream_output(spark, base + "/log")


def monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-segment precision of the prediction log kept by a checkpointed stream."""
    base = work_dir(spark, "streams", dataset_tag(tables_dir), "monitor")
    stream.monitor_stream(spark, stream.exact_file_glob(tables_dir, "score_log"), base + "/result",
                          base + "/checkpoint")
    # a later run rewrites the result, which has a row for each segment
    return mon.collected(spark.read.parquet(base + "/result"))


# ---------------------------------------------------------------- synthesis, splits and reports

def synthesize_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic startup table with one row per stored startup key: base categories, funding,
    team and age, derived columns, label and missing values. The ten dataset checks run on it,
    and failures only warn."""
    table = syn.synthesize_startups(_startups(spark, tables_dir).select("startup_id"), seed)
    qual.quality_report(table)
    return table


def metrics_by_split(spark: SparkSession, tables_dir: str, family: str = "random_forest") -> DataFrame:
    """The six quality metrics of one trained model family on its training rows and on the
    validation rows, to show how far the model overfits."""
    startups = _startups(spark, tables_dir)
    prepared, fitted = mdl.fitted_for(spark, startups, tables_dir, family)
    rows = []
    for split, frame in (("train", prepared.train), ("validation", prepared.validation)):
        q = training.quality(training.score_split(fitted.model, frame))
        rows.append((family, split, q["precision_at_100"], q["roc_auc"], q["f1"], q["accuracy"],
                     q["precision"], q["recall"]))
    return spark.createDataFrame(rows, "model string, split string, precision_at_100 double, roc_auc double, "
                                       "f1 double, accuracy double, precision double, recall double")


def fairness_details(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Per-segment rows of the fairness audit: dimension, segment, Precision@100 inside the
    segment and the segment's full size, for segments large enough to judge."""
    return fair.fairness_audit(_one_run(spark, tables_dir, run_id))[1]


def export_startups_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> str:
    """Write the training table as headed CSV, in a folder of its own if none is given, and return its path."""
    path = out_path or work_dir(spark, "exports", uuid.uuid4().hex)
    files.write_csv(tb.read_table(spark, tables_dir, "startups"), path)
    return path


def read_startups_csv(spark: SparkSession, csv_path: str, multi_line: bool = False) -> DataFrame:
    """The training table from a headed CSV copy, under its declared schema; ``multi_line`` if its text holds line breaks."""
    return files.read_csv(spark, csv_path, tb.STARTUPS_SCHEMA, multi_line)
