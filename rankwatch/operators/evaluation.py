"""Evaluation of stored model scores: confusion counts, classification metrics, exact ROC AUC and
ROC curve, Precision@K, lift, threshold sweep, model comparison, champion choice and the
deployment gate.

All operators take a *scored table*: one row per (run, startup) with ``score`` and the label
``high_traction`` (1 is positive, anything else negative). ``scored_rows`` builds it from the
stored scores: NULL scores dropped, exact copies once, joined to the startup table.

Ranking order everywhere: score descending, then startup_id ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import ratio_or_zero, safe_ratio
from rankwatch.operators.ordering import running_sums, top_k, top_k_per_group


def rank_order() -> list:
    """Score descending, then startup_id ascending."""
    return [F.col("score").desc(), F.col("startup_id").asc()]


def positive():
    return F.col("high_traction") == F.lit(1)


# Model families in the order that settles ties between equally good runs.
MODEL_ORDER = ["logistic_regression", "decision_tree", "random_forest"]

# Baselines the ranking is judged against: random draw, the documented heuristic rule and the
# project target for Precision@100.
HEURISTIC_PRECISION = 0.30
TARGET_PRECISION = 0.40
ACCEPTABLE_PRECISION = 0.35
MINIMUM_MARGIN = 1.05


def resolve_run(scores: DataFrame, runs: DataFrame, model_name: str = "random_forest") -> str | None:
    """The run id of the given model family that has stored scores (smallest id if several).

    Only the distinct run ids of the score table are aggregated (a map-side reduction to a
    handful of rows), and the answer becomes a literal filter that reaches the Parquet scan.
    """
    row = (scores.select("run_id").distinct()
           .join(runs.where(F.col("model_name") == model_name).select("run_id"), "run_id")
           .agg(F.min("run_id").alias("run_id")).first())
    return row["run_id"] if row else None


def latest_run(scores: DataFrame, runs: DataFrame, model_name: str = "random_forest") -> str | None:
    """The run of the model family that started last, ties by highest run id, among those with stored scores."""
    row = (scores.select("run_id").distinct().join(runs.where(F.col("model_name") == model_name).select("run_id", "started_at"), "run_id")
           .agg(F.max(F.struct("started_at", "run_id"))["run_id"].alias("run_id")).first())
    return row["run_id"]


def scored_rows(scores: DataFrame, startups: DataFrame, run_id: str | None = None) -> DataFrame:
    """One row per (run, startup): its stored score and the startup's label and segments.

    NULL scores are dropped and exact copies count once (copies share run and startup, so the
    de-duplication shuffles on startup_id, which the join to startups then reuses). Scores of
    unknown startups are dropped.
    """
    s = scores.where(F.col("score").isNotNull())
    if run_id is not None:
        s = s.where(F.col("run_id") == F.lit(run_id))
    s = s.select("run_id", "startup_id", "score").dropDuplicates(["run_id", "startup_id"])
    t = startups.select("startup_id", "high_traction", "sector", "location", "tier1_location")
    return s.join(t, "startup_id", "inner")


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    pred = F.col("score") >= F.lit(threshold)
    return scored.groupBy(*by).agg(
        F.count_if(~positive() & ~pred).alias("tn"),
        F.count_if(~positive() & pred).alias("fp"),
        F.count_if(positive() & ~pred).alias("fn"),
        F.count_if(positive() & pred).alias("tp"),
    )


def metrics_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp
    return counts.select(
        *by,
        safe_ratio(tp + tn, rows).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def classification_metrics(scored: DataFrame, threshold: float = 0.5,
                           by: Sequence[str] = ()) -> DataFrame:
    return metrics_from_counts(confusion_matrix(scored, threshold, by), by)


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (a map-side combined aggregation)."""
    return scored.groupBy(*by, "score").agg(
        F.count_if(positive()).alias("pos"), F.count_if(~positive()).alias("neg"))


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve, tied pairs counting one half.

    Sum over distinct scores of pos x (negatives below + negatives tied / 2), over P x N. The
    negatives below come from distributed running sums, never a single-task window.
    """
    per = score_counts(scored, by)
    cum = running_sums(per, ["score"], ["neg"], partition_cols=by)
    agg = cum.groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_num"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points, one per distinct score from the highest, with collinear points dropped and a
    leading (threshold +Infinity, 0, 0) point. No rows when either class is absent.

    Point i (descending) has tp_i = P - positives below s_i and fp_i likewise. The second
    difference of tp at i equals pos_{i+1} - pos_i, so a point is kept when the next lower
    score has different class counts (or it is the first or last point).
    """
    per = score_counts(scored).withColumn("one", F.lit(1))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count("*").alias("m")).first()
    p_all, n_all, m = (tot["P"] or 0), (tot["N"] or 0), tot["m"]
    cum = running_sums(per, ["score"], ["pos", "neg", "one"])
    if p_all == 0 or n_all == 0:
        return cum.select(F.lit(0).alias("point"), F.col("score").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")).limit(0)
    pts = cum.select("score", "pos", "neg", F.col("one_before").alias("idx"),
                     (F.lit(p_all) - F.col("pos_before")).alias("tp"),
                     (F.lit(n_all) - F.col("neg_before")).alias("fp"))
    lower = pts.select((F.col("idx") + 1).alias("idx"), F.col("pos").alias("pos_next"),
                       F.col("neg").alias("neg_next"))
    # idx counts distinct scores below; the next point (next lower score) has idx - 1.
    joined = pts.join(lower, "idx", "left")
    keep = (F.lit(m <= 2) | (F.col("idx") == 0) | (F.col("idx") == m - 1)
            | (F.col("pos_next") != F.col("pos")) | (F.col("neg_next") != F.col("neg")))
    kept = joined.where(keep).select("score", "tp", "fp", F.lit(1).alias("k"))
    n_kept = kept.count()
    numbered = running_sums(kept, ["score"], ["k"])
    curve = numbered.select(
        (F.lit(n_kept) - F.col("k_before")).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("fp") / F.lit(float(n_all))).alias("fpr"),
        (F.col("tp") / F.lit(float(p_all))).alias("tpr"),
    )
    origin = curve.sparkSession.range(1).select(
        F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def precision_at_k(scored: DataFrame, k: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Positives among the first min(k, n) rows, over min(k, n); NULL for no rows."""
    if by:
        head = top_k_per_group(scored, by, rank_order(), k, salt_key=F.col("startup_id"))
    else:
        head = top_k(scored, rank_order(), k)
    agg = head.groupBy(*by).agg(F.count("*").cast("int").alias("k_used"),
                                F.count_if(positive()).alias("positives"))
    return agg.select(*by, "k_used", F.col("positives").cast("long").alias("positives"),
                      safe_ratio(F.col("positives"), F.col("k_used")).alias("precision_at_k"))


def lift_vs_baselines(scored: DataFrame, k: int = 100) -> DataFrame:
    """Precision@K against the base rate, the 0.30 heuristic and the 0.40 target."""
    pk = precision_at_k(scored, k).select("precision_at_k").first()["precision_at_k"]
    base = scored.agg(F.avg(F.col("high_traction").cast("double")).alias("b")).first()["b"]
    p = F.lit(pk).cast("double")
    b = F.lit(base).cast("double")
    return scored.sparkSession.range(1).select(
        p.alias("precision_at_k"),
        b.alias("base_rate"),
        F.when(p.isNotNull() & (b != 0), (p - b) / b * 100).alias("lift_vs_base_pct"),
        ((p - HEURISTIC_PRECISION) / HEURISTIC_PRECISION * 100).alias("lift_vs_heuristic_pct"),
        (F.lit(TARGET_PRECISION) - p).alias("gap_to_target"),
        (p >= TARGET_PRECISION).alias("meets_target"),
    )


def threshold_sweep(scored: DataFrame, k: int = 100, low: int = 10, high: int = 89) -> DataFrame:
    """Precision above each threshold i/100 (i = low..high) within the top-K rows.

    The top set (at most k rows) is computed once; each of its rows is expanded over the
    thresholds it clears, so the work is bounded by k x thresholds whatever the table size.
    """
    head = top_k(scored, rank_order(), k)
    summary = head.agg(F.count("*").alias("n"), F.count_if(positive()).alias("pos")).first()
    n_top, pos_top = summary["n"], summary["pos"]
    pk = (pos_top / n_top) if n_top else None
    steps = (head.select(positive().alias("positive"), F.col("score"),
                         F.explode(F.sequence(F.lit(low), F.lit(high))).alias("i"))
             .where(F.col("score") >= F.col("i") / F.lit(100.0))
             .groupBy("i").agg(F.count("*").alias("selected"),
                               F.count_if("positive").alias("hits")))
    grid = scored.sparkSession.range(low, high + 1).select(F.col("id").cast("int").alias("i"))
    out = grid.join(steps, "i", "left")
    return out.select(
        (F.col("i") / F.lit(100.0)).alias("threshold"),
        F.lit(pk).cast("double").alias("precision_at_k"),
        F.coalesce(F.col("selected"), F.lit(0)).cast("long").alias("selected"),
        safe_ratio(F.col("hits"), F.col("selected")).alias("precision_above_threshold"),
        (F.col("i") == F.lit(low)).alias("best"),
    )


def model_place(name: str | None) -> int:
    """Place of a model family in ``MODEL_ORDER``; all others come last."""
    return MODEL_ORDER.index(name) if name in MODEL_ORDER else len(MODEL_ORDER)


def scored_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """run_id and model_name of every run in the score table, even where none of its scores can be used."""
    return scores.select("run_id").distinct().join(runs.select("run_id", "model_name"), "run_id", "left")


def _model_rank(name_col: str = "model_name"):
    expr = None
    for i, name in enumerate(MODEL_ORDER):
        cond = F.col(name_col) == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(MODEL_ORDER)))


def run_quality(scored_all: DataFrame, runs: DataFrame, k: int = 100,
                threshold: float = 0.5) -> DataFrame:
    """Per run of ``runs``: accuracy, precision, recall, f1, roc_auc and precision_at_<k>, with model name.

    A run without usable scores has precision, recall and f1 of 0 and no other value. Each run is a hot group holding a share of all rows; every statistic is an aggregation
    with map-side combine, and the per-run top-K is salted.
    """
    by = ["run_id"]
    m = classification_metrics(scored_all, threshold, by)
    auc = roc_auc(scored_all, by).select("run_id", "roc_auc")
    pk = precision_at_k(scored_all, k, by).select("run_id", F.col("precision_at_k").alias(f"precision_at_{k}"))
    found = runs.select("run_id", "model_name").join(m, "run_id", "left").join(auc, "run_id", "left").join(pk, "run_id", "left")
    return found.fillna(0.0, ["precision", "recall", "f1"])


COMPARISON_METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "precision_at_100"]


def model_comparison(scored_all: DataFrame, runs: DataFrame) -> DataFrame:
    """Six metrics per scored run as long rows, rounded to 4 places (halves away from zero)."""
    q = run_quality(scored_all, runs)
    long = q.unpivot(["run_id", "model_name"], COMPARISON_METRICS, "metric", "value")
    return long.select("metric", "run_id", "model_name", F.round("value", 4).alias("value"))


def select_champion(scored_all: DataFrame, runs: DataFrame) -> DataFrame:
    """All of ``runs`` ranked by Precision@100, those without usable scores last, ties by model order then run id; rank 1 is the champion."""
    pk = precision_at_k(scored_all, 100, ["run_id"]).select(
        "run_id", F.col("precision_at_k").alias("precision_at_100"))
    per_run = runs.select("run_id", "model_name").join(pk, "run_id", "left")
    # One row per run: the window below orders a table the size of the run registry.
    w = Window.orderBy(F.col("precision_at_100").desc_nulls_last(), _model_rank(), F.col("run_id"))
    ranked = per_run.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("run_id", "model_name", "precision_at_100", "rank",
                         (F.col("rank") == 1).alias("champion"))


NOT_READY = "NEEDS IMPROVEMENT"


def deployment_status(p: Column) -> Column:
    """What a Precision@100 allows: deployment, acceptable deployment, or neither."""
    return (F.when(p >= TARGET_PRECISION, F.lit("READY FOR DEPLOYMENT"))
            .when(p >= ACCEPTABLE_PRECISION, F.lit("ACCEPTABLE FOR DEPLOYMENT"))
            .otherwise(F.lit(NOT_READY)))


def deployment_gate(champions: DataFrame) -> DataFrame:
    """Status of the champion against the target, acceptance level and heuristic baseline."""
    p = F.col("precision_at_100")
    return champions.where(F.col("champion")).select(
        "run_id", "precision_at_100", deployment_status(p).alias("status"),
        (p > HEURISTIC_PRECISION).alias("beats_heuristic"),
        (p >= F.lit(HEURISTIC_PRECISION * MINIMUM_MARGIN)).alias("meets_minimum"),
    )


# Reference SQL (DuckDB) stating what each query returns over the stored tables, used by the
# tests. The evaluated run is the random-forest run that has stored scores.
SCORED_ROWS_SQL = """
run AS (
  SELECT min(s.run_id) AS run_id
  FROM (SELECT DISTINCT run_id FROM model_scores) s
  JOIN model_runs r ON r.run_id = s.run_id
  WHERE r.model_name = 'random_forest'
),
scored_all AS (
  SELECT s.run_id, s.startup_id, s.score, t.high_traction, t.sector, t.location, t.tier1_location
  FROM (SELECT DISTINCT run_id, startup_id, score FROM model_scores WHERE score IS NOT NULL) s
  JOIN startups t ON t.startup_id = s.startup_id
),
scored AS (SELECT * FROM scored_all WHERE run_id = (SELECT run_id FROM run))"""

TOP_K_SQL = "WITH" + SCORED_ROWS_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, startup_id) AS INTEGER) AS rank,
         startup_id, score, high_traction
  FROM scored) WHERE rank <= 100"""

TOP_K_PER_GROUP_SQL = "WITH" + SCORED_ROWS_SQL + """
SELECT * FROM (
  SELECT sector AS segment,
         CAST(row_number() OVER (PARTITION BY sector ORDER BY score DESC, startup_id) AS INTEGER) AS rank,
         startup_id, score, high_traction
  FROM scored WHERE sector IS NOT NULL) WHERE rank <= 100"""

CONFUSION_MATRIX_SQL = "WITH" + SCORED_ROWS_SQL + """
SELECT count_if(high_traction <> 1 AND score < 0.5) AS tn,
       count_if(high_traction <> 1 AND score >= 0.5) AS fp,
       count_if(high_traction = 1 AND score < 0.5) AS fn,
       count_if(high_traction = 1 AND score >= 0.5) AS tp
FROM scored"""

CLASSIFICATION_METRICS_SQL = "WITH" + SCORED_ROWS_SQL + """,
c AS (
  SELECT count_if(high_traction <> 1 AND score < 0.5) AS tn,
         count_if(high_traction <> 1 AND score >= 0.5) AS fp,
         count_if(high_traction = 1 AND score < 0.5) AS fn,
         count_if(high_traction = 1 AND score >= 0.5) AS tp
  FROM scored)
SELECT CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c"""

ROC_AUC_SQL = "WITH" + SCORED_ROWS_SQL + """,
per AS (SELECT score, count_if(high_traction = 1) AS pos, count_if(high_traction <> 1) AS neg
        FROM scored GROUP BY score),
cum AS (SELECT pos, neg,
               coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
        FROM per)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM cum"""

ROC_CURVE_SQL = "WITH" + SCORED_ROWS_SQL + """,
per AS (SELECT score, count_if(high_traction = 1) AS pos, count_if(high_traction <> 1) AS neg
        FROM scored GROUP BY score),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N, count(*) AS m FROM per),
pts AS (
  SELECT score, pos, neg,
         row_number() OVER (ORDER BY score DESC) AS i,
         sum(pos) OVER (ORDER BY score DESC) AS tp,
         sum(neg) OVER (ORDER BY score DESC) AS fp,
         lead(pos) OVER (ORDER BY score DESC) AS pos_next,
         lead(neg) OVER (ORDER BY score DESC) AS neg_next
  FROM per),
kept AS (
  SELECT p.* FROM pts p, tot
  WHERE tot.m <= 2 OR p.i = 1 OR p.i = tot.m OR p.pos_next <> p.pos OR p.neg_next <> p.neg)
SELECT * FROM (
  SELECT 0 AS point, 'infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
  FROM tot WHERE P > 0 AND N > 0
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS point, score AS threshold,
         fp / tot.N AS fpr, tp / tot.P AS tpr
  FROM kept, tot WHERE tot.P > 0 AND tot.N > 0)"""

PRECISION_AT_K_SQL = "WITH" + SCORED_ROWS_SQL + """,
head AS (SELECT * FROM scored ORDER BY score DESC, startup_id LIMIT 100)
SELECT CAST(count(*) AS INTEGER) AS k_used, CAST(count_if(high_traction = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) > 0 THEN count_if(high_traction = 1) / count(*) END AS precision_at_k
FROM head"""

LIFT_VS_BASELINES_SQL = "WITH" + SCORED_ROWS_SQL + """,
head AS (SELECT * FROM scored ORDER BY score DESC, startup_id LIMIT 100),
p AS (SELECT CASE WHEN count(*) > 0 THEN count_if(high_traction = 1) / count(*) END AS p FROM head),
b AS (SELECT avg(high_traction) AS b FROM scored)
SELECT p AS precision_at_k, b AS base_rate,
       CASE WHEN b <> 0 THEN (p - b) / b * 100 END AS lift_vs_base_pct,
       (p - 0.30) / 0.30 * 100 AS lift_vs_heuristic_pct,
       0.40 - p AS gap_to_target,
       p >= 0.40 AS meets_target
FROM p, b"""

THRESHOLD_SWEEP_SQL = "WITH" + SCORED_ROWS_SQL + """,
head AS (SELECT * FROM scored ORDER BY score DESC, startup_id LIMIT 100),
pk AS (SELECT CASE WHEN count(*) > 0 THEN count_if(high_traction = 1) / count(*) END AS p FROM head),
grid AS (SELECT range AS i FROM range(10, 90))
SELECT g.i / 100.0 AS threshold, pk.p AS precision_at_k,
       CAST((SELECT count(*) FROM head WHERE score >= g.i / 100.0) AS BIGINT) AS selected,
       (SELECT CASE WHEN count(*) > 0 THEN count_if(high_traction = 1) / count(*) END
        FROM head WHERE score >= g.i / 100.0) AS precision_above_threshold,
       g.i = 10 AS best
FROM grid g, pk"""

PER_RUN_SQL = """
scored_all AS (
  SELECT s.run_id, s.startup_id, s.score, t.high_traction
  FROM (SELECT DISTINCT run_id, startup_id, score FROM model_scores WHERE score IS NOT NULL) s
  JOIN startups t ON t.startup_id = s.startup_id
),
counts AS (
  SELECT run_id,
         count_if(high_traction <> 1 AND score < 0.5) AS tn, count_if(high_traction <> 1 AND score >= 0.5) AS fp,
         count_if(high_traction = 1 AND score < 0.5) AS fn, count_if(high_traction = 1 AND score >= 0.5) AS tp
  FROM scored_all GROUP BY run_id),
per AS (SELECT run_id, score, count_if(high_traction = 1) AS pos, count_if(high_traction <> 1) AS neg
        FROM scored_all GROUP BY run_id, score),
cum AS (SELECT run_id, pos, neg,
               coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
        FROM per),
auc AS (SELECT run_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
        FROM cum GROUP BY run_id),
ranked AS (SELECT run_id, high_traction,
                  row_number() OVER (PARTITION BY run_id ORDER BY score DESC, startup_id) AS r
           FROM scored_all),
pk AS (SELECT run_id, count_if(high_traction = 1) / count(*) AS precision_at_100
       FROM ranked WHERE r <= 100 GROUP BY run_id),
quality AS (
  SELECT u.run_id, r.model_name,
         CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
         a.roc_auc, p.precision_at_100
  FROM (SELECT DISTINCT run_id FROM model_scores) u LEFT JOIN counts c ON c.run_id = u.run_id
  LEFT JOIN auc a ON a.run_id = u.run_id LEFT JOIN pk p ON p.run_id = u.run_id
  LEFT JOIN model_runs r ON r.run_id = u.run_id)"""

MODEL_COMPARISON_SQL = "WITH" + PER_RUN_SQL + """
SELECT metric, run_id, model_name, round(value, 4) AS value
FROM quality UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, precision, recall, f1, roc_auc, precision_at_100))"""

_CHAMPION_SQL = """,
champ AS (
  SELECT q.run_id, q.model_name, q.precision_at_100,
         CAST(row_number() OVER (ORDER BY q.precision_at_100 DESC NULLS LAST,
              CASE q.model_name WHEN 'logistic_regression' THEN 0 WHEN 'decision_tree' THEN 1
                                WHEN 'random_forest' THEN 2 ELSE 3 END, q.run_id) AS INTEGER) AS rank
  FROM quality q)"""

SELECT_CHAMPION_SQL = "WITH" + PER_RUN_SQL + _CHAMPION_SQL + """
SELECT run_id, model_name, precision_at_100, rank, rank = 1 AS champion FROM champ"""

DEPLOYMENT_GATE_SQL = "WITH" + PER_RUN_SQL + _CHAMPION_SQL + """
SELECT run_id, precision_at_100,
       CASE WHEN precision_at_100 >= 0.40 THEN 'READY FOR DEPLOYMENT'
            WHEN precision_at_100 >= 0.35 THEN 'ACCEPTABLE FOR DEPLOYMENT'
            ELSE 'NEEDS IMPROVEMENT' END AS status,
       precision_at_100 > 0.30 AS beats_heuristic,
       precision_at_100 >= 0.30 * 1.05 AS meets_minimum
FROM champ WHERE rank = 1"""
