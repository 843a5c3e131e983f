"""What stored scores are worth to analysts: a weekly replay of reviews, scores turned into success rates, and how sure
the champion's lead is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.functions.columns import confidence_band
from rankwatch.operators import evaluation as ev
from rankwatch.operators.features import HEURISTIC_FUNDING, HEURISTIC_STAGE
from rankwatch.operators.ordering import top_k_per_group
from rankwatch.session import checkpoint_dir

RESAMPLES = 1000
RESAMPLE_SEED = 42


# ---------------------------------------------------------------- weekly replay

def weekly_backtest(log: DataFrame, k: int = 100) -> DataFrame:
    """Success rate of every week's ``k`` best-scored startups, beside the heuristic rule's and the week's own.

    Weeks start on Monday, UTC. A startup counts once a week, by its last call with a score and a known outcome. The rule
    puts Series A startups with funding above two million first; ties go to the lower startup id everywhere.
    """
    usable = log.where(F.col("startup_id").isNotNull() & F.col("probability").isNotNull() & ~F.isnan("probability")
                       & F.col("high_traction").isin(0, 1))
    funding = F.col("initial_funding")
    rule = F.coalesce((F.col("funding_stage") == HEURISTIC_STAGE) & ~F.isnan(funding) & (funding > HEURISTIC_FUNDING), F.lit(False))
    # fixed-width fields only, so that the last call is found by a hash aggregation's partial results
    call = F.struct("ts", "log_id", F.col("probability").alias("score"), "high_traction", rule.alias("rule"))
    week = F.to_date(F.date_trunc("week", "ts")).alias("week_start")
    checkpoint_dir(log.sparkSession)
    last = usable.groupBy(week, "startup_id").agg(F.max(call).alias("call")).select(
        "week_start", "startup_id", "call.score", "call.high_traction", "call.rule").checkpoint(eager=True)

    def rate(order: list, name: str) -> DataFrame:
        head = top_k_per_group(last, ["week_start"], [*order, F.col("startup_id")], k, salt_key=F.col("startup_id"))
        return head.groupBy("week_start").agg(F.avg(ev.positive().cast("double")).alias(name))

    weeks = last.groupBy("week_start").agg(F.count("*").alias("startups"), F.avg(ev.positive().cast("double")).alias("base_rate"))
    found = (weeks.join(rate([F.col("score").desc()], "model_precision"), "week_start")
             .join(rate([F.col("rule").desc()], "heuristic_precision"), "week_start"))
    return found.withColumn("meets_target", F.col("model_precision") >= ev.TARGET_PRECISION)


# ---------------------------------------------------------------- calibration

def calibrate_scores(scored_all: DataFrame) -> DataFrame:
    """Every run's distinct scores with the success rate that they stand for, and the confidence band of both.

    The rate is the isotonic regression of the outcome on the score: it never falls as the score rises and keeps the run's
    total of positives. Rows are counted by score first, so a score that a third of all rows share is one point. Spark pools
    neighbouring points in every task; only pools reach the model, and n rows leave at most about n^(2/3) of them.
    """
    checkpoint_dir(scored_all.sparkSession)
    points = scored_all.groupBy("run_id", "score").agg(F.count("*").alias("rows"), F.count_if(ev.positive()).alias("positives")).checkpoint(eager=True)
    regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated")
    out = None
    for run in sorted(r["run_id"] for r in points.select("run_id").distinct().collect()):
        own = points.where(F.col("run_id") == run).withColumns(
            {"weight": F.col("rows").cast("double"), "rate": F.col("positives") / F.col("rows")})
        fitted = regression.fit(own).transform(own)
        out = fitted if out is None else out.unionByName(fitted)
    if out is None:
        out = points.withColumn("calibrated", F.lit(None).cast("double"))
    return out.select("run_id", "score", "rows", "positives", "calibrated", confidence_band(F.col("score")).alias("confidence"),
                      confidence_band(F.round("calibrated", 6)).alias("calibrated_confidence"))


# ---------------------------------------------------------------- stability of the champion

def _resampled(tops: dict[str, pd.DataFrame], startups: int, k: int, seed: int):
    """A function that draws resamples and gives (resample, run_id, precision, champion); runs are in the order that settles ties."""
    ids = np.unique(np.concatenate([t["startup_id"].to_numpy() for t in tops.values()]))
    places = {run: (np.searchsorted(ids, t["startup_id"].to_numpy()), t["high_traction"].to_numpy() == 1) for run, t in tops.items()}

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for number in batch["id"]:
                rng = np.random.default_rng([seed, int(number)])
                # of all draws, those that hit one of these startups; the rest change no head
                hits = rng.binomial(startups, len(ids) / startups)
                times = rng.multinomial(hits, np.full(len(ids), 1 / len(ids)))
                best, champion = -1.0, None
                own = []
                for run, (at, positive) in places.items():
                    taken = np.diff(np.minimum(np.cumsum(times[at]), k), prepend=0)
                    precision = taken[positive].sum() / taken.sum() if taken.any() else None
                    own.append((int(number), run, precision))
                    if precision is not None and precision > best:
                        best, champion = precision, run
                rows += [(*r, r[1] == champion) for r in own]
            yield pd.DataFrame(rows, columns=["resample", "run_id", "precision", "champion"])

    return draw


def champion_stability(scored_all: DataFrame, runs: DataFrame, startups: DataFrame, k: int = 100, resamples: int = RESAMPLES,
                       seed: int = RESAMPLE_SEED) -> DataFrame:
    """Spread of every run's Precision@K over resampled startups, and how often each run would be champion.

    A resample draws as many startups as there are, with replacement, for all runs alike. Only the best rows of a run can be
    among its first ``k`` drawn: of its 5k best rows, fewer than ``k`` draws come less than once in 10^60 resamples. So the ranking is
    computed once over all scores, and tasks share the resamples, each with a seed of its own. Runs without scores have share 0.
    """
    spark = scored_all.sparkSession
    champions = ev.select_champion(scored_all, runs).select("run_id", "model_name", "precision_at_100", "rank").collect()
    order = [r["run_id"] for r in sorted(champions, key=lambda r: (ev.model_place(r["model_name"]), r["run_id"]))]
    head = top_k_per_group(scored_all.select("run_id", "startup_id", "score", "high_traction"), ["run_id"], ev.rank_order(), 5 * k, salt_key=F.col("startup_id"))
    best = {run: rows.sort_values("rank") for run, rows in head.toPandas().groupby("run_id")}
    table = spark.createDataFrame([tuple(r)[:3] for r in champions], "run_id string, model_name string, precision_at_100 double")
    if not best:
        return table.withColumns({"low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"), "champion_share": F.lit(0.0)})
    draw = _resampled({run: best[run] for run in order if run in best}, startups.count(), k, seed)
    drawn = spark.range(resamples).mapInPandas(draw, "resample long, run_id string, precision double, champion boolean")
    spread = drawn.groupBy("run_id").agg(F.percentile("precision", F.lit(0.025)).alias("low"), F.percentile("precision", F.lit(0.975)).alias("high"),
                                         F.avg(F.col("champion").cast("double")).alias("champion_share"))
    return table.join(F.broadcast(spread), "run_id", "left").withColumn("champion_share", F.coalesce("champion_share", F.lit(0.0)))


# Reference SQL (DuckDB) of the weekly replay.
WEEKLY_BACKTEST_SQL = """
WITH calls AS (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, *,
         row_number() OVER (PARTITION BY date_trunc('week', ts), startup_id ORDER BY ts DESC, log_id DESC) AS latest
  FROM score_log
  WHERE startup_id IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability) AND high_traction IN (0, 1)),
ranked AS (
  SELECT week_start, high_traction,
         row_number() OVER (PARTITION BY week_start ORDER BY probability DESC, startup_id) AS by_model,
         row_number() OVER (PARTITION BY week_start ORDER BY coalesce(funding_stage = 'Series A' AND initial_funding > 2000000
                            AND NOT isnan(initial_funding), false) DESC, startup_id) AS by_rule
  FROM calls WHERE latest = 1)
SELECT week_start, count(*) AS startups, avg(high_traction) AS base_rate,
       avg(high_traction) FILTER (WHERE by_model <= 100) AS model_precision,
       avg(high_traction) FILTER (WHERE by_rule <= 100) AS heuristic_precision,
       avg(high_traction) FILTER (WHERE by_model <= 100) >= 0.40 AS meets_target
FROM ranked GROUP BY week_start"""
