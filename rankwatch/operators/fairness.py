"""Fairness audit of a ranking: Precision@K inside each segment of each dimension, its spread
across segments, floor and variance gates, and the tier-1 cohort gap.

Segments are exact stored values (case and blanks matter); NULL belongs to no segment. A
segment's precision is computed over its *own* top min(K, size) rows, so every segment is a
group of a salted top-K (a segment holding most of the rows is spread over many tasks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.operators.evaluation import SCORED_ROWS_SQL, precision_at_k

DIMENSIONS = ["sector", "location"]
# Coefficient-of-variation limits (percent) per dimension; the audit judges sectors at 16 and
# locations at 15.
CV_LIMITS = {"sector": 16.0, "location": 15.0}
PRECISION_FLOOR = 0.30
MIN_SEGMENT_ROWS = 10
COHORT_GAP_LIMITS = (0.05, 0.15)


def segment_rows(scored: DataFrame, dimensions: Sequence[str] = DIMENSIONS,
                 by: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per (row, dimension) with the row's segment in that dimension."""
    ids = [*by, "startup_id", "score", "high_traction"]
    long = scored.unpivot(ids, list(dimensions), "dimension", "segment")
    return long.where(F.col("segment").isNotNull())


def segment_precision(scored: DataFrame, k: int = 100, dimensions: Sequence[str] = DIMENSIONS,
                      min_rows: int = MIN_SEGMENT_ROWS, floor: float = PRECISION_FLOOR,
                      by: Sequence[str] = ()) -> DataFrame:
    """Per dimension and segment: size, sufficiency, k used, Precision@K and the floor verdict."""
    keys = [*by, "dimension", "segment"]
    seg = segment_rows(scored, dimensions, by)
    sizes = seg.groupBy(*keys).agg(F.count("*").alias("segment_size"))
    pk = precision_at_k(seg, k, keys).select(*keys, "precision_at_k")
    sufficient = F.col("segment_size") >= F.lit(min_rows)
    precision = F.when(sufficient, F.col("precision_at_k"))
    return sizes.join(pk, keys, "left").select(
        *keys, "segment_size", sufficient.alias("sufficient"),
        F.least(F.lit(k).cast("long"), F.col("segment_size")).cast("int").alias("k_used"),
        precision.alias("precision_at_k"),
        F.when(sufficient, precision >= F.lit(floor)).alias("passes_floor"),
    )


def _dimension_frame(spark_df: DataFrame, dimensions: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One row per (by..., dimension) so that dimensions without qualifying segments still report."""
    dims = F.explode(F.array(*[F.lit(d) for d in dimensions])).alias("dimension")
    if by:
        return spark_df.select(*by).distinct().select(*by, dims)
    return spark_df.sparkSession.range(1).select(dims)


def segment_dispersion(segments: DataFrame, dimensions: Sequence[str] = DIMENSIONS,
                       by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Unweighted mean, population standard deviation, extremes, range and CV% of the
    precisions of sufficient segments, per dimension; ``groups`` lists the groups of ``by`` that report even without segments."""
    p = F.col("precision_at_k")
    stats = (segments.where(F.col("sufficient"))
             .groupBy(*by, "dimension")
             .agg(F.count("*").alias("segments"), F.avg(p).alias("mean_precision"),
                  F.stddev_pop(p).alias("std_deviation"), F.min(p).alias("min_precision"),
                  F.max(p).alias("max_precision"),
                  F.bool_and(p >= F.lit(PRECISION_FLOOR)).alias("all_above_floor")))
    frame = _dimension_frame(segments if groups is None else groups, dimensions, by)
    out = frame.join(stats, [*by, "dimension"], "left")
    cv = F.when(F.col("mean_precision") != 0,
                F.col("std_deviation") / F.col("mean_precision") * F.lit(100.0))
    return out.select(
        *by, "dimension", F.coalesce(F.col("segments"), F.lit(0)).cast("long").alias("segments"),
        "mean_precision", "std_deviation", "min_precision", "max_precision",
        (F.col("max_precision") - F.col("min_precision")).alias("range"),
        cv.alias("cv_pct"),
        F.coalesce(F.col("all_above_floor"), F.lit(True)).alias("all_above_floor"),
    )


def _cv_limit(limits: dict[str, float]):
    expr = None
    for dim, limit in limits.items():
        cond = F.col("dimension") == F.lit(dim)
        expr = F.when(cond, F.lit(float(limit))) if expr is None else expr.when(cond, F.lit(float(limit)))
    return expr


def fairness_gate(dispersion: DataFrame, limits: dict[str, float] = CV_LIMITS,
                  by: Sequence[str] = ()) -> DataFrame:
    """Per dimension: every qualifying segment at or above the floor, and CV under the limit."""
    limit = _cv_limit(limits)
    passes_variance = F.coalesce(F.col("cv_pct") < limit, F.lit(False))
    return dispersion.select(
        *by, "dimension", "all_above_floor", "cv_pct", limit.alias("cv_limit"),
        passes_variance.alias("passes_variance"),
        (F.col("all_above_floor") & passes_variance).alias("passes"),
    )


def fairness_by_run(scored_all: DataFrame, runs: DataFrame) -> DataFrame:
    """The sector and location gates of all of ``runs``, side by side."""
    by = ["run_id"]
    disp = segment_dispersion(segment_precision(scored_all, by=by), by=by, groups=runs)
    gate = fairness_gate(disp, by=by)
    return disp.select("run_id", "dimension", "segments", "mean_precision", "cv_pct").join(
        gate.select("run_id", "dimension", "all_above_floor", "passes_variance", "passes"),
        ["run_id", "dimension"])


def cohort_precision(scored: DataFrame, k: int = 100, flag: str = "tier1_location") -> DataFrame:
    """Precision@K and size of the flag = 1 and flag = 0 cohorts (NULL flags in neither)."""
    rows = scored.where(F.col(flag).isin(0, 1)).withColumnRenamed(flag, "cohort")
    pk = precision_at_k(rows, k, ["cohort"]).select("cohort", "precision_at_k")
    sizes = rows.groupBy("cohort").agg(F.count("*").alias("rows"))
    return sizes.join(pk, "cohort", "left")


def cohort_gap(scored: DataFrame, k: int = 100, limits=COHORT_GAP_LIMITS) -> DataFrame:
    """Tier-1 versus other locations: both precisions, sizes, gap and both verdicts."""
    c = cohort_precision(scored, k)
    one = c.agg(
        F.max(F.when(F.col("cohort") == 1, F.col("precision_at_k"))).alias("tier1_precision"),
        F.max(F.when(F.col("cohort") == 0, F.col("precision_at_k"))).alias("other_precision"),
        F.coalesce(F.sum(F.when(F.col("cohort") == 1, F.col("rows"))), F.lit(0)).cast("long").alias("tier1_rows"),
        F.coalesce(F.sum(F.when(F.col("cohort") == 0, F.col("rows"))), F.lit(0)).cast("long").alias("other_rows"),
    )
    gap = F.col("tier1_precision") - F.col("other_precision")
    return one.select(
        "tier1_precision", "other_precision", "tier1_rows", "other_rows", gap.alias("gap"),
        (F.abs(gap) < F.lit(limits[0])).alias("within_005"),
        (F.abs(gap) < F.lit(limits[1])).alias("within_015"),
    )


def fairness_audit(scored: DataFrame, k: int = 100) -> tuple[DataFrame, DataFrame]:
    """Summary (overall, sector, location, tier_cohort) and the per-segment details table."""
    segments = segment_precision(scored, k)
    details = segments.where(F.col("sufficient")).select(
        F.col("dimension").alias("category"), "segment",
        F.col("precision_at_k").alias("precision"), F.col("segment_size"))
    overall = precision_at_k(scored, k).select(
        F.lit("overall").alias("dimension"), F.col("precision_at_k").alias("mean_precision"),
        F.lit(None).cast("double").alias("std_deviation"),
        F.lit(None).cast("double").alias("min_precision"),
        F.lit(None).cast("double").alias("max_precision"),
        (F.col("precision_at_k") >= F.lit(PRECISION_FLOOR)).alias("passes_floor"),
        F.lit(True).alias("passes_variance"))
    disp = segment_dispersion(segments)
    limit = _cv_limit(CV_LIMITS)
    dims = disp.select(
        "dimension", "mean_precision", "std_deviation", "min_precision", "max_precision",
        F.col("all_above_floor").alias("passes_floor"),
        F.coalesce(F.col("cv_pct") < limit, F.lit(False)).alias("passes_variance"))
    c = cohort_precision(scored, k)
    cohort = c.agg(
        F.min("precision_at_k").alias("lo"), F.max("precision_at_k").alias("hi"),
        F.count("precision_at_k").alias("n"),
        F.bool_and(F.col("precision_at_k") >= F.lit(PRECISION_FLOOR)).alias("floor_ok"),
    ).select(
        F.lit("tier_cohort").alias("dimension"), F.lit(None).cast("double").alias("mean_precision"),
        F.lit(None).cast("double").alias("std_deviation"),
        F.col("lo").alias("min_precision"), F.col("hi").alias("max_precision"),
        (F.coalesce(F.col("floor_ok"), F.lit(False)) & (F.col("n") == 2)).alias("passes_floor"),
        (F.coalesce((F.col("hi") - F.col("lo")) < F.lit(COHORT_GAP_LIMITS[1]), F.lit(False)) & (F.col("n") == 2)).alias("passes_variance"),
    )
    return overall.unionByName(dims).unionByName(cohort), details


def refreshed_segments(segments: DataFrame, listed: DataFrame, floor: float = PRECISION_FLOOR) -> DataFrame:
    """The new list of segments whose scores go to human review: every level that is ``listed`` already, and every judged
    segment whose precision is below the floor. Levels that cannot be judged keep their state."""
    judged = segments.where(F.col("sufficient")).select("dimension", F.col("segment").alias("level"), F.col("precision_at_k").alias("precision_at_100"))
    known = listed.select("dimension", "level", F.col("active").alias("was_active"), F.lit(True).alias("listed")).dropDuplicates(["dimension", "level"])
    below = F.col("precision_at_100") < F.lit(floor)
    was = F.coalesce("was_active", F.lit(False))
    return judged.join(known, ["dimension", "level"], "full").where(F.col("listed") | below).select(
        "dimension", "level", "precision_at_100", was.alias("was_active"), F.coalesce(below, was).alias("active"))


def rank_segments(segments: DataFrame) -> DataFrame:
    """Judged segments of each dimension numbered by precision and by size, both descending,
    with ties settled by segment name. The input has one row per segment, so the windows run
    over a handful of rows per dimension."""
    judged = segments.where(F.col("sufficient"))
    by_precision = Window.partitionBy("dimension").orderBy(F.col("precision_at_k").desc(), "segment")
    by_size = Window.partitionBy("dimension").orderBy(F.col("segment_size").desc(), "segment")
    return judged.select(
        "dimension", "segment", "precision_at_k", "segment_size",
        F.row_number().over(by_precision).alias("precision_rank"),
        F.row_number().over(by_size).alias("size_rank"))


# Reference SQL (DuckDB) for the fairness queries, over the scored rows of
# rankwatch.operators.evaluation.SCORED_ROWS_SQL.
SEGMENTS_SQL = """,
seg AS (
  SELECT 'sector' AS dimension, sector AS segment, startup_id, score, high_traction FROM scored WHERE sector IS NOT NULL
  UNION ALL
  SELECT 'location', location, startup_id, score, high_traction FROM scored WHERE location IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension, segment ORDER BY score DESC, startup_id) AS r FROM seg),
segp AS (
  SELECT dimension, segment, count(*) AS segment_size,
         count_if(r <= 100 AND high_traction = 1) / least(100, count(*)) AS p
  FROM ranked GROUP BY dimension, segment),
qual AS (SELECT * FROM segp WHERE segment_size >= 10),
dims AS (SELECT * FROM (VALUES ('sector', 16.0), ('location', 15.0)) v(dimension, cv_limit)),
disp AS (
  SELECT d.dimension, d.cv_limit, count(q.p) AS segments, avg(q.p) AS mean_precision,
         stddev_pop(q.p) AS std_deviation, min(q.p) AS min_precision, max(q.p) AS max_precision,
         coalesce(bool_and(q.p >= 0.30), true) AS all_above_floor
  FROM dims d LEFT JOIN qual q ON q.dimension = d.dimension GROUP BY d.dimension, d.cv_limit)"""

SEGMENT_PRECISION_AT_K_SQL = "WITH" + SCORED_ROWS_SQL + SEGMENTS_SQL + """
SELECT dimension, segment, segment_size, segment_size >= 10 AS sufficient,
       CAST(least(100, segment_size) AS INTEGER) AS k_used,
       CASE WHEN segment_size >= 10 THEN p END AS precision_at_k,
       CASE WHEN segment_size >= 10 THEN p >= 0.30 END AS passes_floor
FROM segp"""

SEGMENT_DISPERSION_SQL = "WITH" + SCORED_ROWS_SQL + SEGMENTS_SQL + """
SELECT dimension, segments, mean_precision, std_deviation, min_precision, max_precision,
       max_precision - min_precision AS range,
       CASE WHEN mean_precision <> 0 THEN std_deviation / mean_precision * 100 END AS cv_pct
FROM disp"""

FAIRNESS_GATE_SQL = "WITH" + SCORED_ROWS_SQL + SEGMENTS_SQL + """,
g AS (SELECT dimension, all_above_floor, cv_limit,
             CASE WHEN mean_precision <> 0 THEN std_deviation / mean_precision * 100 END AS cv_pct
      FROM disp)
SELECT dimension, all_above_floor, cv_pct, cv_limit,
       coalesce(cv_pct < cv_limit, false) AS passes_variance,
       all_above_floor AND coalesce(cv_pct < cv_limit, false) AS passes
FROM g"""

COHORT_SQL = """,
coh AS (
  SELECT tier1_location AS cohort, count(*) AS rows,
         count_if(r <= 100 AND high_traction = 1) / least(100, count(*)) AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY tier1_location ORDER BY score DESC, startup_id) AS r
        FROM scored WHERE tier1_location IN (0, 1))
  GROUP BY tier1_location)"""

COHORT_GAP_SQL = "WITH" + SCORED_ROWS_SQL + COHORT_SQL + """,
one AS (
  SELECT (SELECT p FROM coh WHERE cohort = 1) AS tier1_precision,
         (SELECT p FROM coh WHERE cohort = 0) AS other_precision,
         CAST(coalesce((SELECT rows FROM coh WHERE cohort = 1), 0) AS BIGINT) AS tier1_rows,
         CAST(coalesce((SELECT rows FROM coh WHERE cohort = 0), 0) AS BIGINT) AS other_rows)
SELECT *, tier1_precision - other_precision AS gap,
       abs(tier1_precision - other_precision) < 0.05 AS within_005,
       abs(tier1_precision - other_precision) < 0.15 AS within_015
FROM one"""

FAIRNESS_AUDIT_SQL = "WITH" + SCORED_ROWS_SQL + SEGMENTS_SQL + COHORT_SQL + """,
head AS (SELECT * FROM scored ORDER BY score DESC, startup_id LIMIT 100),
overall AS (SELECT CASE WHEN count(*) > 0 THEN count_if(high_traction = 1) / count(*) END AS p FROM head)
SELECT 'overall' AS dimension, p AS mean_precision, NULL::DOUBLE AS std_deviation,
       NULL::DOUBLE AS min_precision, NULL::DOUBLE AS max_precision,
       p >= 0.30 AS passes_floor, true AS passes_variance
FROM overall
UNION ALL
SELECT dimension, mean_precision, std_deviation, min_precision, max_precision,
       all_above_floor, coalesce(std_deviation / nullif(mean_precision, 0) * 100 < cv_limit, false)
FROM disp
UNION ALL
SELECT 'tier_cohort', NULL, NULL, min(p), max(p),
       coalesce(bool_and(p >= 0.30), false) AND count(p) = 2,
       coalesce(max(p) - min(p) < 0.15, false)
FROM coh"""

FAIRNESS_DETAILS_SQL = "WITH" + SCORED_ROWS_SQL + SEGMENTS_SQL + """
SELECT dimension AS category, segment, p AS precision, segment_size
FROM qual"""

RANK_SEGMENTS_SQL = "WITH" + SCORED_ROWS_SQL + SEGMENTS_SQL + """
SELECT dimension, segment, p AS precision_at_k, segment_size,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY p DESC, segment) AS INTEGER) AS precision_rank,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY segment_size DESC, segment) AS INTEGER) AS size_rank
FROM qual"""

FAIRNESS_BY_RUN_SQL = """WITH
scored_all AS (
  SELECT s.run_id, s.startup_id, s.score, t.high_traction, t.sector, t.location
  FROM (SELECT DISTINCT run_id, startup_id, score FROM model_scores WHERE score IS NOT NULL) s
  JOIN startups t ON t.startup_id = s.startup_id),
seg AS (
  SELECT run_id, 'sector' AS dimension, sector AS segment, startup_id, score, high_traction FROM scored_all WHERE sector IS NOT NULL
  UNION ALL
  SELECT run_id, 'location', location, startup_id, score, high_traction FROM scored_all WHERE location IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, dimension, segment ORDER BY score DESC, startup_id) AS r FROM seg),
segp AS (SELECT run_id, dimension, segment, count(*) AS n,
                count_if(r <= 100 AND high_traction = 1) / least(100, count(*)) AS p
         FROM ranked GROUP BY run_id, dimension, segment),
frame AS (SELECT r.run_id, d.dimension, d.cv_limit
          FROM (SELECT DISTINCT run_id FROM model_scores) r,
               (VALUES ('sector', 16.0), ('location', 15.0)) d(dimension, cv_limit)),
disp AS (
  SELECT f.run_id, f.dimension, f.cv_limit, count(q.p) AS segments, avg(q.p) AS mean_precision,
         CASE WHEN avg(q.p) <> 0 THEN stddev_pop(q.p) / avg(q.p) * 100 END AS cv_pct,
         coalesce(bool_and(q.p >= 0.30), true) AS all_above_floor
  FROM frame f LEFT JOIN (SELECT * FROM segp WHERE n >= 10) q
    ON q.run_id = f.run_id AND q.dimension = f.dimension
  GROUP BY f.run_id, f.dimension, f.cv_limit)
SELECT run_id, dimension, segments, mean_precision, cv_pct, all_above_floor,
       coalesce(cv_pct < cv_limit, false) AS passes_variance,
       all_above_floor AND coalesce(cv_pct < cv_limit, false) AS passes
FROM disp"""
