"""Data-quality checks of the training table against the generator's targets: label balance,
sector and stage mix, funding orderings, value ranges and completeness, and the combined report
whose failures warn without stopping the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwatch.functions.columns import finite, is_missing
from rankwatch.operators.ordering import exact_medians
from rankwatch.sources.tables import LABEL

log = logging.getLogger(__name__)

# Generator targets: label rate band, largest sector share and the stage mix with tolerance.
LABEL_RATE_BAND = (0.13, 0.17)
MAX_SECTOR_SHARE = 0.25
STAGE_TARGETS = [("stage_pre_seed", "Pre-seed", 0.30), ("stage_seed", "Seed", 0.50),
                 ("stage_series_a", "Series A", 0.20)]
STAGE_TOLERANCE = 0.05
# Inclusive ranges: funding in thousands (missing fails), team size and months (missing skipped).
FUNDING_RANGE_K = (100.0, 5000.0)
TEAM_RANGE = (2, 20)
MONTHS_RANGE = (3, 36)
CRITICAL_COLUMNS = ["funding_stage", "sector", "location", LABEL]
MAX_MISSING_RATE = 0.06


def _check_rows(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """Small result table from (check, observed, passed) Column triples of a one-row frame."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), obs.cast("double").alias("observed"), ok.alias("passed"))
        for name, obs, ok in rows])).alias("kv")).select("kv.*")


def check_distributions(df: DataFrame) -> DataFrame:
    sectors = (df.where(F.col("sector").isNotNull()).groupBy("sector").count()
               .agg(F.max("count").alias("top"), F.sum("count").alias("n")))
    stage_aggs = [F.count_if(F.col("funding_stage") == s).alias(name) for name, s, _ in STAGE_TARGETS]
    base = df.agg(F.avg(F.col(LABEL).cast("double")).alias("rate"),
                  F.count("funding_stage").alias("stages"), *stage_aggs)
    top = sectors.first()
    top_share = (top["top"] / top["n"]) if top and top["n"] else None
    lo, hi = LABEL_RATE_BAND
    rate = F.col("rate")
    rows = [("class_balance", rate, (rate >= lo) & (rate <= hi)),
            ("sector_constraint", F.lit(top_share), F.lit(top_share is not None and top_share <= MAX_SECTOR_SHARE))]
    stage_ok = []
    for name, _, target in STAGE_TARGETS:
        share = F.coalesce(F.try_divide(F.col(name).cast("double"), F.col("stages")), F.lit(0.0))
        ok = (share >= F.lit(round(target - STAGE_TOLERANCE, 10))) & (share <= F.lit(round(target + STAGE_TOLERANCE, 10)))
        rows.append((name, share, ok))
        stage_ok.append(ok)
    all_ok = stage_ok[0] & stage_ok[1] & stage_ok[2]
    rows.append(("stage_distribution", F.lit(None), all_ok))
    return _check_rows(base, rows)


def check_orderings(df: DataFrame) -> DataFrame:
    f = finite(F.col("initial_funding_amount").cast("double"))
    rows = df.select(F.col("funding_stage"), F.col("tier1_location"), f.alias("funding"))
    med = exact_medians(rows.where(F.col("funding_stage").isin("Series A", "Seed")), "funding",
                        ["funding_stage"]).collect()
    medians = {r["funding_stage"]: r["median"] for r in med}
    means = rows.agg(F.avg(F.when(F.col("tier1_location") == 1, F.col("funding"))).alias("l"),
                     F.avg(F.when(F.col("tier1_location") == 0, F.col("funding"))).alias("r"))
    a, s = medians.get("Series A"), medians.get("Seed")
    pairs = [("series_a_over_seed", F.lit(a).cast("double"), F.lit(s).cast("double")),
             ("tier1_over_rest", F.col("l"), F.col("r"))]
    return means.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), lv.alias("left_value"), rv.alias("right_value"),
                 F.coalesce(lv > rv, F.lit(False)).alias("passed")) for n, lv, rv in pairs])).alias("kv")
    ).select("kv.*")


def check_ranges(df: DataFrame) -> DataFrame:
    fk = finite(F.col("initial_funding_amount").cast("double")) / 1000.0
    team, months = F.col("team_size"), F.col("months_since_founded")
    agg = df.agg(
        F.count_if(fk.isNull() | ~fk.between(*FUNDING_RANGE_K)).alias("funding_range"),
        F.count_if(team.isNotNull() & ~team.between(*TEAM_RANGE)).alias("team_size_range"),
        F.count_if(months.isNotNull() & ~months.between(*MONTHS_RANGE)).alias("months_range"))
    names = ["funding_range", "team_size_range", "months_range"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("violations"), (F.col(n) == 0).alias("passed"))
        for n in names])).alias("kv")).select("kv.*")


def check_completeness(df: DataFrame) -> DataFrame:
    fields = {f.name: isinstance(f.dataType, T.DoubleType) for f in df.schema.fields}
    critical = sum((F.count_if(is_missing(F.col(c), fields[c])) for c in CRITICAL_COLUMNS), F.lit(0))
    others = [c for c in df.columns if c not in CRITICAL_COLUMNS]
    agg = df.agg(F.count("*").alias("rows"), critical.alias("critical"),
                 *[F.count_if(is_missing(F.col(c), fields[c])).alias(c) for c in others])
    worst = F.greatest(*[F.try_divide(F.col(c).cast("double"), F.col("rows")) for c in others])
    return _check_rows(agg, [
        ("no_missing_critical", F.col("critical"), F.col("critical") == 0),
        ("missing_values_controlled", worst, F.coalesce(worst <= F.lit(MAX_MISSING_RATE), F.lit(True))),
    ])


# The ten checks of the report, with the names the report uses for the ordering checks.
REPORT_CHECKS = ["class_balance", "sector_constraint", "stage_distribution", "funding_stage_correlation",
                 "tier1_funding_correlation", "funding_range", "team_size_range", "months_range",
                 "no_missing_critical", "missing_values_controlled"]


def quality_report(df: DataFrame) -> DataFrame:
    """All ten checks plus an overall verdict. A failed check is logged as a warning only."""
    dist = check_distributions(df).where(
        F.col("check").isin("class_balance", "sector_constraint", "stage_distribution"))
    order = check_orderings(df).select(
        F.when(F.col("check") == "series_a_over_seed", F.lit("funding_stage_correlation"))
        .otherwise(F.lit("tier1_funding_correlation")).alias("check"), "passed")
    ranges = check_ranges(df).select("check", "passed")
    complete = check_completeness(df).select("check", "passed")
    checks = dist.select("check", "passed").unionByName(order).unionByName(ranges).unionByName(complete)
    rows = checks.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    for name in failed:
        log.warning("data-quality check failed: %s", name)
    return df.sparkSession.createDataFrame([*map(tuple, rows), ("overall", not failed and len(rows) == 10)], "check string, passed boolean")


# Reference SQL (DuckDB) for the checks.
CHECK_DISTRIBUTIONS_SQL = """
WITH b AS (
  SELECT avg(high_traction) AS rate, count(funding_stage) AS stages,
         count_if(funding_stage = 'Pre-seed') AS pre, count_if(funding_stage = 'Seed') AS seed,
         count_if(funding_stage = 'Series A') AS a FROM startups),
s AS (SELECT max(c) / sum(c) AS top FROM (SELECT count(*) AS c FROM startups WHERE sector IS NOT NULL GROUP BY sector)),
sh AS (SELECT rate, coalesce(pre / nullif(stages, 0), 0) AS pre, coalesce(seed / nullif(stages, 0), 0) AS seed,
              coalesce(a / nullif(stages, 0), 0) AS a FROM b)
SELECT 'class_balance' AS "check", rate AS observed, rate BETWEEN 0.13 AND 0.17 AS passed FROM sh
UNION ALL SELECT 'sector_constraint', top, coalesce(top <= 0.25, false) FROM s
UNION ALL SELECT 'stage_pre_seed', pre, pre BETWEEN 0.25 AND 0.35 FROM sh
UNION ALL SELECT 'stage_seed', seed, seed BETWEEN 0.45 AND 0.55 FROM sh
UNION ALL SELECT 'stage_series_a', a, a BETWEEN 0.15 AND 0.25 FROM sh
UNION ALL SELECT 'stage_distribution', NULL, pre BETWEEN 0.25 AND 0.35 AND seed BETWEEN 0.45 AND 0.55
                                             AND a BETWEEN 0.15 AND 0.25 FROM sh"""

CHECK_ORDERINGS_SQL = """
WITH f AS (SELECT funding_stage, tier1_location, initial_funding_amount AS v FROM startups
           WHERE isfinite(initial_funding_amount)),
m AS (SELECT (SELECT median(v) FROM f WHERE funding_stage = 'Series A') AS a,
             (SELECT median(v) FROM f WHERE funding_stage = 'Seed') AS s,
             (SELECT avg(v) FROM f WHERE tier1_location = 1) AS l,
             (SELECT avg(v) FROM f WHERE tier1_location = 0) AS r)
SELECT 'series_a_over_seed' AS "check", a AS left_value, s AS right_value, coalesce(a > s, false) AS passed FROM m
UNION ALL SELECT 'tier1_over_rest', l, r, coalesce(l > r, false) FROM m"""

CHECK_RANGES_SQL = """
WITH c AS (
  SELECT count_if(initial_funding_amount IS NULL OR NOT isfinite(initial_funding_amount)
                  OR initial_funding_amount / 1000 NOT BETWEEN 100 AND 5000) AS f,
         count_if(team_size NOT BETWEEN 2 AND 20) AS t,
         count_if(months_since_founded NOT BETWEEN 3 AND 36) AS m
  FROM startups)
SELECT 'funding_range' AS "check", f AS violations, f = 0 AS passed FROM c
UNION ALL SELECT 'team_size_range', t, t = 0 FROM c
UNION ALL SELECT 'months_range', m, m = 0 FROM c"""
