"""Profiling of the training table: size and missing cells, per-column missing counts, level
frequencies, label balance, numeric summaries, flag prevalence, group medians, label rates by
group and flag cohorts.

A value is missing when it is NULL, or NaN or infinite in a DOUBLE column; empty text is not
missing. Text levels are exact stored values (case, blanks and Unicode form matter). Every
statistic is one aggregation with map-side combine; wide per-column results are produced by
unpivoting the aggregated row, never by scanning once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwatch.functions.columns import finite, is_missing
from rankwatch.operators.ordering import exact_medians
from rankwatch.sources.tables import CATEGORY_COLUMNS, LABEL, NUMERIC_COLUMNS

FLAG_COLUMNS = ["has_customers", "tier1_location", "hot_sector", "high_traction"]
GROUP_DIMENSIONS = ["sector", "location", "funding_stage"]
# The funding stages in their natural order.
STAGE_ORDER = ["Pre-seed", "Seed", "Series A"]


def _missing_flags(df: DataFrame) -> list:
    return [(f.name, is_missing(F.col(f.name), isinstance(f.dataType, T.DoubleType)))
            for f in df.schema.fields]


def table_profile(df: DataFrame) -> DataFrame:
    """One row: rows, columns, positive rate and missing cells with their share."""
    flags = _missing_flags(df)
    missing = sum((F.count_if(m) for _, m in flags), F.lit(0))
    ncols = len(df.columns)
    agg = df.agg(F.count("*").alias("rows"), F.avg(F.col(LABEL).cast("double")).alias("positive_rate"),
                 missing.alias("missing_cells"))
    return agg.select("rows", F.lit(ncols).alias("columns"), "positive_rate",
                      F.col("missing_cells").cast("long").alias("missing_cells"),
                      F.try_divide(F.col("missing_cells").cast("double"),
                                   F.col("rows") * F.lit(ncols)).alias("missing_share"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: missing values and rows (one aggregation, then unpivoted)."""
    flags = _missing_flags(df)
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(m).alias(n) for n, m in flags])
    long = agg.unpivot(["_rows"], [n for n, _ in flags], "column_name", "missing")
    return long.select("column_name", F.col("missing").cast("long").alias("missing"),
                       F.col("_rows").alias("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    c = missing_counts(df)
    return c.where(F.col("missing") > 0).select(
        "column_name", "missing", (F.col("missing") / F.col("rows")).alias("missing_rate"))


def category_long(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, level) pairs of the non-NULL values of text columns."""
    ids = [c for c in df.columns if c not in columns]
    return (df.unpivot(ids, list(columns), "column_name", "level")
            .where(F.col("level").isNotNull()))


def value_frequencies(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Count, share and frequency rank of each level (ties by level in code-point order)."""
    counts = (category_long(df.select(*columns), columns)
              .groupBy("column_name", "level").agg(F.count("*").alias("count")))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    # The window is partitioned by column over distinct levels only.
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("level"))
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "level", "count", (F.col("count") / F.col("_total")).alias("share"),
                    F.row_number().over(w).cast("int").alias("rank")))


def class_imbalance(df: DataFrame) -> DataFrame:
    y = F.col(LABEL)
    agg = df.agg(F.count_if(y == 0).alias("negatives"), F.count_if(y == 1).alias("positives"))
    return agg.select("negatives", "positives",
                      F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("ratio"))


def numeric_long(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, value) for present (finite) numeric values, as doubles."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), finite(F.col(c).cast("double")).alias("value"))
        for c in columns]))
    return df.select(pairs.alias("kv")).select("kv.*").where(F.col("value").isNotNull())


def _column_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))


def numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, exact median, sample standard deviation, min and max per numeric column."""
    long = numeric_long(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    med = exact_medians(long, "value", ["column_name"])
    out = _column_frame(df, columns).join(stats, "column_name", "left").join(med, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean", "median", "std", "min", "max")


def flag_prevalence(df: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.count_if(F.col(c) == 1).alias(f"{c}__1")]
    row = df.agg(*aggs)
    parts = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                 F.col(f"{c}__1").alias("ones")) for c in columns]))
    long = row.select(parts.alias("kv")).select("kv.*")
    return long.withColumn("share", F.try_divide(F.col("ones").cast("double"), F.col("non_null")))


def group_median(df: DataFrame, group: str = "funding_stage",
                 value: str = "initial_funding_amount") -> DataFrame:
    """Exact median of a measure per exact group value (NULL group excluded)."""
    rows = df.where(F.col(group).isNotNull()).select(group, finite(F.col(value).cast("double")).alias(value))
    sizes = rows.groupBy(group).agg(F.count("*").alias("startups"))
    med = exact_medians(rows, value, [group], out="median_funding")
    return sizes.join(med, group, "left")


def approx_group_median(df: DataFrame, group: str = "funding_stage",
                        value: str = "initial_funding_amount", accuracy: int = 10_000) -> DataFrame:
    """Median per group within a rank error of about m / accuracy, from bounded sketches."""
    rows = df.where(F.col(group).isNotNull()).select(group, finite(F.col(value).cast("double")).alias("v"))
    return rows.groupBy(group).agg(
        F.count("*").alias("startups"),
        F.percentile_approx("v", 0.5, accuracy).alias("approx_median_funding"))


def label_rate_by_group(df: DataFrame, dimensions: Sequence[str] = GROUP_DIMENSIONS) -> DataFrame:
    overall = df.agg(F.avg(F.col(LABEL).cast("double")).alias("r")).first()["r"]
    long = (df.select(LABEL, *dimensions).unpivot([LABEL], list(dimensions), "dimension", "level")
            .where(F.col("level").isNotNull()))
    return (long.groupBy("dimension", "level")
            .agg(F.count("*").alias("startups"), F.avg(F.col(LABEL).cast("double")).alias("positive_rate"))
            .withColumn("overall_rate", F.lit(overall).cast("double")))


def cohort_contrast(df: DataFrame, flags: Sequence[str] = ("tier1_location", "hot_sector"),
                    value: str = "initial_funding_amount") -> DataFrame:
    v = finite(F.col(value).cast("double"))
    y = F.col(LABEL).cast("double")
    aggs = []
    for f in flags:
        aggs += [F.avg(F.when(F.col(f) == 1, v)).alias(f"{f}__m1"), F.avg(F.when(F.col(f) == 0, v)).alias(f"{f}__m0"),
                 F.avg(F.when(F.col(f) == 1, y)).alias(f"{f}__r1"), F.avg(F.when(F.col(f) == 0, y)).alias(f"{f}__r0")]
    row = df.agg(*aggs)
    parts = F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag_column"), F.col(f"{f}__m1").alias("mean_funding_1"),
                 F.col(f"{f}__m0").alias("mean_funding_0"), F.col(f"{f}__r1").alias("rate_1"),
                 F.col(f"{f}__r0").alias("rate_0")) for f in flags]))
    long = row.select(parts.alias("kv")).select("kv.*")
    m1, m0 = F.col("mean_funding_1"), F.col("mean_funding_0")
    return long.select(
        "flag_column", "mean_funding_1", "mean_funding_0", (m1 - m0).alias("funding_difference"),
        F.when(m0 != 0, (m1 / m0 - 1) * 100).alias("funding_lift_pct"), "rate_1", "rate_0",
        (F.col("rate_1") - F.col("rate_0")).alias("rate_lift"))


def stage_label_rates(df: DataFrame, stages: Sequence[str] = STAGE_ORDER) -> DataFrame:
    """Positive rate per stage on the fixed ordered stage domain; empty stages kept, others dropped."""
    domain = df.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(s) for s in stages]))).select(
        F.col("col").alias("funding_stage"), (F.col("pos") + 1).cast("int").alias("stage_order"))
    agg = (df.where(F.col("funding_stage").isin(*stages)).groupBy("funding_stage")
           .agg(F.count("*").alias("startups"), F.avg(F.col(LABEL).cast("double")).alias("label_rate")))
    return domain.join(agg, "funding_stage", "left").select(
        "funding_stage", "stage_order", F.coalesce(F.col("startups"), F.lit(0)).alias("startups"),
        "label_rate")


# Reference SQL (DuckDB) for the profiling queries over the stored startup table.
_MISSING = " + ".join(
    [f"count_if({c} IS NULL)" for c in ["startup_id", *CATEGORY_COLUMNS, "team_size", "months_since_founded",
                                        "has_customers", "tier1_location", "hot_sector", "high_traction"]]
    + [f"count_if({c} IS NULL OR isnan({c}) OR isinf({c}))" for c in
       ["initial_funding_amount", "capital_efficiency", "market_timing", "pmf_score", "cac_efficiency",
        "burn_rate", "network_strength", "founder_commitment", "technical_moat", "revenue_growth",
        "prev_experience", "investor_quality"]])

TABLE_PROFILE_SQL = f"""
SELECT count(*) AS rows, 24 AS columns, avg(high_traction) AS positive_rate,
       CAST({_MISSING} AS BIGINT) AS missing_cells,
       ({_MISSING}) / (count(*) * 24) AS missing_share
FROM startups"""

NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM startups),
m AS (
  UNPIVOT (SELECT
    count_if(startup_id IS NULL) AS startup_id, count_if(sector IS NULL) AS sector,
    count_if(location IS NULL) AS location, count_if(funding_stage IS NULL) AS funding_stage,
    count_if(founder_background IS NULL) AS founder_background, count_if(team_diversity IS NULL) AS team_diversity,
    count_if(initial_funding_amount IS NULL OR NOT isfinite(initial_funding_amount)) AS initial_funding_amount,
    count_if(team_size IS NULL) AS team_size, count_if(months_since_founded IS NULL) AS months_since_founded,
    count_if(capital_efficiency IS NULL OR NOT isfinite(capital_efficiency)) AS capital_efficiency,
    count_if(market_timing IS NULL OR NOT isfinite(market_timing)) AS market_timing,
    count_if(pmf_score IS NULL OR NOT isfinite(pmf_score)) AS pmf_score,
    count_if(cac_efficiency IS NULL OR NOT isfinite(cac_efficiency)) AS cac_efficiency,
    count_if(burn_rate IS NULL OR NOT isfinite(burn_rate)) AS burn_rate,
    count_if(network_strength IS NULL OR NOT isfinite(network_strength)) AS network_strength,
    count_if(founder_commitment IS NULL OR NOT isfinite(founder_commitment)) AS founder_commitment,
    count_if(technical_moat IS NULL OR NOT isfinite(technical_moat)) AS technical_moat,
    count_if(revenue_growth IS NULL OR NOT isfinite(revenue_growth)) AS revenue_growth,
    count_if(has_customers IS NULL) AS has_customers,
    count_if(prev_experience IS NULL OR NOT isfinite(prev_experience)) AS prev_experience,
    count_if(investor_quality IS NULL OR NOT isfinite(investor_quality)) AS investor_quality,
    count_if(tier1_location IS NULL) AS tier1_location, count_if(hot_sector IS NULL) AS hot_sector,
    count_if(high_traction IS NULL) AS high_traction
  FROM t) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing / (SELECT count(*) FROM startups) AS missing_rate
FROM m WHERE missing > 0"""

_CATEGORY_LONG_SQL = """
cat AS (
  SELECT 'sector' AS column_name, sector AS level FROM startups
  UNION ALL SELECT 'location', location FROM startups
  UNION ALL SELECT 'funding_stage', funding_stage FROM startups
  UNION ALL SELECT 'founder_background', founder_background FROM startups
  UNION ALL SELECT 'team_diversity', team_diversity FROM startups)"""

VALUE_FREQUENCIES_SQL = "WITH" + _CATEGORY_LONG_SQL + """,
c AS (SELECT column_name, level, count(*) AS count FROM cat WHERE level IS NOT NULL GROUP BY column_name, level)
SELECT column_name, level, count, count / sum(count) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, level) AS INTEGER) AS rank
FROM c"""

CLASS_IMBALANCE_SQL = """
SELECT count_if(high_traction = 0) AS negatives, count_if(high_traction = 1) AS positives,
       CASE WHEN count_if(high_traction = 1) > 0 THEN count_if(high_traction = 0) / count_if(high_traction = 1) END AS ratio
FROM startups"""

_NUMERIC_LONG_SQL = "num AS (\n  " + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM startups" for c in NUMERIC_COLUMNS
) + "),\nvals AS (SELECT * FROM num WHERE value IS NOT NULL AND isfinite(value)),\ncols AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{c}')" for c in NUMERIC_COLUMNS) + ") t(column_name))"

NUMERIC_SUMMARY_SQL = "WITH " + _NUMERIC_LONG_SQL + """,
s AS (SELECT column_name, count(*) AS count, avg(value) AS mean, median(value) AS median,
             stddev_samp(value) AS std, min(value) AS min, max(value) AS max
      FROM vals GROUP BY column_name)
SELECT c.column_name, CAST(coalesce(s.count, 0) AS BIGINT) AS count, s.mean, s.median, s.std, s.min, s.max
FROM cols c LEFT JOIN s ON s.column_name = c.column_name"""

FLAG_PREVALENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count_if({c} = 1) AS ones, "
    f"CASE WHEN count({c}) > 0 THEN count_if({c} = 1) / count({c}) END AS share FROM startups"
    for c in FLAG_COLUMNS)

GROUP_MEDIAN_SQL = """
SELECT funding_stage, count(*) AS startups,
       median(initial_funding_amount) FILTER (WHERE isfinite(initial_funding_amount)) AS median_funding
FROM startups WHERE funding_stage IS NOT NULL GROUP BY funding_stage"""

LABEL_RATE_BY_GROUP_SQL = """
WITH g AS (
  SELECT 'sector' AS dimension, sector AS level, high_traction FROM startups
  UNION ALL SELECT 'location', location, high_traction FROM startups
  UNION ALL SELECT 'funding_stage', funding_stage, high_traction FROM startups)
SELECT dimension, level, count(*) AS startups, avg(high_traction) AS positive_rate,
       (SELECT avg(high_traction) FROM startups) AS overall_rate
FROM g WHERE level IS NOT NULL GROUP BY dimension, level"""

COHORT_CONTRAST_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS flag_column, m1 AS mean_funding_1, m0 AS mean_funding_0, m1 - m0 AS funding_difference,
       CASE WHEN m0 <> 0 THEN (m1 / m0 - 1) * 100 END AS funding_lift_pct, r1 AS rate_1, r0 AS rate_0,
       r1 - r0 AS rate_lift
FROM (SELECT avg(initial_funding_amount) FILTER (WHERE {f} = 1 AND isfinite(initial_funding_amount)) AS m1,
             avg(initial_funding_amount) FILTER (WHERE {f} = 0 AND isfinite(initial_funding_amount)) AS m0,
             avg(high_traction) FILTER (WHERE {f} = 1) AS r1, avg(high_traction) FILTER (WHERE {f} = 0) AS r0
      FROM startups)""" for f in ("tier1_location", "hot_sector"))

STAGE_LABEL_RATES_SQL = """
SELECT d.funding_stage, CAST(d.stage_order AS INTEGER) AS stage_order, count(s.startup_id) AS startups,
       avg(s.high_traction) AS label_rate
FROM (VALUES ('Pre-seed', 1), ('Seed', 2), ('Series A', 3)) d(funding_stage, stage_order)
LEFT JOIN startups s ON s.funding_stage = d.funding_stage
GROUP BY d.funding_stage, d.stage_order"""
