"""Feature preparation: the generator's derived columns and additive prior, percentile ranks,
median imputation, one-hot levels, fixed-vocabulary encoding, class-balanced weights, the
documented heuristic rule and the wide table of stored model scores.

Text matches exactly (case and blanks matter); NaN and infinities count as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import finite, safe_ratio
from rankwatch.operators.ordering import broadcast_if_small, exact_medians, join_per_value, running_sums, top_k
from rankwatch.sources.tables import CATEGORY_COLUMNS, KEY, LABEL, NUMERIC_COLUMNS

# Funding stages in order, with the generator's funding range in thousands of dollars.
STAGES = ["Pre-seed", "Seed", "Series A"]
STAGE_FUNDING_K = {"Pre-seed": (100.0, 750.0), "Seed": (500.0, 2500.0), "Series A": (2000.0, 5000.0)}
# Tier-1 locations and hot sectors of the generator.
TIER1_LOCATIONS = ["Silicon Valley", "NYC", "Boston"]
HOT_SECTORS = ["AI", "Fintech"]
# Additive success prior: base, lift per stage and lifts per condition, clipped to a band.
PRIOR_BASE = 0.03
STAGE_LIFT = {"Pre-seed": 0.0, "Seed": 0.04, "Series A": 0.12}
TIER1_LIFT = 0.08
HOT_LIFT = 0.06
FUNDING_LIFT = 0.05
EFFICIENCY_LIFT = 0.04
AGE_LIFT = 0.03
EFFICIENCY_TOP_SHARE = 0.70
AGE_MONTHS = 18
PRIOR_BAND = (0.01, 0.50)

# The serving vocabularies, in the service's feature order.
SERVING_VOCABULARY = {
    "sector": ["AI/ML", "Biotech", "Climate", "Consumer", "EdTech", "Fintech", "Hardware", "Healthcare", "SaaS"],
    "location": ["Austin", "Berlin", "Boston", "London", "NYC", "Remote", "Silicon Valley", "Singapore",
                 "Tel Aviv", "Toronto"],
    "funding_stage": ["Pre-seed", "Seed", "Series A"],
    "founder_background": ["Technical", "Business", "Mixed", "Academic"],
    "team_diversity": ["Low", "Medium", "High"],
}

# The documented baseline rule: Series A with funding above two million dollars.
HEURISTIC_STAGE = "Series A"
HEURISTIC_FUNDING = 2_000_000.0


def _by_stage(values: dict, stage: Column) -> Column:
    expr = None
    for name, v in values.items():
        cond = stage == F.lit(name)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def stage_midpoint(stage: Column) -> Column:
    return _by_stage({s: (lo + hi) / 2 for s, (lo, hi) in STAGE_FUNDING_K.items()}, stage)


def derived_columns() -> list[Column]:
    """Funding per member, tier-1 and hot flags, stage funding match and progression speed, as
    expressions over the raw startup columns."""
    funding_k = finite(F.col("initial_funding_amount").cast("double")) / 1000.0
    team = F.col("team_size")
    months = F.col("months_since_founded")
    mid = stage_midpoint(F.col("funding_stage"))
    index = _by_stage({s: i for i, s in enumerate(STAGES)}, F.col("funding_stage"))
    match = F.when(funding_k.isNotNull() & mid.isNotNull(),
                   F.when(F.abs(funding_k - mid) / mid < 0.5, F.lit(1)).otherwise(F.lit(0)))
    speed = F.when(index.isNotNull() & (months != 0), (index + 1) / (months / 12.0))
    return [
        F.when(team != 0, funding_k / team).alias("funding_per_member"),
        F.when(F.col("location").isin(*TIER1_LOCATIONS), 1).otherwise(0).alias("tier1_flag"),
        F.when(F.col("sector").isin(*HOT_SECTORS), 1).otherwise(0).alias("hot_flag"),
        match.alias("stage_funding_match"),
        speed.cast("double").alias("progression_speed"),
    ]


def derived_features(df: DataFrame) -> DataFrame:
    """Funding per member, tier-1 and hot flags, stage funding match and progression speed."""
    return df.select(KEY, *derived_columns())


def with_percentile_rank(df: DataFrame, column: str = "capital_efficiency") -> DataFrame:
    """``df`` with ``pct_rank``: the average 1-based ascending rank of a value's ties over the non-NULL count.

    Ranks come from distributed running counts over the distinct values (one row per value),
    joined back to the rows on the value.
    """
    rows = df.withColumn("_value", finite(F.col(column).cast("double")))
    counts = rows.where(F.col("_value").isNotNull()).groupBy("_value").agg(F.count("*").alias("_c"))
    n = counts.agg(F.sum("_c").alias("n")).first()["n"] or 0
    pct = (F.col("_c_before") + (F.col("_c") + 1) / 2.0) / F.lit(float(n))
    ranks = running_sums(counts, ["_value"], ["_c"]).select("_value", "_c", pct.alias("pct_rank"))
    return join_per_value(rows, ranks, "_value", "_c").select(*[F.col(c) for c in df.columns], "pct_rank")


def percentile_rank(df: DataFrame, column: str = "capital_efficiency",
                    top_share: float = EFFICIENCY_TOP_SHARE) -> DataFrame:
    """The cleaned value, its percentile rank and whether it is in the top, per startup."""
    ranked = with_percentile_rank(df.select(KEY, finite(F.col(column).cast("double")).alias(column)), column)
    return ranked.withColumn("top_30", F.col("pct_rank") > F.lit(top_share))


def with_traction_prior(df: DataFrame) -> DataFrame:
    """``df`` with a ``prior`` column: the generator's additive success probability, clipped to
    [0.01, 0.50]; NULL inputs add no lift."""
    d = with_percentile_rank(df)
    funding_k = finite(F.col("initial_funding_amount").cast("double")) / 1000.0
    stage = F.col("funding_stage")

    def lift(cond: Column, amount: float) -> Column:
        return F.when(cond, F.lit(amount)).otherwise(F.lit(0.0))

    prior = (F.lit(PRIOR_BASE)
             + F.coalesce(_by_stage(STAGE_LIFT, stage), F.lit(0.0))
             + lift(F.col("tier1_location") == 1, TIER1_LIFT)
             + lift(F.col("hot_sector") == 1, HOT_LIFT)
             + lift(funding_k > stage_midpoint(stage), FUNDING_LIFT)
             + lift(F.col("pct_rank") > EFFICIENCY_TOP_SHARE, EFFICIENCY_LIFT)
             + lift(F.col("months_since_founded") > AGE_MONTHS, AGE_LIFT))
    lo, hi = PRIOR_BAND
    return d.select(*[F.col(c) for c in df.columns],
                    F.least(F.greatest(prior, F.lit(lo)), F.lit(hi)).alias("prior"))


def traction_prior(df: DataFrame) -> DataFrame:
    """The generator's additive success probability per startup, clipped to [0.01, 0.50]."""
    return with_traction_prior(df).select(KEY, "prior")


def numeric_medians(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> dict[str, float | None]:
    """Exact median of each numeric column over the given (fit) rows, present values only.

    The result is one number per column: small enough to become literals of a persisted
    imputation stage.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), finite(F.col(c).cast("double")).alias("value"))
        for c in columns]))
    long = df.select(pairs.alias("kv")).select("kv.*")
    rows = exact_medians(long, "value", ["column_name"]).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def impute_columns(medians: dict[str, float | None]) -> list[Column]:
    """The numeric columns as doubles with missing values replaced by the fitted medians."""
    return [F.coalesce(finite(F.col(c).cast("double")), F.lit(m).cast("double")).alias(c)
            for c, m in medians.items()]


def median_impute(fit_rows: DataFrame, rows: DataFrame | None = None,
                  columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Fill missing numeric values with each column's exact median over ``fit_rows``."""
    medians = numeric_medians(fit_rows, columns)
    target = fit_rows if rows is None else rows
    return target.select(KEY, *impute_columns(medians))


def category_levels(fit_rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                    first_position: int = len(NUMERIC_COLUMNS)) -> DataFrame:
    """Distinct non-NULL levels per category column in code-point order, with their feature
    position: indicators follow the numeric features column by column, level by level."""
    order = {c: i for i, c in enumerate(columns)}
    levels = (fit_rows.select(*columns).unpivot([], list(columns), "source_column", "level")
              .where(F.col("level").isNotNull()).distinct())
    col_idx = _by_stage(order, F.col("source_column"))
    w_in = Window.partitionBy("source_column").orderBy("level")
    numbered = levels.withColumn("_i", F.row_number().over(w_in) - 1).withColumn("_col", col_idx)
    sizes = numbered.groupBy("_col").agg(F.count("*").alias("_n"))
    # one row per category column
    w_off = Window.orderBy("_col").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_col", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_col")
            .select("source_column", "level",
                    (F.lit(first_position) + F.col("_off") + F.col("_i")).cast("int").alias("position")))


def one_hot_encode(fit_rows: DataFrame, rows: DataFrame | None = None,
                   columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per (startup, category column) with a non-NULL value: level, indicator name and
    feature position among the levels seen in the fit rows (an unseen level gives no row)."""
    levels = category_levels(fit_rows, columns)
    target = fit_rows if rows is None else rows
    long = (target.select(KEY, *columns).unpivot([KEY], list(columns), "source_column", "level")
            .where(F.col("level").isNotNull()))
    return long.join(broadcast_if_small(levels), ["source_column", "level"]).select(
        KEY, "source_column", "level",
        F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("indicator"), "position")


def fixed_vocab_vector(vocabulary: dict[str, list[str]] = SERVING_VOCABULARY,
                       numeric: Sequence[str] = NUMERIC_COLUMNS) -> Column:
    """The service's 46-value feature array: numeric columns (missing as 0) then a 0/1
    indicator per fixed level; unknown, variant or NULL levels give zeros."""
    parts = [F.coalesce(finite(F.col(c).cast("double")), F.lit(0.0)) for c in numeric]
    for col, levels in vocabulary.items():
        parts += [F.when(F.col(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)) for level in levels]
    return F.array(*parts)


def encode_fixed_vocab(df: DataFrame) -> DataFrame:
    return df.select(KEY, fixed_vocab_vector().alias("features"))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label value: weight = n / (classes x class count); a table of one row per class."""
    counts = df.groupBy(label).agg(F.count("*").alias("_nc"))
    tot = counts.agg(F.sum("_nc").alias("n"), F.count("*").alias("k")).first()
    n, k = (tot["n"] or 0), (tot["k"] or 0)
    return counts.select(label, (F.lit(float(n)) / (F.lit(float(k)) * F.col("_nc"))).alias("weight"))


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    # One row per label class: the broadcast is bounded by the number of classes.
    w = class_weights(df, label)
    return df.select(KEY, label).join(F.broadcast(w), label, "left").select(KEY, label, "weight")


def heuristic_rule_precision(df: DataFrame, k: int = 100) -> DataFrame:
    """The documented rule as a ranking: rule-matching startups first, then by id."""
    rule = ((F.col("funding_stage") == F.lit(HEURISTIC_STAGE))
            & (finite(F.col("initial_funding_amount")) > F.lit(HEURISTIC_FUNDING)))
    ranked = df.select(KEY, LABEL, F.coalesce(rule, F.lit(False)).alias("rule"))
    agg = ranked.agg(F.count_if("rule").alias("matched"),
                     F.count_if(F.col("rule") & (F.col(LABEL) == 1)).alias("hits")).first()
    head = top_k(ranked, [F.col("rule").desc(), F.col(KEY).asc()], k)
    pk = head.agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos"))
    return pk.select(F.lit(agg["matched"]).cast("long").alias("matched"),
                     safe_ratio(F.lit(agg["hits"]), F.lit(agg["matched"])).alias("matched_rate"),
                     safe_ratio(F.col("pos"), F.col("n")).alias("precision_at_100"))


def attach_model_scores(startups: DataFrame, scores: DataFrame, runs: dict[str, str | None],
                        champion: str = "random_forest") -> DataFrame:
    """One row per startup: its label, each model's stored score and the champion's score.

    ``runs`` maps model family to run id. The pivot lists its values, so Spark plans a single
    aggregation keyed by startup without a pass to discover them.
    """
    names = {"logistic_regression": "lr_probability", "decision_tree": "dt_probability",
             "random_forest": "rf_probability"}
    wanted = {rid: fam for fam, rid in runs.items() if rid}
    s = (scores.where(F.col("run_id").isin(*wanted.keys()) & F.col("score").isNotNull())
         .dropDuplicates(["run_id", KEY]))
    wide = s.groupBy(KEY).pivot("run_id", list(wanted.keys())).agg(F.first("score"))
    cols = []
    for fam, out in names.items():
        rid = runs.get(fam)
        cols.append(F.col(f"`{rid}`").alias(out) if rid else F.lit(None).cast("double").alias(out))
    champ = runs.get(champion)
    best = F.col(f"`{champ}`") if champ else F.lit(None).cast("double")
    scored = wide.select(KEY, *cols, best.alias("best_model_probability"))
    return startups.select(KEY, F.col(LABEL).alias("true_label")).join(scored, KEY, "left")


# Reference SQL (DuckDB) for the feature queries.
DERIVED_FEATURES_SQL = """
WITH t AS (SELECT *, CASE WHEN isfinite(initial_funding_amount) THEN initial_funding_amount / 1000 END AS fk,
                  CASE funding_stage WHEN 'Pre-seed' THEN 425.0 WHEN 'Seed' THEN 1500.0 WHEN 'Series A' THEN 3500.0 END AS mid,
                  CASE funding_stage WHEN 'Pre-seed' THEN 0 WHEN 'Seed' THEN 1 WHEN 'Series A' THEN 2 END AS idx
           FROM startups)
SELECT startup_id,
       CASE WHEN team_size <> 0 THEN fk / team_size END AS funding_per_member,
       CASE WHEN location IN ('Silicon Valley', 'NYC', 'Boston') THEN 1 ELSE 0 END AS tier1_flag,
       CASE WHEN sector IN ('AI', 'Fintech') THEN 1 ELSE 0 END AS hot_flag,
       CASE WHEN fk IS NOT NULL AND mid IS NOT NULL THEN CASE WHEN abs(fk - mid) / mid < 0.5 THEN 1 ELSE 0 END END
         AS stage_funding_match,
       CASE WHEN idx IS NOT NULL AND months_since_founded <> 0 THEN (idx + 1) / (months_since_founded / 12.0) END
         AS progression_speed
FROM t"""

_PCT_RANK_SQL = """
ce AS (SELECT startup_id, CASE WHEN isfinite(capital_efficiency) THEN capital_efficiency END AS v FROM startups),
pr AS (SELECT startup_id, v,
              CASE WHEN v IS NOT NULL THEN (rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0)
                   / (SELECT count(v) FROM ce) END AS pct_rank
       FROM ce)"""

PERCENTILE_RANK_SQL = "WITH" + _PCT_RANK_SQL + """
SELECT startup_id, v AS capital_efficiency, pct_rank, pct_rank > 0.70 AS top_30 FROM pr"""

TRACTION_PRIOR_SQL = "WITH" + _PCT_RANK_SQL + """
SELECT s.startup_id, CAST(least(greatest(0.03
  + CASE s.funding_stage WHEN 'Seed' THEN 0.04 WHEN 'Series A' THEN 0.12 ELSE 0 END
  + CASE WHEN s.tier1_location = 1 THEN 0.08 ELSE 0 END
  + CASE WHEN s.hot_sector = 1 THEN 0.06 ELSE 0 END
  + CASE WHEN isfinite(s.initial_funding_amount) AND s.initial_funding_amount / 1000 >
         CASE s.funding_stage WHEN 'Pre-seed' THEN 425.0 WHEN 'Seed' THEN 1500.0 WHEN 'Series A' THEN 3500.0 END
         THEN 0.05 ELSE 0 END
  + CASE WHEN pr.pct_rank > 0.70 THEN 0.04 ELSE 0 END
  + CASE WHEN s.months_since_founded > 18 THEN 0.03 ELSE 0 END, 0.01), 0.50) AS DOUBLE) AS prior
FROM startups s JOIN pr ON pr.startup_id = s.startup_id"""

MEDIAN_IMPUTE_SQL = "WITH " + ",\n".join(
    [f"m_{c} AS (SELECT median(CAST({c} AS DOUBLE)) FILTER (WHERE isfinite(CAST({c} AS DOUBLE))) AS m FROM startups)"
     for c in NUMERIC_COLUMNS]) + "\nSELECT startup_id, " + ", ".join(
    [f"coalesce(CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END, (SELECT m FROM m_{c})) AS {c}"
     for c in NUMERIC_COLUMNS]) + "\nFROM startups"

ONE_HOT_ENCODE_SQL = """
WITH cat AS (
  SELECT startup_id, 'sector' AS source_column, 0 AS ci, sector AS level FROM startups
  UNION ALL SELECT startup_id, 'location', 1, location FROM startups
  UNION ALL SELECT startup_id, 'funding_stage', 2, funding_stage FROM startups
  UNION ALL SELECT startup_id, 'founder_background', 3, founder_background FROM startups
  UNION ALL SELECT startup_id, 'team_diversity', 4, team_diversity FROM startups),
lv AS (SELECT DISTINCT source_column, ci, level FROM cat WHERE level IS NOT NULL),
num AS (SELECT source_column, ci, level, row_number() OVER (PARTITION BY source_column ORDER BY level) - 1 AS i FROM lv),
sizes AS (SELECT ci, count(*) AS n FROM lv GROUP BY ci),
offs AS (SELECT ci, coalesce(sum(n) OVER (ORDER BY ci ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes)
SELECT c.startup_id, c.source_column, c.level, c.source_column || '_' || c.level AS indicator,
       CAST(17 + o.off + n.i AS INTEGER) AS position
FROM cat c JOIN num n ON n.source_column = c.source_column AND n.level = c.level
JOIN offs o ON o.ci = c.ci"""

ENCODE_FIXED_VOCAB_SQL = "SELECT startup_id, [" + ", ".join(
    [f"coalesce(CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END, 0.0)" for c in NUMERIC_COLUMNS]
    + [f"CASE WHEN {col} = '{lv}' THEN 1.0 ELSE 0.0 END" for col, lvs in SERVING_VOCABULARY.items() for lv in lvs]
) + "] AS features FROM startups"

BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT high_traction, count(*) AS nc FROM startups GROUP BY high_traction)
SELECT s.startup_id, s.high_traction,
       (SELECT count(*) FROM startups) / ((SELECT count(*) FROM c) * c.nc) AS weight
FROM startups s JOIN c ON c.high_traction IS NOT DISTINCT FROM s.high_traction"""

HEURISTIC_RULE_PRECISION_SQL = """
WITH r AS (SELECT startup_id, high_traction,
                  coalesce(funding_stage = 'Series A' AND isfinite(initial_funding_amount)
                           AND initial_funding_amount > 2000000, false) AS rule FROM startups),
head AS (SELECT * FROM r ORDER BY rule DESC, startup_id LIMIT 100)
SELECT (SELECT count_if(rule) FROM r) AS matched,
       (SELECT CASE WHEN count_if(rule) > 0 THEN count_if(rule AND high_traction = 1) / count_if(rule) END FROM r)
         AS matched_rate,
       (SELECT CASE WHEN count(*) > 0 THEN count_if(high_traction = 1) / count(*) END FROM head) AS precision_at_100"""

ATTACH_MODEL_SCORES_SQL = """
WITH fam AS (
  SELECT r.model_name, min(s.run_id) AS run_id
  FROM (SELECT DISTINCT run_id FROM model_scores) s JOIN model_runs r ON r.run_id = s.run_id
  GROUP BY r.model_name),
sc AS (SELECT DISTINCT run_id, startup_id, score FROM model_scores WHERE score IS NOT NULL)
SELECT t.startup_id, t.high_traction AS true_label,
  (SELECT max(score) FROM sc WHERE sc.startup_id = t.startup_id
     AND sc.run_id = (SELECT run_id FROM fam WHERE model_name = 'logistic_regression')) AS lr_probability,
  (SELECT max(score) FROM sc WHERE sc.startup_id = t.startup_id
     AND sc.run_id = (SELECT run_id FROM fam WHERE model_name = 'decision_tree')) AS dt_probability,
  (SELECT max(score) FROM sc WHERE sc.startup_id = t.startup_id
     AND sc.run_id = (SELECT run_id FROM fam WHERE model_name = 'random_forest')) AS rf_probability,
  (SELECT max(score) FROM sc WHERE sc.startup_id = t.startup_id
     AND sc.run_id = (SELECT run_id FROM fam WHERE model_name = 'random_forest')) AS best_model_probability
FROM startups t"""
