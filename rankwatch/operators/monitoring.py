"""Monitoring of the prediction log: recomputed service decisions, review flags, per-version
confusion counts, time windows, drift statistics and live segment precision.

Time windows. Scored rows (prediction and probability present) are ordered by (ts, log_id);
the first floor(n/2) rows form the baseline window and the rest the current one, copies
included. The last baseline row is found by counting (``ordering.kth_row``), so the log is never sorted and
equal timestamps may spread over all tasks. One grouping of the log then gives the table of value counts per window
that all drift statistics read.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.functions.columns import confidence_band, decision, finite, ratio_or_zero
from rankwatch.functions.stats import chi2_sf_udf, kolmogorov_sf_udf, normal_two_sided_udf
from rankwatch.operators.ordering import kth_row, running_sums
from rankwatch.session import checkpoint_dir

NUMERIC_WATCHED = ["probability", "initial_funding", "team_size"]
CATEGORY_WATCHED = ["sector", "location", "funding_stage"]
POSITIVE_RATE_ALERT_POINTS = 10.0
LIVE_PRECISION_FLOOR = 0.30
LIVE_MIN_ROWS = 5
# Drift-test choice: small baselines get hypothesis tests, large ones distances.
SMALL_BASELINE_ROWS = 1000
P_VALUE_LIMIT = 0.05
DISTANCE_LIMIT = 0.1
FEW_VALUES = 5


# ---------------------------------------------------------------- per-call checks

def confidence_bands(log: DataFrame) -> DataFrame:
    """Recomputed decision, confidence band and 4-place probability per logged call."""
    p = F.col("probability")
    rows = log.where(p.isNotNull() & ~F.isnan(p)).dropDuplicates(["log_id"])
    d = decision(p)
    return rows.select(
        "log_id", d.alias("decision"), confidence_band(p).alias("confidence"),
        F.round(p, 4).alias("probability_4"),
        F.when(F.col("prediction").isNotNull(), d == F.col("prediction")).alias("matches_logged"),
    )


def active_levels(review_segments: DataFrame, dimension: str) -> DataFrame:
    """Distinct levels of active review rows of one dimension (a small configuration table)."""
    return (review_segments.where(F.col("active") & (F.col("dimension") == F.lit(dimension)))
            .select(F.col("level").alias(f"_{dimension}_level")).distinct())


def with_review_flag(df: DataFrame, review_segments: DataFrame, out: str = "expected_flag") -> DataFrame:
    """Flag rows whose sector or location equals an active review level of that dimension.

    The review table is a handful of configuration rows; it is broadcast, so the scored
    table is never shuffled for the lookup.
    """
    sec = active_levels(review_segments, "sector")
    loc = active_levels(review_segments, "location")
    j = (df.join(F.broadcast(sec), F.col("sector") == F.col("_sector_level"), "left")
         .join(F.broadcast(loc), F.col("location") == F.col("_location_level"), "left"))
    flag = F.col("_sector_level").isNotNull() | F.col("_location_level").isNotNull()
    return j.withColumn(out, flag).drop("_sector_level", "_location_level")


def review_flags(log: DataFrame, review_segments: DataFrame) -> DataFrame:
    rows = log.dropDuplicates(["log_id"]).select("log_id", "sector", "location", "flagged")
    flagged = with_review_flag(rows, review_segments)
    return flagged.select("log_id", "sector", "location", "expected_flag",
                          F.col("flagged").alias("logged_flag"),
                          (F.col("expected_flag") != F.col("flagged")).alias("mismatch"))


def log_confusion_matrix(log: DataFrame) -> DataFrame:
    """Logged prediction against ground truth per serving version (copies count as they occur)."""
    y, p = F.col("high_traction"), F.col("prediction")
    rows = log.where(p.isin(0, 1) & y.isin(0, 1))
    c = rows.groupBy("model_version").agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))
    return c.withColumn("precision", ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")))


def live_segment_precision(log: DataFrame, floor: float = LIVE_PRECISION_FLOOR,
                           min_rows: int = LIVE_MIN_ROWS) -> DataFrame:
    """Precision of positive predictions per sector and location on labelled rows."""
    labelled = log.where(F.col("prediction").isNotNull() & F.col("probability").isNotNull()
                         & F.col("high_traction").isin(0, 1))
    long = (labelled.unpivot(["prediction", "high_traction"], ["sector", "location"], "dimension", "segment")
            .where(F.col("segment").isNotNull()))
    agg = long.groupBy("dimension", "segment").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
        F.count_if((F.col("prediction") == 1) & (F.col("high_traction") == 1)).alias("true_positive"))
    return live_precision_from_counts(agg, floor, min_rows)


def live_precision_from_counts(agg: DataFrame, floor: float = LIVE_PRECISION_FLOOR,
                               min_rows: int = LIVE_MIN_ROWS) -> DataFrame:
    kept = agg.where((F.col("rows") >= min_rows) & (F.col("predicted_positive") > 0))
    precision = F.col("true_positive") / F.col("predicted_positive").cast("double")
    return kept.select("dimension", "segment", "rows", "predicted_positive", "true_positive",
                       precision.alias("precision"), (precision < F.lit(floor)).alias("below_floor"))


# ---------------------------------------------------------------- time windows

def scored_calls(log: DataFrame) -> DataFrame:
    return log.where(F.col("prediction").isNotNull() & F.col("probability").isNotNull())


class Cut(NamedTuple):
    """Where the baseline window ends: sizes of both windows, and the last baseline row with its copies on each side."""

    baseline: int
    current: int
    ts: int | None
    log_id: int | None
    copies_before: int
    copies_after: int

    def side(self) -> Column:
        """-1 for rows before the last baseline row, 0 for it and its copies, 1 for rows after it."""
        if self.ts is None:
            return F.lit(1)
        ts, log_id = F.unix_micros("ts"), F.col("log_id")
        return (F.when((ts < self.ts) | ((ts == self.ts) & (log_id < self.log_id)), -1)
                .when((ts == self.ts) & (log_id == self.log_id), 0).otherwise(1))


def window_cut(log: DataFrame) -> Cut:
    """The cut between the windows of a log."""
    keys = scored_calls(log).select(F.unix_micros("ts").alias("ts"), "log_id")
    n = keys.count()
    half = n // 2
    if not half:
        return Cut(0, n, None, None, 0, 0)
    cut = Cut(half, n - half, *kth_row(keys, ["ts", "log_id"], half), 0, 0)
    sizes = scored_calls(log).agg(F.count_if(cut.side() == -1).alias("before"), F.count_if(cut.side() == 0).alias("copies")).first()
    before = half - sizes["before"]
    return cut._replace(copies_before=before, copies_after=sizes["copies"] - before)


def log_time_windows(log: DataFrame) -> DataFrame:
    """Every scored row with its window. Copies of the row at the cut may fall on both sides; as they are all alike, their
    rows are made anew from how many belong on each."""
    cut = window_cut(log)
    rows = scored_calls(log).withColumn("side", cut.side())
    window = lambda baseline: F.when(baseline, F.lit("baseline")).otherwise(F.lit("current")).alias("window")
    whole = rows.where("side != 0").select("log_id", "ts", window(F.col("side") < 0))
    if cut.ts is None:
        return whole
    copies = log.sparkSession.range(cut.copies_before + cut.copies_after).select(
        F.lit(cut.log_id).cast("long").alias("log_id"), F.timestamp_micros(F.lit(cut.ts)).alias("ts"), window(F.col("id") < cut.copies_before))
    return whole.unionByName(copies)


class Windows(NamedTuple):
    """Sizes of both windows, and how often each value of each column occurs in them: column_name, value, level, b, c.

    ``value`` is set for numeric columns, ``level`` for categories.
    """

    baseline: int
    current: int
    values: DataFrame


def _long(rows: DataFrame, numeric, category) -> DataFrame:
    """column_name, value or level, and ``side`` of every present value; numbers that are not finite are absent."""
    none = F.lit(None)
    pairs = [F.struct(F.lit(c).alias("column_name"), finite(F.col(c).cast("double")).alias("value"), none.cast("string").alias("level")) for c in numeric]
    pairs += [F.struct(F.lit(c).alias("column_name"), none.cast("double").alias("value"), F.col(c).cast("string").alias("level")) for c in category]
    return (rows.select("side", F.explode(F.array(*pairs)).alias("kv")).select("side", "kv.*")
            .where(F.col("value").isNotNull() | F.col("level").isNotNull()))


def window_counts(log: DataFrame) -> Windows:
    """The value counts of every watched column and of the prediction, from one grouping of the log."""
    cut = window_cut(log)
    long = _long(scored_calls(log).withColumn("side", cut.side()), [*NUMERIC_WATCHED, "prediction"], CATEGORY_WATCHED)
    counts = long.groupBy("column_name", "value", "level").agg(
        F.count_if(F.col("side") < 0).alias("b"), F.count_if(F.col("side") > 0).alias("c"), F.max(F.col("side") == 0).alias("at_cut"))
    # copies of the row at the cut are alike, so one value of each column takes them all
    share = lambda side, copies: (F.col(side) + F.when(F.col("at_cut"), copies).otherwise(0)).alias(side)
    counts = counts.select("column_name", "value", "level", share("b", cut.copies_before), share("c", cut.copies_after))
    # every statistic reads this small table several times: write it once to the shared checkpoint folder
    checkpoint_dir(log.sparkSession)
    return Windows(cut.baseline, cut.current, counts.checkpoint(eager=True))


def _numbers(windows: Windows, columns=NUMERIC_WATCHED) -> DataFrame:
    return windows.values.where(F.col("column_name").isin(*columns) & F.col("value").isNotNull()).select("column_name", "value", "b", "c")


def _levels(windows: Windows, columns=CATEGORY_WATCHED) -> DataFrame:
    """Levels of category columns; the values of a numeric one count as levels."""
    return windows.values.where(F.col("column_name").isin(*columns)).select(
        "column_name", F.coalesce("level", F.col("value").cast("string")).alias("level"), "b", "c")


def _column_frame(spark: SparkSession, columns) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))


def collected(df: DataFrame) -> DataFrame:
    """A result of a few rows, computed once however often it is read."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _means(windows: Windows, columns=NUMERIC_WATCHED) -> DataFrame:
    """Mean of every column in both windows, NULL without values."""
    m = _numbers(windows, columns).groupBy("column_name").agg(
        F.try_divide(F.sum(F.col("b") * F.col("value")), F.sum("b")).alias("baseline_mean"),
        F.try_divide(F.sum(F.col("c") * F.col("value")), F.sum("c")).alias("current_mean"))
    return _column_frame(windows.values.sparkSession, columns).join(F.broadcast(m), "column_name", "left")


def prediction_drift(log: DataFrame) -> DataFrame:
    windows = window_counts(log)
    b, c = F.col("baseline_mean"), F.col("current_mean")
    drift = F.abs(c - b) * F.lit(100.0)
    return _means(windows, ["prediction"]).select(
        F.lit(windows.baseline).cast("long").alias("baseline_rows"), F.lit(windows.current).cast("long").alias("current_rows"),
        b.alias("baseline_positive_rate"), c.alias("current_positive_rate"),
        drift.alias("drift_points"),
        F.coalesce(drift > F.lit(POSITIVE_RATE_ALERT_POINTS), F.lit(False)).alias("alert"))


def relative_drift_pct(base: Column, cur: Column) -> Column:
    return F.abs(cur - base) / (F.abs(base) + F.lit(1e-9)) * F.lit(100.0)


def mean_drift(log: DataFrame) -> DataFrame:
    return _means(window_counts(log)).select("column_name", "baseline_mean", "current_mean", relative_drift_pct(
        F.col("baseline_mean"), F.col("current_mean")).alias("drift_pct"))


def _cdf_table(windows: Windows, columns) -> DataFrame:
    """Per (column, distinct value): window weights, running CDFs of both windows and the
    index of the value among the column's distinct values."""
    vals = _numbers(windows, columns).withColumn("one", F.lit(1))
    cum = running_sums(vals, ["value"], ["b", "c", "one"], partition_cols=["column_name"])
    totals = vals.groupBy("column_name").agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"))
    # one row per watched column: broadcast is bounded by the column list
    cum = cum.join(F.broadcast(totals), "column_name")
    return cum.select(
        "column_name", "value", "b", "c", "nb", "nc", F.col("one_before").alias("idx"),
        F.try_divide(F.col("b_before") + F.col("b"), F.col("nb")).alias("fb"),
        F.try_divide(F.col("c_before") + F.col("c"), F.col("nc")).alias("fc"))


def ks_drift(log: DataFrame) -> DataFrame:
    return _ks(window_counts(log))


def _ks(windows: Windows, columns=NUMERIC_WATCHED) -> DataFrame:
    cdf = _cdf_table(windows, columns)
    d = cdf.groupBy("column_name").agg(F.max(F.abs(F.col("fb") - F.col("fc"))).alias("statistic"),
                                       F.first("nb").alias("nb"), F.first("nc").alias("nc"))
    both = (F.col("nb") > 0) & (F.col("nc") > 0)
    lam = F.col("statistic") * F.sqrt(F.col("nb") * F.col("nc") / (F.col("nb") + F.col("nc")))
    out = _column_frame(windows.values.sparkSession, columns).join(d, "column_name", "left")
    p = F.when(both, kolmogorov_sf_udf(lam.cast("double")))
    return out.select("column_name", F.when(both, F.col("statistic")).alias("statistic"),
                      p.alias("p_value"), F.when(both, p < F.lit(P_VALUE_LIMIT)).alias("drifted"))


def wasserstein_drift(log: DataFrame) -> DataFrame:
    return _wasserstein(window_counts(log))


def _wasserstein(windows: Windows, columns=NUMERIC_WATCHED) -> DataFrame:
    cdf = _cdf_table(windows, columns)
    nxt = cdf.select("column_name", (F.col("idx") - 1).alias("idx"), F.col("value").alias("next_value"))
    steps = cdf.join(nxt, ["column_name", "idx"], "left")
    area = F.abs(F.col("fb") - F.col("fc")) * (F.col("next_value") - F.col("value"))
    dist = steps.groupBy("column_name").agg(F.sum(F.coalesce(area, F.lit(0.0))).alias("distance"),
                                            F.first("nb").alias("nb"), F.first("nc").alias("nc"))
    mean = _means(windows, columns).select("column_name", F.col("baseline_mean").alias("mu"))
    var = (_numbers(windows, columns).join(F.broadcast(mean), "column_name")
           .groupBy("column_name")
           .agg(F.try_divide(F.sum(F.col("b") * (F.col("value") - F.col("mu")) ** 2), F.sum("b")).alias("var")))
    out = (_column_frame(windows.values.sparkSession, columns).join(dist, "column_name", "left")
           .join(var, "column_name", "left"))
    both = (F.col("nb") > 0) & (F.col("nc") > 0)
    sd = F.greatest(F.sqrt(F.col("var")), F.lit(0.001))
    norm = F.col("distance") / sd
    return out.select("column_name", F.when(both, F.col("distance")).alias("distance"),
                      F.when(both, norm).alias("distance_norm"),
                      F.when(both, norm >= F.lit(DISTANCE_LIMIT)).alias("drifted"))


def _chi_square(levels: DataFrame) -> DataFrame:
    """Chi-square homogeneity statistic per column from (column, level, b, c) counts."""
    tot = levels.groupBy("column_name").agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"),
                                            F.count("*").alias("levels"))
    j = levels.join(F.broadcast(tot), "column_name")
    g = F.col("nb") + F.col("nc")
    col_tot = F.col("b") + F.col("c")
    eb = F.try_divide(F.col("nb") * col_tot, g)
    ec = F.try_divide(F.col("nc") * col_tot, g)
    cell = F.try_divide((F.col("b") - eb) ** 2, eb) + F.try_divide((F.col("c") - ec) ** 2, ec)
    return j.groupBy("column_name").agg(
        F.sum(cell).alias("statistic"), F.first("levels").cast("int").alias("levels"),
        F.first("nb").alias("nb"), F.first("nc").alias("nc"))


def chi_square_drift(log: DataFrame) -> DataFrame:
    return _chi(window_counts(log))


def _chi(windows: Windows, columns=CATEGORY_WATCHED) -> DataFrame:
    s = _chi_square(_levels(windows, columns))
    out = _column_frame(windows.values.sparkSession, columns).join(s, "column_name", "left")
    both = (F.col("nb") > 0) & (F.col("nc") > 0)
    one = F.col("levels") <= 1
    stat = F.when(both, F.when(one, F.lit(0.0)).otherwise(F.col("statistic")))
    p = F.when(both, F.when(one, F.lit(1.0)).otherwise(
        chi2_sf_udf(F.col("statistic"), (F.col("levels") - 1).cast("double"))))
    return out.select("column_name", F.when(both, F.col("levels")).alias("levels"),
                      stat.alias("statistic"), p.alias("p_value"),
                      F.when(both, p < F.lit(P_VALUE_LIMIT)).alias("drifted"))


def js_drift(log: DataFrame) -> DataFrame:
    return _js(window_counts(log))


def _js(windows: Windows, columns=CATEGORY_WATCHED) -> DataFrame:
    levels = _levels(windows, columns)
    tot = levels.groupBy("column_name").agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"))
    j = levels.join(F.broadcast(tot), "column_name")
    p = F.try_divide("b", "nb")
    q = F.try_divide("c", "nc")
    m = (p + q) / 2
    term = (F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))
            + F.when(q > 0, q * F.log(q / m)).otherwise(F.lit(0.0))) / 2
    div = j.groupBy("column_name").agg(F.sum(term).alias("div"), F.first("nb").alias("nb"),
                                       F.first("nc").alias("nc"))
    out = _column_frame(windows.values.sparkSession, columns).join(div, "column_name", "left")
    both = (F.col("nb") > 0) & (F.col("nc") > 0)
    dist = F.sqrt(F.greatest(F.col("div"), F.lit(0.0)))
    return out.select("column_name", F.when(both, dist).alias("distance"),
                      F.when(both, dist >= F.lit(DISTANCE_LIMIT)).alias("drifted"))


def _z_test(windows: Windows, columns) -> DataFrame:
    """Pooled two-proportion z-test on the first level (code-point order) of two-level columns."""
    levels = _levels(windows, columns)
    first = levels.groupBy("column_name").agg(
        F.min("level").alias("level"), F.sum("b").alias("nb"), F.sum("c").alias("nc"))
    j = levels.join(F.broadcast(first), ["column_name", "level"])
    p1 = F.try_divide("b", "nb")
    p2 = F.try_divide("c", "nc")
    pooled = F.try_divide(F.col("b") + F.col("c"), F.col("nb") + F.col("nc"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "nb") + F.try_divide(F.lit(1.0), "nc")))
    z = F.when(se > 0, (p1 - p2) / se).otherwise(F.lit(0.0))
    return j.select("column_name", normal_two_sided_udf(z).alias("p_value"))


def drift_report(log: DataFrame) -> DataFrame:
    """A test per watched column by type and baseline size; the dataset drifts when at least
    half the columns do. A numeric column with few distinct values, or none, is treated as a category."""
    windows = window_counts(log)
    watched = [*NUMERIC_WATCHED, *CATEGORY_WATCHED]
    distinct = {r["column_name"]: r["n"] for r in windows.values.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    numeric = [c for c in NUMERIC_WATCHED if distinct.get(c, 0) > FEW_VALUES]
    category = [c for c in watched if c not in numeric]

    def rows(test: str, found: DataFrame, statistic: str, threshold: float) -> DataFrame:
        return found.select("column_name", F.lit(test).alias("test"), F.col(statistic).alias("statistic"), F.lit(threshold).alias("threshold"),
                            (F.col("drifted") if "drifted" in found.columns else F.col(statistic) < threshold).alias("drifted"))

    parts = []
    if windows.baseline <= SMALL_BASELINE_ROWS:
        binary = [c for c in category if distinct.get(c) == 2]
        other = [c for c in category if c not in binary]
        if numeric:
            parts.append(rows("ks", _ks(windows, numeric), "p_value", P_VALUE_LIMIT))
        if binary:
            tested = _column_frame(log.sparkSession, binary).join(_z_test(windows, binary), "column_name", "left")
            parts.append(rows("z", tested, "p_value", P_VALUE_LIMIT))
        if other:
            parts.append(rows("chi_square", _chi(windows, other), "p_value", P_VALUE_LIMIT))
    else:
        if numeric:
            parts.append(rows("wasserstein", _wasserstein(windows, numeric), "distance_norm", DISTANCE_LIMIT))
        parts.append(rows("jensen_shannon", _js(windows, category), "distance", DISTANCE_LIMIT))
    report = collected(reduce(DataFrame.unionByName, parts))
    drifted = report.where("drifted").count()
    return report.withColumn("dataset_drifted", F.lit(drifted / len(watched) >= 0.5))


def input_skew(training: DataFrame, served: DataFrame, numeric, category, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """How far each model input differs between the training table and the records that the service gets.

    Numbers are compared by the largest gap between their distribution functions, categories by the Jensen-Shannon
    distance of their shares. Both tables are read once; an input without values on a side has no distance.
    """
    columns = [*numeric, *category]
    both = training.select(*columns, F.lit(0).alias("side")).unionByName(served.select(*columns, F.lit(1).alias("side")))
    counts = _long(both, numeric, category).groupBy("column_name", "value", "level").agg(
        F.count_if(F.col("side") == 0).alias("b"), F.count_if(F.col("side") == 1).alias("c"))
    checkpoint_dir(training.sparkSession)
    windows = Windows(0, 0, counts.checkpoint(eager=True))
    sizes = windows.values.groupBy("column_name").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
    found = _ks(windows, numeric).select("column_name", F.lit("numeric").alias("kind"), F.col("statistic").alias("distance")).unionByName(
        _js(windows, category).select("column_name", F.lit("category").alias("kind"), "distance"))
    return collected(found.join(F.broadcast(sizes), "column_name", "left").select(
        F.col("column_name").alias("feature"), "kind", F.coalesce("b", F.lit(0)).cast("long").alias("training_values"),
        F.coalesce("c", F.lit(0)).cast("long").alias("request_values"), "distance", (F.col("distance") >= limit).alias("skewed")))


def monitor_summary(log: DataFrame) -> DataFrame:
    """Positive-rate drift (points, alerting above ten) and relative drift of three means."""
    windows = window_counts(log)
    b, c = F.col("baseline_mean"), F.col("current_mean")
    rate = F.col("column_name") == "prediction"
    points = F.abs(c - b) * 100
    return collected(_means(windows, ["prediction", *NUMERIC_WATCHED]).select(
        F.when(rate, F.lit("positive_rate")).otherwise(F.col("column_name")).alias("metric"),
        F.lit(windows.baseline).cast("long").alias("baseline_rows"), F.lit(windows.current).cast("long").alias("current_rows"),
        b.alias("baseline_value"), c.alias("current_value"), F.when(rate, points).otherwise(relative_drift_pct(b, c)).alias("drift"),
        F.when(rate, points > F.lit(POSITIVE_RATE_ALERT_POINTS)).alias("alert")))


# Reference SQL (DuckDB) for the log queries. Windows: scored rows numbered by (ts, log_id);
# copies are identical, so which copy gets which number does not matter.
LOG_WINDOWS_SQL = """
kept AS (SELECT * FROM score_log WHERE prediction IS NOT NULL AND probability IS NOT NULL),
win AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY ts, log_id) <= (count(*) OVER ()) // 2
                 THEN 'baseline' ELSE 'current' END AS w
  FROM kept),
num AS (
  SELECT w, 'probability' AS column_name, CAST(probability AS DOUBLE) AS v FROM win
  UNION ALL SELECT w, 'initial_funding', CAST(initial_funding AS DOUBLE) FROM win
  UNION ALL SELECT w, 'team_size', CAST(team_size AS DOUBLE) FROM win),
vals AS (SELECT * FROM num WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)),
cols AS (SELECT * FROM (VALUES ('probability', 0), ('initial_funding', 1), ('team_size', 2)) t(column_name, pos)),
cat AS (
  SELECT w, 'sector' AS column_name, sector AS level FROM win
  UNION ALL SELECT w, 'location', location FROM win
  UNION ALL SELECT w, 'funding_stage', funding_stage FROM win),
levels AS (SELECT column_name, level, count_if(w = 'baseline') AS b, count_if(w = 'current') AS c
           FROM cat WHERE level IS NOT NULL GROUP BY column_name, level),
catcols AS (SELECT * FROM (VALUES ('sector'), ('location'), ('funding_stage')) t(column_name))"""

CONFIDENCE_BANDS_SQL = """
SELECT DISTINCT log_id,
       CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS decision,
       CASE WHEN probability >= 0.70 THEN 'Very High' WHEN probability >= 0.50 THEN 'High'
            WHEN probability >= 0.30 THEN 'Medium' WHEN probability >= 0.15 THEN 'Low'
            ELSE 'Very Low' END AS confidence,
       round(probability, 4) AS probability_4,
       CASE WHEN prediction IS NOT NULL THEN (CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END) = prediction END
         AS matches_logged
FROM score_log WHERE probability IS NOT NULL AND NOT isnan(probability)"""

REVIEW_FLAGS_SQL = """
WITH act AS (SELECT DISTINCT dimension, level FROM review_segments WHERE active)
SELECT DISTINCT log_id, sector, location,
       (sector IN (SELECT level FROM act WHERE dimension = 'sector')
        OR location IN (SELECT level FROM act WHERE dimension = 'location')) IS TRUE AS expected_flag,
       flagged AS logged_flag,
       ((sector IN (SELECT level FROM act WHERE dimension = 'sector')
        OR location IN (SELECT level FROM act WHERE dimension = 'location')) IS TRUE) <> flagged AS mismatch
FROM score_log"""

LOG_CONFUSION_MATRIX_SQL = """
SELECT model_version,
       count_if(high_traction = 0 AND prediction = 0) AS tn, count_if(high_traction = 0 AND prediction = 1) AS fp,
       count_if(high_traction = 1 AND prediction = 0) AS fn, count_if(high_traction = 1 AND prediction = 1) AS tp,
       CASE WHEN count_if(prediction = 1) > 0
            THEN count_if(high_traction = 1 AND prediction = 1) / count_if(prediction = 1) ELSE 0 END AS precision
FROM score_log WHERE prediction IN (0, 1) AND high_traction IN (0, 1)
GROUP BY model_version"""

LIVE_SEGMENT_PRECISION_SQL = """
WITH lab AS (SELECT * FROM score_log WHERE prediction IS NOT NULL AND probability IS NOT NULL
             AND high_traction IN (0, 1)),
seg AS (SELECT 'sector' AS dimension, sector AS segment, prediction, high_traction FROM lab WHERE sector IS NOT NULL
        UNION ALL SELECT 'location', location, prediction, high_traction FROM lab WHERE location IS NOT NULL),
agg AS (SELECT dimension, segment, count(*) AS rows, count_if(prediction = 1) AS predicted_positive,
               count_if(prediction = 1 AND high_traction = 1) AS true_positive
        FROM seg GROUP BY dimension, segment)
SELECT *, true_positive / predicted_positive AS precision, true_positive / predicted_positive < 0.30 AS below_floor
FROM agg WHERE rows >= 5 AND predicted_positive > 0"""

LOG_TIME_WINDOWS_SQL = "WITH" + LOG_WINDOWS_SQL + """
SELECT log_id, ts, w AS "window" FROM win"""

PREDICTION_DRIFT_SQL = "WITH" + LOG_WINDOWS_SQL + """,
r AS (SELECT count_if(w = 'baseline') AS baseline_rows, count_if(w = 'current') AS current_rows,
             avg(prediction) FILTER (WHERE w = 'baseline') AS baseline_positive_rate,
             avg(prediction) FILTER (WHERE w = 'current') AS current_positive_rate FROM win)
SELECT baseline_rows, current_rows, baseline_positive_rate, current_positive_rate,
       abs(current_positive_rate - baseline_positive_rate) * 100 AS drift_points,
       coalesce(abs(current_positive_rate - baseline_positive_rate) * 100 > 10, false) AS alert
FROM r"""

MEAN_DRIFT_SQL = "WITH" + LOG_WINDOWS_SQL + """,
m AS (SELECT column_name, avg(v) FILTER (WHERE w = 'baseline') AS baseline_mean,
             avg(v) FILTER (WHERE w = 'current') AS current_mean
      FROM vals GROUP BY column_name)
SELECT c.column_name, m.baseline_mean, m.current_mean,
       abs(m.current_mean - m.baseline_mean) / (abs(m.baseline_mean) + 1e-9) * 100 AS drift_pct
FROM cols c LEFT JOIN m ON m.column_name = c.column_name"""

MONITOR_LOG_SQL = "WITH" + LOG_WINDOWS_SQL + """,
sizes AS (SELECT count_if(w = 'baseline') AS nb, count_if(w = 'current') AS nc FROM win),
m AS (SELECT column_name, avg(v) FILTER (WHERE w = 'baseline') AS b,
             avg(v) FILTER (WHERE w = 'current') AS c FROM vals GROUP BY column_name),
rate AS (SELECT avg(prediction) FILTER (WHERE w = 'baseline') AS b,
                avg(prediction) FILTER (WHERE w = 'current') AS c FROM win)
SELECT 'positive_rate' AS metric, nb AS baseline_rows, nc AS current_rows, b AS baseline_value,
       c AS current_value, abs(c - b) * 100 AS drift, abs(c - b) * 100 > 10 AS alert
FROM rate, sizes
UNION ALL
SELECT cols.column_name, nb, nc, m.b, m.c, abs(m.c - m.b) / (abs(m.b) + 1e-9) * 100, NULL
FROM cols LEFT JOIN m ON m.column_name = cols.column_name, sizes"""

_CDF_SQL = """,
per AS (SELECT column_name, v, count_if(w = 'baseline') AS b, count_if(w = 'current') AS c
        FROM vals GROUP BY column_name, v),
tot AS (SELECT column_name, sum(b) AS nb, sum(c) AS nc FROM per GROUP BY column_name),
cdf AS (SELECT p.column_name, p.v, t.nb, t.nc,
               sum(b) OVER (PARTITION BY p.column_name ORDER BY v) / t.nb AS fb,
               sum(c) OVER (PARTITION BY p.column_name ORDER BY v) / t.nc AS fc,
               lead(v) OVER (PARTITION BY p.column_name ORDER BY v) AS next_v
        FROM per p JOIN tot t ON t.column_name = p.column_name)"""

_KOLMOGOROV_SQL = """
CASE WHEN lam <= 0 THEN 1.0
     WHEN lam < 1 THEN greatest(0.0, least(1.0, 1 - sqrt(2 * pi()) / lam *
          (SELECT sum(exp(-((2 * k - 1) ^ 2) * pi() ^ 2 / (8 * lam * lam))) FROM range(1, 50) t(k))))
     ELSE greatest(0.0, least(1.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END
                                              * exp(-2 * k * k * lam * lam)) FROM range(1, 101) t(k))))
END"""

KS_DRIFT_SQL = "WITH" + LOG_WINDOWS_SQL + _CDF_SQL + """,
d AS (SELECT column_name, max(abs(fb - fc)) AS statistic, any_value(nb) AS nb, any_value(nc) AS nc
      FROM cdf GROUP BY column_name),
l AS (SELECT c.column_name, d.statistic, d.nb, d.nc,
             d.statistic * sqrt(d.nb * d.nc / (d.nb + d.nc)) AS lam
      FROM cols c LEFT JOIN d ON d.column_name = c.column_name),
p AS (SELECT column_name, CASE WHEN nb > 0 AND nc > 0 THEN statistic END AS statistic,
             CASE WHEN nb > 0 AND nc > 0 THEN """ + _KOLMOGOROV_SQL + """ END AS p_value
      FROM l)
SELECT column_name, statistic, p_value, p_value < 0.05 AS drifted FROM p"""

WASSERSTEIN_DRIFT_SQL = "WITH" + LOG_WINDOWS_SQL + _CDF_SQL + """,
d AS (SELECT column_name, sum(coalesce(abs(fb - fc) * (next_v - v), 0)) AS distance,
             any_value(nb) AS nb, any_value(nc) AS nc FROM cdf GROUP BY column_name),
s AS (SELECT column_name, stddev_pop(v) AS sd FROM vals WHERE w = 'baseline' GROUP BY column_name),
r AS (SELECT c.column_name, CASE WHEN d.nb > 0 AND d.nc > 0 THEN d.distance END AS distance,
             CASE WHEN d.nb > 0 AND d.nc > 0 THEN d.distance / greatest(s.sd, 0.001) END AS distance_norm
      FROM cols c LEFT JOIN d ON d.column_name = c.column_name LEFT JOIN s ON s.column_name = c.column_name)
SELECT column_name, distance, distance_norm, distance_norm >= 0.1 AS drifted FROM r"""

_CHI2_SF_SQL = """
(SELECT CASE WHEN x <= 0 THEN 1.0 ELSE greatest(0.0, 1 - sum(exp(-x + (a + n) * ln(x) - lgamma(a + n + 1)))) END
 FROM range(0, 20000) t(n))"""

CHI_SQUARE_DRIFT_SQL = "WITH" + LOG_WINDOWS_SQL + """,
tot AS (SELECT column_name, sum(b) AS nb, sum(c) AS nc, count(*) AS levels FROM levels GROUP BY column_name),
cells AS (SELECT l.column_name, t.levels, t.nb, t.nc,
                 (l.b - t.nb * (l.b + l.c) / (t.nb + t.nc)) ^ 2 / (t.nb * (l.b + l.c) / (t.nb + t.nc))
               + (l.c - t.nc * (l.b + l.c) / (t.nb + t.nc)) ^ 2 / (t.nc * (l.b + l.c) / (t.nb + t.nc)) AS cell
          FROM levels l JOIN tot t ON t.column_name = l.column_name),
s AS (SELECT column_name, any_value(levels) AS levels, any_value(nb) AS nb, any_value(nc) AS nc,
             sum(cell) AS statistic FROM cells GROUP BY column_name),
x AS (SELECT c.column_name, s.levels, s.nb, s.nc,
             CASE WHEN s.levels <= 1 THEN 0.0 ELSE s.statistic END AS stat,
             (s.levels - 1) / 2.0 AS a, s.statistic / 2.0 AS x
      FROM catcols c LEFT JOIN s ON s.column_name = c.column_name),
p AS (SELECT column_name, levels, nb, nc, stat,
             CASE WHEN levels <= 1 THEN 1.0 ELSE """ + _CHI2_SF_SQL + """ END AS p_value FROM x)
SELECT column_name,
       CASE WHEN nb > 0 AND nc > 0 THEN CAST(levels AS INTEGER) END AS levels,
       CASE WHEN nb > 0 AND nc > 0 THEN stat END AS statistic,
       CASE WHEN nb > 0 AND nc > 0 THEN p_value END AS p_value,
       CASE WHEN nb > 0 AND nc > 0 THEN p_value < 0.05 END AS drifted
FROM p"""

JS_DRIFT_SQL = "WITH" + LOG_WINDOWS_SQL + """,
tot AS (SELECT column_name, sum(b) AS nb, sum(c) AS nc FROM levels GROUP BY column_name),
sh AS (SELECT l.column_name, l.b / t.nb AS p, l.c / t.nc AS q, t.nb, t.nc
       FROM levels l JOIN tot t ON t.column_name = l.column_name),
dv AS (SELECT column_name, any_value(nb) AS nb, any_value(nc) AS nc,
              sum((CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                 + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2) AS div
       FROM sh GROUP BY column_name),
r AS (SELECT c.column_name, CASE WHEN nb > 0 AND nc > 0 THEN sqrt(greatest(div, 0)) END AS distance
      FROM catcols c LEFT JOIN dv ON dv.column_name = c.column_name)
SELECT column_name, distance, distance >= 0.1 AS drifted FROM r"""
