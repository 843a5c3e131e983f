"""The day on which each watched column of the prediction log changed most.

Every midnight between two days with values is a possible cut. The log is grouped once, by column, value and day. Tasks then
take a range of values each and compare both sides of all cuts at once, so the work is distinct values times days, and no
task needs more than its own range and one number per day for the values below it.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.operators.monitoring import CATEGORY_WATCHED, NUMERIC_WATCHED, scored_calls
from rankwatch.operators.ordering import with_bucket
from rankwatch.session import checkpoint_dir

TIE = 1e-6
CELLS = 500_000  # values times days that a task holds at once
ROWS_PER_BUCKET = 100_000  # rows of value and day that a task gets; several tasks share an executor's memory
CATEGORY_BUCKETS = 64
ONSET = "column_name string, onset date, values_before long, values_after long, distance double"


def _daily_values(log: DataFrame) -> DataFrame:
    """column_name, value or level, day, and how often the column has it on that day."""
    none = F.lit(None)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"), none.cast("string").alias("level")) for c in NUMERIC_WATCHED]
    pairs += [F.struct(F.lit(c).alias("column_name"), none.cast("double").alias("value"), F.col(c).alias("level")) for c in CATEGORY_WATCHED]
    long = scored_calls(log).select(F.unix_date(F.to_date("ts")).alias("day"), F.explode(F.array(*pairs)).alias("kv")).select("day", "kv.*")
    return (long.where((F.col("value").isNotNull() & ~F.isnan("value")) | F.col("level").isNotNull())
            .groupBy("column_name", "value", "level", "day").agg(F.count("*").alias("n")))


def _compare(days: dict[str, tuple[np.ndarray, np.ndarray]]):
    """A function from one range of a column's values to the distance that it adds at every cut.

    ``days`` holds each column's days and its number of values on them. Rows without value and level carry the counts of
    all lower ranges.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        column = rows["column_name"].iloc[0]
        day, total = days[column]
        before = np.cumsum(total)[:-1].astype(float)
        after = total.sum() - before
        numeric = column in NUMERIC_WATCHED
        at, n = np.searchsorted(day, rows["day"].to_numpy()), rows["n"].to_numpy(dtype=float)
        carried = rows["value"].isna().to_numpy() & rows["level"].isna().to_numpy()
        lower = np.bincount(at[carried], n[carried], len(day))
        kept = ~carried
        codes, levels = pd.factorize(rows["value" if numeric else "level"][kept], sort=numeric)
        at, n = at[kept], n[kept]
        order = np.argsort(codes, kind="stable")
        codes, at, n = codes[order], at[order], n[order]
        found = np.zeros(len(before))
        step = max(1, CELLS // len(day))
        for start in range(0, len(levels), step):
            part = slice(*np.searchsorted(codes, [start, start + step]))
            size = min(step, len(levels) - start)
            counts = np.bincount((codes[part] - start) * len(day) + at[part], n[part], size * len(day)).reshape(size, len(day))
            if numeric:
                counts = lower + np.cumsum(counts, axis=0)
                lower = counts[-1]
            left = np.cumsum(counts, axis=1)
            p, q = left[:, :-1] / before, (left[:, -1:] - left[:, :-1]) / after
            if numeric:
                found = np.maximum(found, np.abs(p - q).max(axis=0))
            else:
                middle = np.where(p + q > 0, (p + q) / 2, 1)
                found += sum(x * np.log(np.where(x > 0, x, middle) / middle) for x in (p, q)).sum(axis=0) / 2
        return pd.DataFrame({"column_name": column, "cut": day[:-1] + 1, "before": before.astype(int), "after": after.astype(int), "part": found})

    return compare


def drift_onset(log: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The cut where each watched column differs most between both sides: its day, the values on both sides and their distance.

    Distance is the largest gap between distribution functions for numbers, and the Jensen-Shannon distance for
    categories. Cuts are weighed by sqrt(a * b) / (a + b) for a values before and b after them, so that a few odd calls at
    either end of the log don't win; the earliest of equal cuts is taken. A column without values on two days gives NULLs.
    """
    spark = log.sparkSession
    checkpoint_dir(spark)
    daily = _daily_values(log).checkpoint(eager=True)
    totals = daily.groupBy("column_name", "day").agg(F.sum("n").alias("n")).toPandas()  # a row for each day and column
    days = {c: (t["day"].to_numpy(), t["n"].to_numpy()) for c, t in totals.sort_values("day").groupby("column_name") if len(t) > 1}
    names = spark.createDataFrame([(c,) for c in [*NUMERIC_WATCHED, *CATEGORY_WATCHED]], "column_name string")
    if not days:
        return names.select("column_name", *[F.lit(None).cast(t).alias(c) for c, t in (field.split() for field in ONSET.split(", ")[1:])])
    daily = daily.where(F.col("column_name").isin(*days))
    numbers, several = with_bucket(daily.where("value IS NOT NULL"), F.col("value"), ["column_name"], rows_per_bucket=rows_per_bucket)
    levels = daily.where("level IS NOT NULL")
    shares = max(CATEGORY_BUCKETS, levels.count() // rows_per_bucket)
    levels = levels.withColumn("_bucket", F.pmod(F.xxhash64("level"), F.lit(shares)).cast("int"))
    ranges = numbers.unionByName(levels)
    if several:
        per_day = numbers.groupBy("column_name", "_bucket", "day").agg(F.sum("n").alias("n"))
        frame = per_day.select("column_name", "_bucket").distinct().join(per_day.select("column_name", "day").distinct(), "column_name")
        lower = Window.partitionBy("column_name", "day").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        carried = frame.join(per_day, ["column_name", "_bucket", "day"], "left").withColumn("n", F.sum("n").over(lower)).where("n > 0")
        ranges = ranges.unionByName(carried, allowMissingColumns=True)
    parts = ranges.groupBy("column_name", "_bucket").applyInPandas(_compare(days), "column_name string, cut int, before long, after long, part double")
    size = F.when(F.col("column_name").isin(*NUMERIC_WATCHED), F.max("part")).otherwise(F.sqrt(F.greatest(F.sum("part"), F.lit(0.0))))
    cuts = parts.groupBy("column_name", "cut", "before", "after").agg(size.alias("distance"))
    a, b = F.col("before").cast("double"), F.col("after").cast("double")
    strength = F.col("distance") * F.sqrt(a * b) / (a + b)
    most = F.max("strength").over(Window.partitionBy("column_name"))  # a row for each day
    best = (cuts.withColumn("strength", strength).withColumn("most", most).where(F.col("strength") >= F.col("most") - TIE)
            .groupBy("column_name").agg(F.min(F.struct("cut", "before", "after", "distance")).alias("best")))
    return names.join(F.broadcast(best), "column_name", "left").select(
        "column_name", F.date_from_unix_date("best.cut").alias("onset"), F.col("best.before").alias("values_before"),
        F.col("best.after").alias("values_after"), F.col("best.distance").alias("distance"))
