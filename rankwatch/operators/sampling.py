"""Exact, seeded, partition-independent sampling: the stratified train/validation/test split,
stratified cross-validation folds and an exact-size sample without replacement.

``randomSplit`` and ``sampleBy`` give only approximate sizes and depend on partitioning.
Here every row gets a seeded hash of its key, and exact per-class quotas decide membership. The split
looks up the hash at each quota; folds rank all rows by it (distributed running counts over hash
buckets, never a window over a whole class).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwatch.functions.columns import seeded_bits, seeded_uniform
from rankwatch.operators.ordering import kth_row, running_sums, top_k, uniform_bucket
from rankwatch.sources.tables import KEY, LABEL

TEST_SHARE = 0.15
VALIDATION_SHARE = 0.15
SEED = 42
FOLDS = 5
SAMPLE_SEED = 99


def _buckets_for(n: int) -> int:
    """Hash buckets so that each ranking task sees about a million rows."""
    return int(min(65_536, max(1, math.ceil(n / 1_000_000))))


def split_sizes(n: int, test_share: float = TEST_SHARE, val_share: float = VALIDATION_SHARE) -> tuple[int, int]:
    """Test = ceil(test_share * n); validation = ceil(val_share / (1 - test_share) * (n - test))."""
    t = math.ceil(test_share * n)
    v = math.ceil((val_share / (1 - test_share)) * (n - t))
    return t, v


def class_quotas(counts: dict, size: int) -> dict:
    """Largest-remainder allocation of ``size`` rows over classes in proportion to ``counts``;
    equal remainders favour the positive class (label 1), then higher labels."""
    total = sum(counts.values())
    if total == 0 or size == 0:
        return {c: 0 for c in counts}
    base = {c: (n * size) // total for c, n in counts.items()}
    rem = {c: (n * size) % total for c, n in counts.items()}
    left = size - sum(base.values())
    order = sorted(counts, key=lambda c: (-rem[c], c != 1, -(c if c is not None else -1)))
    for c in order[:left]:
        base[c] += 1
    return base


def ranked_by_hash(df: DataFrame, seed: int, purpose: str, label: str = LABEL) -> tuple[DataFrame, dict]:
    """Rows with ``_rank``: 1-based position within their class by seeded hash (ties by key);
    also the class counts."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    u = seeded_uniform(seed, purpose, F.col(KEY))
    keyed = df.withColumn("_u", u).withColumn("_one", F.lit(1))
    cum = running_sums(keyed, ["_u", KEY], ["_one"], partition_cols=[label],
                       bucket=uniform_bucket(F.col("_u"), _buckets_for(sum(counts.values()))))
    return cum.withColumn("_rank", F.col("_one_before") + 1).drop("_one", "_one_before", "_u"), counts


def _held_out(df: DataFrame, seed: int, label: str, value: object, rows: int) -> Column:
    """True for the ``rows`` rows of one class with the smallest seeded hashes (ties by key)."""
    own = F.col(label).eqNullSafe(F.lit(value))
    if not rows:
        return F.lit(False)
    draw = seeded_bits(seed, "split", F.col(KEY))
    last, key = kth_row(df.where(own).select(draw.alias("draw"), KEY), ["draw", KEY], rows)
    return own & ((draw < last) | ((draw == last) & (F.col(KEY) <= key)))


def stratified_split(df: DataFrame, seed: int = SEED, label: str = LABEL,
                     test_share: float = TEST_SHARE, val_share: float = VALIDATION_SHARE) -> DataFrame:
    """Adds ``split`` (train, validation or test) with exact stratified sizes.

    Test is cut first from all rows, validation then from the rest; within a class the rows
    with the smallest seeded hashes are held out. The last held-out row of each class is found by
    counting, so the table itself is neither sorted nor shuffled.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    t, v = split_sizes(sum(counts.values()), test_share, val_share)
    test_q = class_quotas(counts, t)
    val_q = class_quotas({c: counts[c] - test_q[c] for c in counts}, v)
    test = validation = F.lit(False)
    for c in counts:
        test = test | _held_out(df, seed, label, c, test_q[c])
        validation = validation | _held_out(df, seed, label, c, test_q[c] + val_q[c])
    return df.withColumn("split", F.when(test, F.lit("test")).when(validation, F.lit("validation")).otherwise(F.lit("train")))


def split_summary(split: DataFrame, label: str = LABEL) -> DataFrame:
    total = split.count()
    return (split.groupBy("split")
            .agg(F.count("*").alias("rows"), F.avg(F.col(label).cast("double")).alias("positive_rate"))
            .select("split", "rows", (F.col("rows") / F.lit(float(total))).alias("share"), "positive_rate"))


def stratified_folds(df: DataFrame, folds: int = FOLDS, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """Adds ``fold`` in 0..folds-1: within a class, hash rank modulo the fold count, with each
    class's leftover rows continuing where the previous class's stopped, so both per-class and
    overall fold sizes differ by at most one."""
    ranked, counts = ranked_by_hash(df, seed, "fold", label)
    offset, shift = 0, None
    for c in sorted(counts, key=lambda x: (x is None, x)):
        is_c = F.col(label).eqNullSafe(F.lit(c))
        shift = F.when(is_c, F.lit(offset)) if shift is None else shift.when(is_c, F.lit(offset))
        offset = (offset + counts[c]) % folds
    fold = F.pmod(F.col("_rank") - 1 + shift, F.lit(folds)).cast("int")
    return ranked.withColumn("fold", fold).drop("_rank")


def sample_exact(df: DataFrame, n: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely, reproducible from the seed.

    The n smallest seeded hashes are kept; every task keeps only its own best n before the
    final merge (TakeOrderedAndProject).
    """
    u = seeded_uniform(seed, "sample", F.col(KEY))
    return top_k(df.withColumn("_u", u), [F.col("_u"), F.col(KEY)], n, "_r").drop("_u", "_r")


# Reference SQL (DuckDB): the split summary follows from the quotas alone.
SPLIT_SUMMARY_SQL = """
WITH c AS (SELECT high_traction AS y, count(*) AS n FROM startups GROUP BY high_traction),
tot AS (SELECT sum(n) AS n FROM c),
sz AS (SELECT n, CAST(ceil(0.15 * n) AS BIGINT) AS t FROM tot),
sz2 AS (SELECT n, t, CAST(ceil((0.15 / 0.85) * (n - t)) AS BIGINT) AS v FROM sz),
tq AS (SELECT y, c.n AS nc, (c.n * t) // sz2.n AS base, (c.n * t) % sz2.n AS rem, t FROM c, sz2),
tq2 AS (SELECT y, nc, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, y <> 1, y DESC)
                                     <= t - sum(base) OVER () THEN 1 ELSE 0 END AS q FROM tq),
vq AS (SELECT y, nc - q AS r, q AS tq FROM tq2),
vq1 AS (SELECT y, tq, r, (r * v) // (sz2.n - sz2.t) AS base, (r * v) % (sz2.n - sz2.t) AS rem, v FROM vq, sz2),
vq2 AS (SELECT y, tq, r, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, y <> 1, y DESC)
                                        <= v - sum(base) OVER () THEN 1 ELSE 0 END AS vq FROM vq1),
parts AS (
  SELECT 'test' AS split, y, tq AS rows FROM vq2
  UNION ALL SELECT 'validation', y, vq FROM vq2
  UNION ALL SELECT 'train', y, r - vq FROM vq2)
SELECT split, sum(rows) AS rows, sum(rows) / (SELECT n FROM tot) AS share,
       sum(CASE WHEN y = 1 THEN rows ELSE 0 END) / sum(rows) AS positive_rate
FROM parts GROUP BY split"""
