"""Distributed ordering primitives: ranks, running totals and top-K.

A window with no PARTITION BY runs in a single task, and a window partitioned by a binary label
runs in two. Neither survives a table of billions of rows. The helpers here never do that:

* ``running_sums`` computes prefix sums over a global order by cutting the order into buckets
  (a monotone function of the sort key), totalling each bucket, taking prefix sums over that
  small bucket table and broadcasting the offsets back. The per-row work is a window partitioned
  by bucket, so it spreads over as many tasks as there are buckets.
* ``kth_row`` finds the row at a given place by counting, without sorting or moving the table.
* ``top_k_per_group`` ranks in two phases: first within (group, salt) so that a group holding a
  third of the data is split over many tasks, then within the group over at most
  ``salts * k`` survivors.

Callers feed ``running_sums`` one row per distinct key (after a map-side pre-aggregation), so a
key repeated a billion times is one row, never a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import bucket_of

DEFAULT_BUCKETS = 1024
ROWS_PER_BUCKET = 1_000_000
# Rows of a narrow table that are sent to every task instead of shuffling the other side.
BROADCAST_ROWS = 1_000_000
# Bins that ``kth_row`` counts in one pass, and the rows that it sorts at the end.
BINS = 10_000
SORTED_ROWS = 100_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _thin(cuts: list | None, n: int, most: int, rows_per_bucket: int) -> list:
    """Keep enough evenly spaced cut points for about ``rows_per_bucket`` rows per bucket."""
    if not cuts:
        return []
    wanted = min(most, max(1, -(-n // rows_per_bucket)))
    if wanted <= 1:
        return []
    step = (len(cuts) + 1) / wanted
    return [cuts[min(len(cuts) - 1, int(round(i * step)) - 1)] for i in range(1, wanted)]


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is, for a shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df


def _place_in(cuts: Column, value: Column) -> Column:
    """How many of the ascending ``cuts`` (under a million) lie below ``value``, by halving steps."""
    steps = F.array(*[F.lit(2 ** i) for i in range(19, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.size(cuts)) & (F.try_element_at(cuts, at + step) < value), at + step).otherwise(at))


def with_bucket(df: DataFrame, value: Column, partition_cols: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                accuracy: int = 10_000, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, bool]:
    """``df`` with ``_bucket``, which never falls as ``value`` rises within a partition group and holds about
    ``rows_per_bucket`` rows; also whether any group has more than one bucket.

    Cut points come from ``percentile_approx`` sketches. Only groups of more than ``rows_per_bucket`` rows need any; theirs
    stay in a table that is joined, so the number of groups doesn't matter.
    """
    v = value.cast("double")
    if not partition_cols:
        row = df.where(v.isNotNull()).agg(F.count("*").alias("n")).first()
        wanted = -(-row["n"] // rows_per_bucket)
        if wanted <= 1:
            return df.withColumn("_bucket", F.lit(0)), False
        asked = max(buckets, wanted)
        cuts = df.agg(F.percentile_approx(v, [i / asked for i in range(1, asked)], max(accuracy, 10 * asked))).first()[0]
        return df.withColumn("_bucket", bucket_of(v, _thin(cuts, row["n"], asked, rows_per_bucket))), True
    large = (df.where(v.isNotNull()).groupBy(*partition_cols).agg(F.count("*").alias("_n"))
             .where(F.col("_n") > rows_per_bucket))
    row = large.agg(F.max("_n").alias("n")).first()
    if not row["n"]:
        return df.withColumn("_bucket", F.lit(0)), False
    asked = max(buckets, -(-row["n"] // rows_per_bucket))
    wanted = F.ceil(F.col("_n") / rows_per_bucket)
    even = F.transform(F.sequence(F.lit(1).cast("long"), wanted - 1), lambda i: F.element_at(
        "_cuts", F.greatest(F.lit(1), F.round(i * asked / wanted)).cast("int")))
    cuts = (_with_group(df.where(v.isNotNull()), large, partition_cols).groupBy(*partition_cols, "_n")
            .agg(F.percentile_approx(v, [i / asked for i in range(1, asked)], max(accuracy, 10 * asked)).alias("_cuts"))
            .select(*partition_cols, F.array_sort(F.array_distinct(even)).alias("_cuts")))
    found = _with_group(df, cuts, partition_cols, "left")
    return found.withColumn("_bucket", F.coalesce(_place_in(F.col("_cuts"), v), F.lit(0))).drop("_cuts"), True


def _with_group(df: DataFrame, per_group: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``names`` in which NULL equals NULL; ``per_group`` has a row for each group (and bucket)."""
    other = broadcast_if_small(per_group.withColumnsRenamed({n: f"_of_{n}" for n in names}))
    same = [F.col(n).eqNullSafe(F.col(f"_of_{n}")) for n in names]
    return df.join(other, same, how).drop(*[f"_of_{n}" for n in names])


def join_per_value(df: DataFrame, values: DataFrame, key: str, rows: str) -> DataFrame:
    """Left join on ``key`` with a table of one row per value, whose column ``rows`` says how many rows of ``df`` hold it.

    Where that table is too large to be sent to all tasks, only values with a thousandth of all rows are (at most a
    thousand of them), so no task ever gets all rows of a frequent value.
    """
    size = values.agg(F.count("*").alias("values"), F.sum(rows).alias("rows")).first()
    if size["values"] <= BROADCAST_ROWS:
        return df.join(F.broadcast(values.drop(rows)), key, "left")
    common = F.col(rows) > size["rows"] / 1000
    often = F.broadcast(values.where(common).drop(rows))
    rest = df.join(often.select(key), key, "left_anti")
    return df.join(often, key).unionByName(rest.join(values.where(~common).drop(rows), key, "left"))


def kth_row(df: DataFrame, keys: Sequence[str], k: int) -> tuple:
    """The whole numbers ``keys`` of the k-th row (from 1) in ascending order; equal rows count each.

    Every pass counts rows by bin and goes on in the bin that holds the k-th one, so the table is scanned a few times but
    never sorted or shuffled, and equal keys may spread over all tasks.
    """
    names = [f"k{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(c).cast("long").alias(n) for c, n in zip(keys, names)])
    left = None
    for name in names:
        low, high, left = rows.agg(F.min(name), F.max(name), F.count("*")).first()
        if not 1 <= k <= left:
            raise ValueError(f"there is no row {k}")
        while left > SORTED_ROWS and low < high:
            width = -(-(high - low + 1) // BINS)
            counts = rows.groupBy(F.expr(f"({name} - {low}L) div {width}L").alias("bin")).agg(F.count("*").alias("n")).collect()
            for place, left in sorted(tuple(r) for r in counts):
                if k <= left:
                    break
                k -= left
            low, high = low + place * width, min(high, low + (place + 1) * width - 1)
            rows = rows.where(F.col(name).between(low, high))
        if left <= SORTED_ROWS:
            return tuple(rows.orderBy(*names).limit(k).agg(F.max(F.struct(*names)).alias("row")).first()["row"])
    return tuple(rows.first())


def uniform_bucket(u: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket for a key that is uniform on (0, 1), such as a seeded hash: fixed literal cuts."""
    return F.least(F.floor(u * F.lit(buckets)).cast("int"), F.lit(buckets - 1))


def running_sums(df: DataFrame, order_cols: Sequence[str | Column], measures: Sequence[str],
                 partition_cols: Sequence[str] = (), bucket: Column | None = None,
                 buckets: int = DEFAULT_BUCKETS, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``<measure>_before``: the sum of the measure over rows strictly earlier in
    ``order_cols`` within the same partition group.

    ``df`` should hold one row per distinct (partition, order) key; ties in the order are
    broken arbitrarily otherwise. ``bucket`` must be non-decreasing in the order within a
    group; by default it is a quantile bucket of the first order column.
    """
    order = _cols(order_cols)
    part = list(partition_cols)
    d, several = (df.withColumn("_bucket", bucket), True) if bucket is not None else with_bucket(
        df, order[0], part, buckets, rows_per_bucket=rows_per_bucket)
    w_in = (Window.partitionBy(*part, "_bucket").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    before = {m: F.coalesce(F.sum(m).over(w_in), F.lit(0)) for m in measures}
    if several:
        totals = d.groupBy(*part, "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
        w_off = (Window.partitionBy(*part).orderBy("_bucket")
                 .rowsBetween(Window.unboundedPreceding, -1))
        d = _with_group(d, totals.select(*part, "_bucket", *[
            F.coalesce(F.sum(m).over(w_off), F.lit(0)).alias(f"_off_{m}") for m in measures]), [*part, "_bucket"])
        before = {m: F.col(f"_off_{m}") + b for m, b in before.items()}
    for m, b in before.items():
        d = d.withColumn(f"{m}_before", b)
    return d.drop("_bucket", *[f"_off_{m}" for m in measures])


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in order, numbered from 1.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps its own best k
    and only those reach the final merge, so the cost does not grow with the table.
    """
    head = df.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    # The window runs over at most k rows.
    return head.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, salt_key: Column, salts: int = 16,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``min(k, group size)`` rows of every group, numbered from 1 in order.

    Phase one ranks within (group, salt), so a hot group is shared by ``salts`` tasks and
    Spark's partial window-group limit trims rows before the shuffle; phase two ranks the at
    most ``salts * k`` survivors of each group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_key), F.lit(salts)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = (salted.withColumn("_r1", F.row_number().over(w1))
                 .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def exact_medians(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                  out: str = "median", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle
    values for an even count; NULL values are ignored and groups without values are absent.

    Spark's exact ``median`` aggregate buffers every distinct value of a group in one task.
    Here values are counted per (group, value) with map-side combine, positions come from
    distributed running counts, and only the one or two middle rows per group are kept.
    """
    groups = list(group_cols)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count("*").alias("_c")))
    cum = running_sums(counts, [value], ["_c"], partition_cols=groups, rows_per_bucket=rows_per_bucket)
    totals = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_c_before")
    end = F.col("_c_before") + F.col("_c")

    def holds(p):
        return (start < p) & (p <= end)

    if groups:
        cum = _with_group(cum, totals, groups)
    else:
        n = totals.first()
        cum = cum.withColumn("_n", F.lit(n["_n"] if n else 0))
    picked = cum.where(holds(lo) | holds(hi))
    return picked.groupBy(*groups).agg(
        ((F.max(F.when(holds(lo), F.col(value))) + F.max(F.when(holds(hi), F.col(value))))
         / F.lit(2.0)).alias(out))
