"""Tables that a job writes to the shared folder, to cut lineage or to read a costly result more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.session import work_dir

#: Rows of a narrow table (a few numbers each) that are sent to every executor instead of shuffling the other side.
BROADCAST_ROWS = 2_000_000


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write df as Parquet under the shared work folder and read it back; the folder is new on every call."""
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """df marked for broadcast if it has at most ``rows`` rows; else as it is, for a shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df


def most_frequent(counts: DataFrame, rows: int) -> DataFrame:
    """Rows of ``counts`` with the highest n, at most ``rows`` of them; rows of equal n stay together.

    The lowest n that is taken follows from how many rows share each n, so nothing is sorted or gathered.
    """
    above = F.sum("rows").over(Window.orderBy(F.desc("n")))
    least = (counts.groupBy("n").agg(F.count("*").alias("rows")).select("n", above.alias("above"))
             .where(F.col("above") <= rows).agg(F.min("n")).first()[0])
    return counts.where(F.col("n") >= F.lit(least))
