"""From raw documents to training sequences: filter, deduplicate twice, decontaminate, encode.

Every stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with all their columns; the last
one returns their ids and piece ids. Between stages the documents are written, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwatch.llm import contamination, content_sort, near_duplicates, pieces, toxicity
from rankwatch.llm.jobs import table, toxicity_model
from rankwatch.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the clause grammar scores 0.5 or more."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, docs, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each content, white space aside."""
    return content_sort.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that hold a passage of the benchmark."""
    return contamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Id and piece ids of every document."""
    return pieces.encode(docs, ["doc_id"], pieces.load_model()).select("doc_id", "_found.ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
