"""Ready-to-run jobs over the text tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm import contamination, content_sort, language_model, licenses, main_text, mixing, near_duplicates, pieces, sharding, toxicity
from rankwatch.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(doc_id: str, folds: int) -> Column:
    """A stable fold number from the id's text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every distinct content, white space aside."""
    return content_sort.duplicate_report(table(spark, tables_dir, "documents"))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> dict:
    """The clause grammar fitted on four fifths of the labelled documents; the other fifth is held out."""
    labels = table(spark, tables_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document: doc_id, held_out, score, predicted."""
    docs = table(spark, tables_dir, "documents")
    found = toxicity.score(docs, toxicity_model(spark, docs, tables_dir), ["doc_id"])
    score = F.col("_found.score")
    return found.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"),
                        (score >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and from which items."""
    return contamination.contamination_report(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_duplicates_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and whether it is the one that stays."""
    return near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents")).drop("node")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model trained on six sevenths of them, and under plain frequencies."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "_found.n_tokens", "_found.n_known",
        F.lit(int(model["total"].sum())).cast("long").alias("train_tokens"), "_found.base_score", "_found.score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written into shards of at most 64 MB, and the shard whose file holds each."""
    path = work_dir(spark, "llm", f"shards-{uuid.uuid4().hex}")
    return sharding.write_shards(table(spark, tables_dir, "documents"), path).select(
        "document.doc_id", "bytes", "shard", "depth", F.col("_metadata.file_size").alias("file_bytes"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with the places of the phrases counted and every notice's blocks."""
    found = licenses.find_licenses(table(spark, tables_dir, "documents"), ["doc_id"])
    starts, base = F.col("_found.places.start"), F.array_sort(F.array_distinct("_found.places.label"))
    return found.select(
        "doc_id", "_found.n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "_found.notices")), ",").alias("labels"), "_found.score", "_found.blocks")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(table(spark, tables_dir, "pages"), ["page_id", "url"]).select(
        "page_id", "url", "_found.text", F.length("_found.text").cast("long").alias("n_chars"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, the text decoded from them, and whether it equals the original."""
    found = pieces.encode_and_decode(table(spark, tables_dir, "documents"), "doc_id", pieces.load_model())
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "text", "round_trip")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document, repeats counted."""
    found = mixing.mixture(table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("doc_id", "_found.size", "_found.source_size", "_found.target",
                        (F.col("_found.size") * F.col("_found.copies")).alias("taken"))
