"""Exact deduplication by sorting contents.

Texts are equal when they are identical after all ASCII white space is deleted. Sampled splitters
range-partition the normalised texts, each partition is sorted externally, and neighbours are compared in
full. The sort order ends with the longest original first and the smallest id next, so the first row of
a run is the one that stays. The order key is unique per row, so even one text that fills a third of the
table is spread over many partitions; runs that cross a border are joined from at most two rows a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankwatch.llm.storage import saved

_SPACE = " \t\n\x0b\x0c\r"


def _runs(docs: DataFrame, text: str, doc_id: str, columns: list[str], first_only: bool) -> DataFrame:
    """Rows with the local run they belong to, in a table of their own; see the module's description."""
    norm = lambda column: F.translate(F.coalesce(column, F.lit("")), _SPACE, "")
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{text}`").alias("text"),
        F.col(f"`{doc_id}`").alias("id"), F.length(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("size"))
    order = [F.col("size").desc(), F.col("id").asc_nulls_last()]
    sha = lambda column: F.sha2(column.cast("binary"), 256)
    # splitters hold the first bytes and the digest, so that the sampled keys stay small however long the texts are
    head = lambda column: F.substring(column, 1, 32)
    ranged = (packed.repartitionByRange(head(norm(F.col("text"))), sha(norm(F.col("text"))), *order)
              .select("row", "id", "size", norm(F.col("text")).alias("norm"))
              .select("*", head(F.col("norm")).alias("head"), sha(F.col("norm")).alias("sha"))
              .sortWithinPartitions("head", "sha", *order).select("row", "id", "norm", "sha"))
    schema = (StructType().add("row", packed.schema["row"].dataType).add("sha", "string")
              .add("keep_id", packed.schema["id"].dataType).add("n", "long").add("part", "integer")
              .add("lead", "boolean").add("edge", "boolean"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbouring full comparisons; the rows of a run wait until the run ends, as ids or as one first row."""
        part, last, waiting, count, begun = TaskContext.get().partitionId(), None, [], 0, False

        def ended(rows: pa.Table, sizes: np.ndarray, edge: np.ndarray) -> list[pa.RecordBatch]:
            run = np.repeat(np.arange(len(sizes)), 1 if first_only else sizes)
            lead = np.concatenate([[True], run[1:] != run[:-1]])
            keep = rows.column("id").take(pa.array(np.flatnonzero(lead)[run]))
            return pa.table(
                [rows.column("row"), rows.column("sha"), keep, pa.array(sizes[run]),
                 pa.array(np.full(len(run), part, dtype=np.int32)), pa.array(lead), pa.array(edge[run])],
                names=schema.names).combine_chunks().to_batches()

        for batch in batches:
            norm, rows = batch.column("norm"), pa.Table.from_batches([batch]).select(["row", "id", "sha"])
            if not len(norm):
                continue
            new = np.ones(len(norm), dtype=bool)
            new[1:] = pc.not_equal(norm[1:], norm[:-1]).to_numpy(zero_copy_only=False)
            new[0] = last is None or norm[0].as_py() != last
            last = norm[-1].as_py()
            starts = np.concatenate([np.zeros(int(count > 0), dtype=np.int64), count + np.flatnonzero(new)])
            sizes = np.diff(np.concatenate([starts, [count + len(norm)]]))
            rows = rows.filter(pa.array(new)) if first_only else rows
            held = sum(len(x) for x in waiting)
            rest = (len(starts) - 1 if first_only else int(starts[-1])) - held
            if len(starts) > 1:
                edge = np.zeros(len(starts) - 1, dtype=bool)
                edge[0], begun = not begun, True
                yield from ended(pa.concat_tables([*waiting, rows.slice(0, rest)]), sizes[:-1], edge)
                waiting = []
            # take() copies, so that a waiting run does not hold on to the batch with its texts
            waiting.append(rows.take(pa.array(np.arange(max(0, rest), len(rows)))))
            count = int(sizes[-1])
        if count:
            yield from ended(pa.concat_tables(waiting), np.array([count]), np.ones(1, dtype=bool))

    return saved(ranged.mapInArrow(compare, schema), "content-sort")


def _across(runs: DataFrame) -> DataFrame:
    """Runs at partition borders, joined by content: at most two rows a partition go in."""
    return (runs.where("edge and lead").groupBy("sha")
            .agg(F.sum("n").alias("all_n"), F.min_by("keep_id", "part").alias("all_keep"), F.min("part").alias("all_part")))


def duplicate_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty, and empty texts are copies of each other. Rows that repeat an id and its
    text stay separate rows; exactly one row of each group is kept. An empty table gives no rows.
    """
    runs = _runs(docs, text, doc_id, [doc_id], first_only=False)
    return runs.join(F.broadcast(_across(runs)), "sha", "left").select(
        F.col("row")[doc_id].alias("doc_id"),
        F.when(F.col("edge"), F.col("all_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(F.col("edge"), F.col("all_n")).otherwise(F.col("n")).alias("group_size"),
        (F.col("lead") & (~F.col("edge") | (F.col("part") == F.col("all_part")))).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, with all their columns, one for each distinct content."""
    runs = _runs(docs, text, doc_id, docs.columns, first_only=True)
    return (runs.join(F.broadcast(_across(runs)), "sha", "left")
            .where(~F.col("edge") | (F.col("part") == F.col("all_part"))).select("row.*"))
