"""Why the production forest rates a request as it does: its probability split over the request's fields.

On its way through a tree, a request passes from node to node; each step changes the probability that the node alone would
give. The change is credited to the field that the node asks about. Credits and the root's value sum up to the probability.

Nodes are read from the table that Spark ML saves with a forest. Their number is bounded by the forest's settings (trees and
depth), whatever the training rows, so every task gets them all, and requests are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.operators.requests import REQUEST_FIELDS
from rankwatch.plans.scoring import score_records

ROWS_AT_ONCE = 1000
REASONS = "request_id long, field string, contribution double, reason_rank int, base double, probability double"


def feature_fields(model: PipelineModel) -> list[str]:
    """The request field behind every feature of a saved model, in feature order; the indicators of all levels stand for their column."""
    levels = {s.getOutputCol().removesuffix("__at"): len(s.labels) for s in model.stages if isinstance(s, StringIndexerModel)}
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    names = [c.rsplit("__", 1) for c in assembler.getInputCols()]
    return [field for field, kind in names for _ in range(levels[field] if kind == "hot" else 1)]


def forest_nodes(spark: SparkSession, path: str, model: PipelineModel) -> pd.DataFrame:
    """All nodes of a forest saved under ``path``: feature (-1 in leaves), threshold, places of both children, probability of class 1."""
    saved = spark.read.parquet(f"{path}/stages/*_{model.stages[-1].uid}/data").select("treeID", "nodeData.*")
    stats, value = F.col("impurityStats"), F.col("split.leftCategoriesOrThreshold")
    nodes = saved.select(
        F.col("treeID").alias("tree"), "id", F.col("split.featureIndex").alias("feature"), F.col("split.numCategories").alias("categories"),
        F.try_element_at(value, F.lit(1)).alias("threshold"), F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        (stats[1] / (stats[0] + stats[1])).alias("p")).toPandas().sort_values(["tree", "id"], ignore_index=True)
    start = nodes["tree"].map(nodes.groupby("tree").size().cumsum().shift(fill_value=0))
    nodes["left"], nodes["right"] = nodes["left"] + start, nodes["right"] + start
    # an indicator is a category of two values; the one named goes left
    indicator = nodes["categories"] == 2
    ones_left = indicator & (nodes["threshold"] == 1)
    nodes.loc[ones_left, ["left", "right"]] = nodes.loc[ones_left, ["right", "left"]].to_numpy()
    nodes.loc[indicator, "threshold"] = 0.5
    return nodes


def _explain(nodes: pd.DataFrame, fields: list[str]):
    """A function from batches of request_id, asked features and probability to one row per request and field."""
    asked = np.unique(nodes["feature"][nodes["feature"] >= 0])
    feature = np.searchsorted(asked, nodes["feature"].to_numpy())
    field = np.array([REQUEST_FIELDS.index(fields[i]) for i in asked] or [0])
    leaf = (nodes["feature"] < 0).to_numpy()
    threshold, left, right, p = (nodes[c].to_numpy() for c in ("threshold", "left", "right", "p"))
    roots = np.flatnonzero(nodes["id"] == 0)
    base = p[roots].mean()
    width, by_name = len(REQUEST_FIELDS), np.argsort(np.argsort(REQUEST_FIELDS))

    def rows(part: pd.DataFrame) -> pd.DataFrame:
        n = len(part)
        values = np.vstack(part["values"]) if len(asked) else np.zeros((n, 1))
        request = np.repeat(np.arange(n), len(roots))
        at = np.tile(roots, n)
        credits = np.zeros(n * width)
        while True:
            inner = ~leaf[at]
            request, at = request[inner], at[inner]
            if not len(at):
                break
            asks = feature[at]
            to = np.where(values[request, asks] <= threshold[at], left[at], right[at])
            credits += np.bincount(request * width + field[asks], p[to] - p[at], n * width)
            at = to
        credits = credits.reshape(n, width) / len(roots)
        order = np.lexsort((np.tile(by_name, (n, 1)), -np.abs(credits)), axis=1)
        rank = np.argsort(order, axis=1) + 1
        return pd.DataFrame({"request_id": np.repeat(part["request_id"], width), "field": np.tile(REQUEST_FIELDS, n), "contribution": credits.ravel(),
                             "reason_rank": rank.ravel(), "base": base, "probability": np.repeat(part["p1"], width)})

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                yield rows(batch.iloc[start:start + ROWS_AT_ONCE])

    return asked.tolist(), explain


def explain_requests(valid: DataFrame, model: PipelineModel, path: str) -> DataFrame:
    """One row per valid request and field: what the field adds to the forest's mean root value, and its rank among the reasons.

    ``model`` is the forest with its preprocessing, saved under ``path``. Only features that some tree asks about go to Python.
    """
    asked, explain = _explain(forest_nodes(valid.sparkSession, path, model), feature_fields(model))
    features = vector_to_array(F.col("features"))
    values = F.transform(F.array(*[F.lit(i) for i in asked]).cast("array<int>"), lambda i: features[i])
    return score_records(valid, model).select("request_id", values.alias("values"), "p1").mapInPandas(explain, REASONS)
