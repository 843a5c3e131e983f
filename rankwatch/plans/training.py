"""Model training on the startup table with Spark ML.

One shared preparation for every model:

* an exact stratified 70/15/15 split (``operators.sampling``);
* numeric features with NaN and infinities as missing, filled with exact *training* medians;
* one indicator per raw category level seen in *training* rows (unseen or NULL gives zeros);
* class-balanced weights n / (2 n_c).

The preparation is a fitted ``PipelineModel`` of built-in stages: a SQL stage whose medians are
literals, a level dictionary with one-hot encoding into sparse vectors, and vector assembly. A saved
model so carries its preprocessing and scores raw records anywhere, and ten thousand levels take no more
columns than ten. Only medians, the level dictionary, class counts and the fitted model ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
import time
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from rankwatch.operators import evaluation as ev
from rankwatch.operators.features import category_levels, numeric_medians
from rankwatch.operators.sampling import stratified_split
from rankwatch.session import checkpoint_dir, work_dir
from rankwatch.sources.files import append_to_log, path_exists
from rankwatch.sources.tables import CATEGORY_COLUMNS, KEY, LABEL, MODEL_RUNS_SCHEMA, NUMERIC_COLUMNS

FEATURES = "features"
WEIGHT = "weight"
TARGET = "label_value"
SEED = 42
# Every task sends the statistics of all open nodes, so more tasks than the rows need only add traffic.
ROWS_PER_TASK = 200_000
LEAST_TASKS = 12
# Rows keep their place in every tree; else each level sends them down from the root again. No level is written to disk, as trees are not deep.
NODE_CACHE = {"cacheNodeIds": True, "checkpointInterval": -1}

# Model settings: logistic regression with L2 penalty C = 1; a tree of depth 10 needing 50 rows
# to split and 20 per leaf; a forest of 100 such trees with sqrt(features) candidates per split.
LOGISTIC = {"C": 1.0, "max_iter": 1000}
TREE = {"max_depth": 10, "min_split": 50, "min_leaf": 20, "criterion": "gini"}
FOREST = {"n_trees": 100, "max_depth": 10, "min_leaf": 20, "feature_subset": "sqrt", "seed": SEED}


@dataclass
class Prepared:
    """A split, fitted preprocessing and the assembled frames of every split."""
    preprocessing: PipelineModel
    feature_names: list[str]
    train: DataFrame
    validation: DataFrame
    test: DataFrame
    sizes: dict = field(default_factory=dict)

    def release(self) -> None:
        self.train.unpersist()


def _preparation_sql(medians: dict, categories: list[str]) -> str:
    """Imputed numeric columns, and every level behind a sign, so that the empty text is a level too."""
    parts = []
    for c, m in medians.items():
        x = f"CAST(`{c}` AS DOUBLE)"
        clean = f"CASE WHEN isnan({x}) OR abs({x}) = double('inf') THEN NULL ELSE {x} END"
        fill = "NULL" if m is None else repr(float(m))
        parts.append(f"coalesce({clean}, CAST({fill} AS DOUBLE)) AS `{c}__num`")
    parts += [f"concat('=', `{c}`) AS `{c}__level`" for c in categories]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_preprocessing(train: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit the preprocessing on training rows: exact medians and the level dictionary.

    Features are the numeric columns, then one indicator per level in code-point order, column by
    column. Any level is allowed, including the empty string; an unseen or NULL level gives zeros.
    """
    medians = numeric_medians(train)
    by_col = {c: [] for c in CATEGORY_COLUMNS}
    for r in sorted(category_levels(train).collect(), key=lambda r: r["position"]):
        by_col[r["source_column"]].append(r["level"])
    used = [c for c in CATEGORY_COLUMNS if by_col[c]]
    stages = [SQLTransformer(statement=_preparation_sql(medians, used))]
    if used:
        stages += [StringIndexerModel.from_labels([f"={level}" for level in by_col[c]], f"{c}__level", f"{c}__at", "keep") for c in used]
        # the place after the last level stands for all others and is the one that the encoder drops
        encoder = OneHotEncoder(inputCols=[f"{c}__at" for c in used], outputCols=[f"{c}__hot" for c in used], dropLast=True)
        stages.append(encoder.fit(PipelineModel(stages=stages).transform(train)))
    stages.append(VectorAssembler(inputCols=[f"{c}__num" for c in NUMERIC_COLUMNS] + [f"{c}__hot" for c in used],
                                  outputCol=FEATURES, handleInvalid="keep"))
    names = list(NUMERIC_COLUMNS) + [f"{c}_{lv}" for c in CATEGORY_COLUMNS for lv in by_col[c]]
    return PipelineModel(stages=stages), names


def with_weights(df: DataFrame, counts: dict) -> DataFrame:
    n = sum(counts.values())
    k = len(counts)
    w = None
    for label, nc in counts.items():
        cond = F.col(LABEL) == F.lit(label)
        val = F.lit(n / (k * nc))
        w = F.when(cond, val) if w is None else w.when(cond, val)
    return df.withColumn(WEIGHT, w).withColumn(TARGET, F.col(LABEL).cast("double"))


def prepare(startups: DataFrame, seed: int = SEED, partitions: int | None = None) -> Prepared:
    """Split, fit preprocessing on the training rows and assemble every split.

    Training rows are hash-partitioned on the key and sorted within partitions, so the
    forest's per-partition bootstrap sees the same rows in the same order on every run,
    and persisted because every solver iteration or tree level scans them again.
    """
    split = stratified_split(startups, seed)
    # The split feeds medians, levels, class counts and every model: write it once.
    checkpoint_dir(startups.sparkSession)
    checkpointed = split.checkpoint(eager=True)
    train_raw = checkpointed.where(F.col("split") == "train")
    preprocessing, names = fit_preprocessing(train_raw)
    counts = {r[LABEL]: r["count"] for r in train_raw.groupBy(LABEL).count().collect()}
    sizes = {r["split"]: r["count"] for r in checkpointed.groupBy("split").count().collect()}
    parts = partitions or max(LEAST_TASKS, math.ceil(sizes.get("train", 0) / ROWS_PER_TASK))
    assembled = with_weights(preprocessing.transform(checkpointed), counts).select(
        KEY, LABEL, TARGET, WEIGHT, FEATURES, "split", *CATEGORY_COLUMNS, "tier1_location")
    train = (assembled.where(F.col("split") == "train").repartition(parts, KEY)
             .sortWithinPartitions(KEY).persist(StorageLevel.MEMORY_AND_DISK))
    return Prepared(preprocessing, names, train,
                    assembled.where(F.col("split") == "validation"),
                    assembled.where(F.col("split") == "test"), sizes)


def logistic(C: float = 1.0, max_iter: int = 1000, total_weight: float = 1.0) -> LogisticRegression:
    """L2 logistic regression matching a C-penalised summed log-loss: Spark averages the
    weighted loss, so regParam = 1 / (C x total weight); features are not standardised."""
    return LogisticRegression(featuresCol=FEATURES, labelCol=TARGET, weightCol=WEIGHT,
                              maxIter=max_iter, regParam=1.0 / (C * total_weight), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-6)


def tree(max_depth: int, min_leaf: int, criterion: str, seed: int = SEED) -> DecisionTreeClassifier:
    """A tree limited by depth and leaf size; see ``leaf_probabilities`` for further limits."""
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=TARGET, weightCol=WEIGHT,
                                  maxDepth=max_depth, impurity=criterion, seed=seed,
                                  minInstancesPerNode=min_leaf, **NODE_CACHE)


def forest(n_trees: int = 100, max_depth: int = 10, min_leaf: int = 20,
           feature_subset: str = "sqrt", seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=TARGET, weightCol=WEIGHT,
                                  numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                                  featureSubsetStrategy=feature_subset, seed=seed, bootstrap=True, **NODE_CACHE)


def probability_of_one(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p1", vector_to_array(F.col("probability")).getItem(1))


def tree_nodes(model) -> list[Row]:
    """All nodes of a fitted tree, parents before their children and left before right: rows, weight by class and places of both children.

    They are read from the tree's saved table in one go; asking the model node by node takes minutes for a few deep trees.
    """
    spark = SparkSession.active()
    path = work_dir(spark, "trees", uuid.uuid4().hex)
    model.save(path)
    return (spark.read.parquet(path + "/data").select("id", "rawCount", "impurityStats", "leftChild", "rightChild")
            .coalesce(1).sortWithinPartitions("id").collect())


def cut_leaves(nodes: list[Row], min_split: int, max_depth: int = 30) -> list[float]:
    """Probability of class 1 by leaf number, with every node of fewer than ``min_split`` rows, or at ``max_depth``, taken as a leaf.

    A node's split does not depend on the nodes below it, so one deep tree holds those that tighter limits would have grown.
    """
    found = []
    above: list[tuple[int, float | None]] = [(0, None)] * len(nodes)  # depth, and the probability of the cut node above
    for node in nodes:
        depth, p = above[node["id"]]
        leaf = node["leftChild"] < 0
        if p is None and (leaf or depth == max_depth or node["rawCount"] < min_split):
            weights = node["impurityStats"]
            p = weights[1] / sum(weights) if len(weights) > 1 else 0.0
        if leaf:
            found.append(p)
        else:
            above[node["leftChild"]] = above[node["rightChild"]] = (depth + 1, p)
    return found


def leaf_probabilities(model, min_split: int, max_depth: int = 30) -> list[float]:
    """``cut_leaves`` of a fitted tree."""
    return cut_leaves(tree_nodes(model), min_split, max_depth)


def split_limited_tree(train: DataFrame, max_depth: int, min_split: int, min_leaf: int, criterion: str) -> PipelineModel:
    """A tree under separate limits for splitting and for leaves; ``p1`` is its probability of class 1."""
    model = tree(max_depth, min_leaf, criterion).fit(train).setLeafCol("leaf")
    values = ", ".join(f"{p!r}D" for p in leaf_probabilities(model, min_split))
    lookup = SQLTransformer(statement=f"SELECT *, element_at(array({values}), int(leaf) + 1) AS p1 FROM __THIS__")
    return PipelineModel(stages=[model, lookup])


def score_split(model, frame: DataFrame) -> DataFrame:
    """startup_id, high_traction, probability of class 1 and the 0.5 decision."""
    s = model.transform(frame)
    s = s if "p1" in s.columns else probability_of_one(s)
    return s.select(KEY, LABEL, F.col("p1").alias("probability"),
                    (F.col("p1") >= 0.5).cast("int").alias("prediction"))


def quality(predictions: DataFrame) -> dict:
    """precision_at_100, roc_auc, f1, accuracy, precision and recall of scored rows, which are scored only once."""
    scored = predictions.select(KEY, LABEL, F.col("probability").alias("score")).persist(StorageLevel.MEMORY_AND_DISK)
    pk = ev.precision_at_k(scored, 100).first()["precision_at_k"]
    auc = ev.roc_auc(scored).first()["roc_auc"]
    m = ev.classification_metrics(scored).first()
    scored.unpersist()
    return {"precision_at_100": pk, "roc_auc": auc, "f1": m["f1"], "accuracy": m["accuracy"],
            "precision": m["precision"], "recall": m["recall"]}


@dataclass
class Fitted:
    run_id: str
    model_name: str
    model: object
    fit_seconds: float
    params: dict
    started_at: float
    ended_at: float


def fit(model_name: str, prepared: Prepared) -> Fitted:
    """One model family with its fixed settings, fitted on the training rows."""
    start = time.time()
    if model_name == "decision_tree":
        model, params = split_limited_tree(prepared.train, **TREE), {k: str(v) for k, v in TREE.items()}
    elif model_name in ("logistic_regression", "random_forest"):
        est = forest(**FOREST) if model_name == "random_forest" else logistic(**LOGISTIC, total_weight=float(prepared.sizes.get("train", 1)))
        model, params = est.fit(prepared.train), {p.name: str(v) for p, v in est.extractParamMap().items()}
    else:
        raise ValueError(f"unknown model {model_name}")
    end = time.time()
    return Fitted(uuid.uuid4().hex, model_name, model, end - start, params, start, end)


def serving_model(prepared: Prepared, fitted: Fitted) -> PipelineModel:
    """Preprocessing and classifier as one model that scores raw startup records."""
    return PipelineModel(stages=[*prepared.preprocessing.stages, fitted.model])


def run_record(spark: SparkSession, fitted: Fitted, prepared: Prepared, metrics: dict,
               experiment: str, registered_name: str | None, artifact_path: str) -> DataFrame:
    """One row in the schema of the run registry table."""

    def ts(x):
        return dt.datetime.fromtimestamp(x, tz=dt.timezone.utc)

    row = (fitted.run_id, experiment, fitted.model_name, ts(fitted.started_at), ts(fitted.ended_at), "FINISHED",
           [(k, v) for k, v in sorted(fitted.params.items())],
           [(k, float(v)) for k, v in sorted(metrics.items()) if v is not None],
           [("rows", str(sum(prepared.sizes.values())))],
           registered_name, int(prepared.sizes.get("train", 0)), int(prepared.sizes.get("validation", 0)),
           int(prepared.sizes.get("test", 0)), len(prepared.feature_names), artifact_path)
    return spark.createDataFrame([row], MODEL_RUNS_SCHEMA)


def append_run(record: DataFrame, runs_path: str) -> None:
    """Append one run to the registry, an append-only table; a run that is already recorded is not repeated."""
    spark = record.sparkSession
    if path_exists(spark, runs_path):
        known = spark.read.schema(MODEL_RUNS_SCHEMA).parquet(runs_path).select("run_id")
        record = record.join(F.broadcast(known), "run_id", "left_anti").select(*MODEL_RUNS_SCHEMA.names)
    append_to_log(record, runs_path)
