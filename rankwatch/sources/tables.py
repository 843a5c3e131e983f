"""Declared schemas and loaders for the project's tables.

Tables are read with their declared schema, never inferred. A file whose columns or types differ
from the declaration is rejected before any data is read. Loaders only add cleaning that every
consumer needs (NaN and infinities become NULL in DOUBLE columns); text is never trimmed or
case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwatch.functions.columns import finite

# Category features of the startup table, in feature order.
CATEGORY_COLUMNS = ["sector", "location", "funding_stage", "founder_background", "team_diversity"]

# Numeric features of the startup table, in table order (feature positions 0-16).
NUMERIC_COLUMNS = [
    "initial_funding_amount", "team_size", "months_since_founded", "capital_efficiency",
    "market_timing", "pmf_score", "cac_efficiency", "burn_rate", "network_strength",
    "founder_commitment", "technical_moat", "revenue_growth", "has_customers", "prev_experience",
    "investor_quality", "tier1_location", "hot_sector",
]

LABEL = "high_traction"
KEY = "startup_id"

_D, _I, _L, _S = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType()
_TS, _B = T.TimestampType(), T.BooleanType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STARTUPS_SCHEMA = _schema([
    ("startup_id", _L), ("sector", _S), ("location", _S), ("funding_stage", _S),
    ("founder_background", _S), ("team_diversity", _S), ("initial_funding_amount", _D),
    ("team_size", _I), ("months_since_founded", _I), ("capital_efficiency", _D),
    ("market_timing", _D), ("pmf_score", _D), ("cac_efficiency", _D), ("burn_rate", _D),
    ("network_strength", _D), ("founder_commitment", _D), ("technical_moat", _D),
    ("revenue_growth", _D), ("has_customers", _I), ("prev_experience", _D),
    ("investor_quality", _D), ("tier1_location", _I), ("hot_sector", _I), ("high_traction", _I),
])

SCORE_LOG_SCHEMA = _schema([
    ("log_id", _L), ("ts", _TS), ("startup_id", _L), ("sector", _S), ("location", _S),
    ("funding_stage", _S), ("team_size", _I), ("initial_funding", _D), ("prediction", _I),
    ("probability", _D), ("flagged", _B), ("high_traction", _I), ("model_version", _S),
])

SCORE_REQUESTS_SCHEMA = _schema([
    ("request_id", _L), ("received_at", _TS), ("client", _S), ("body", _S),
])

MODEL_SCORES_SCHEMA = _schema([("run_id", _S), ("startup_id", _L), ("score", _D)])

_KV_S = T.ArrayType(T.StructType([T.StructField("key", _S), T.StructField("value", _S)]))
_KV_D = T.ArrayType(T.StructType([T.StructField("key", _S), T.StructField("value", _D)]))

MODEL_RUNS_SCHEMA = _schema([
    ("run_id", _S), ("experiment", _S), ("model_name", _S), ("started_at", _TS),
    ("ended_at", _TS), ("status", _S), ("params", _KV_S), ("metrics", _KV_D), ("tags", _KV_S),
    ("registered_name", _S), ("train_rows", _L), ("val_rows", _L), ("test_rows", _L),
    ("n_features", _I), ("artifact_path", _S),
])

REVIEW_SEGMENTS_SCHEMA = _schema([
    ("dimension", _S), ("level", _S), ("active", _B), ("listed_at", _TS), ("note", _S),
])

SCHEMAS = {
    "startups": STARTUPS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "review_segments": REVIEW_SEGMENTS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema; reject the file when its columns or types differ.

    Only the file footer is consulted for the check, so rejection costs no data scan.
    """
    stored = spark.read.parquet(path).schema
    if _shape(stored) != _shape(schema):
        raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {_shape(stored)}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables by name, checked against its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), SCHEMAS[name])


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN, +Infinity and -Infinity into NULL in every DOUBLE column; other columns pass."""
    return df.select([
        finite(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def load_startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table under its declared schema, with non-finite doubles as NULL."""
    return clean_doubles(read_table(spark, tables_dir, "startups"))


def load_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log: UTC instants, unknown labels (-1 or NULL) as NULL ``label``, and NaN as NULL.

    Re-appended copies are kept. A missing log raises instead of giving an empty result.
    """
    log = read_table(spark, tables_dir, "score_log")
    label = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))
    return log.select(
        "log_id", "ts", "startup_id", "sector", "location", "funding_stage", "team_size",
        F.nanvl("initial_funding", F.lit(None).cast("double")).alias("initial_funding"), "prediction",
        F.nanvl("probability", F.lit(None).cast("double")).alias("probability"), "flagged",
        label.cast("int").alias("label"), "model_version",
    )


def load_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def load_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def load_review_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_segments")


def load_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")
