import math
import os
import tempfile

import duckdb
import pytest

from rankwatch.session import build_session

TABLES = ["startups", "score_log", "score_requests", "model_scores", "model_runs", "review_segments"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, app_name="rankwatch-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rankwatch-test-ckpt-"))
    session.conf.set("spark.rankwatch.workDir", tempfile.mkdtemp(prefix="rankwatch-test-work-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB: doubles to 6 places, structs to tuples."""
    import decimal
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_rows, sql_rows):
    a = sorted((norm(tuple(r)) for r in spark_rows), key=repr)
    b = sorted((norm(tuple(r)) for r in sql_rows), key=repr)
    return a == b
