"""Declared schemas: a mismatched file is rejected, non-finite doubles become NULL, a missing
log is an error."""

import pytest

from rankwatch.sources import tables as tb


def test_rejects_mismatched_file(spark, tmp_path):
    path = str(tmp_path / "startups.parquet")
    spark.createDataFrame([(1, "x")], "startup_id long, sector string").write.parquet(path)
    with pytest.raises(tb.SchemaMismatch):
        tb.load_startups(spark, str(tmp_path))


def test_cleans_doubles_and_keeps_text(spark, data_root):
    df = tb.load_startups(spark, f"{data_root}/odd")
    assert df.count() == spark.read.parquet(f"{data_root}/odd/startups.parquet").count()
    bad = df.where("isnan(burn_rate) or abs(burn_rate) = double('inf') or isnan(revenue_growth)").count()
    assert bad == 0


def test_missing_log_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        tb.load_score_log(spark, str(tmp_path)).count()


def test_unknown_labels_become_null(spark, data_root):
    log = tb.load_score_log(spark, f"{data_root}/odd")
    assert log.where("label = -1").count() == 0
    assert log.count() == spark.read.parquet(f"{data_root}/odd/score_log.parquet").count()
