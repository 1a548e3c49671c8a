"""Batch ingestion and the bar store: reruns change nothing, batches merge in any order."""

import os
from pyspark.sql import functions as F

from barflow import jobs
from tests.helpers import assert_same_rows


def _table(spark, path):
    return spark.read.parquet(path)


def test_daily_ingest_is_idempotent(spark, odd_dir, tmp_path):
    out = str(tmp_path / "daily")
    status = jobs.ingest_daily_payloads(spark, odd_dir, out).collect()
    bars1 = _table(spark, out + "/bars").collect()
    bad1 = _table(spark, out + "/quarantine").collect()
    assert len(bars1) == jobs.parse_json_bars(spark, odd_dir).count()
    assert sum(r.bars for r in status) == len(bars1)
    assert {r.payload_id for r in bad1} == {r.payload_id for r in status if r.status != "accepted"}
    jobs.ingest_daily_payloads(spark, odd_dir, out).collect()
    assert_same_rows(_table(spark, out + "/bars"), bars1)
    assert_same_rows(_table(spark, out + "/quarantine"), bad1)


def test_weekly_ingest_is_idempotent(spark, odd_dir, tmp_path):
    out = str(tmp_path / "weekly")
    status = {r.payload_id: r for r in jobs.ingest_weekly_payloads(spark, odd_dir, out).collect()}
    counts = {r.payload_id: r for r in jobs.parse_counts(spark, odd_dir).collect()}
    assert {k: (v.valid_lines, v.invalid_lines) for k, v in status.items()} == {
        k: (v.valid_lines, v.invalid_lines) for k, v in counts.items()}
    tables = ("bars", "quarantine", "line_quarantine")
    before = {t: _table(spark, os.path.join(out, t)).collect() for t in tables}
    jobs.ingest_weekly_payloads(spark, odd_dir, out).collect()
    for t in tables:
        assert_same_rows(_table(spark, os.path.join(out, t)), before[t])


def test_two_sources_keep_daily_rows(spark, odd_dir):
    out = jobs.ingest_two_sources(spark, odd_dir)
    dup = out.groupBy("symbol", "seq").count().where("count > 1").count()
    assert dup == 0
    per = out.groupBy("symbol").agg(F.min("seq").alias("a"), F.max("seq").alias("b"), F.count("*").alias("n"))
    assert per.where("a != 1 OR b != n").count() == 0
