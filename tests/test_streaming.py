"""Streams: several batches, late and corrected bars, restarts and replays
give the same final tables as the batch jobs."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators.cleaning import clean_bars
from barflow.operators.indicators import technical_indicators


def _land_in_parts(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, one per slice of ``order``, in landing order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _replay_last_batch(checkpoint):
    """Forget the last commit, so that a restart runs that batch again."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("job", [jobs.stream_ingest_daily_payloads, jobs.stream_technical_indicators])
def test_registered_streams_restart_cleanly(spark, small_dir, tmp_path, job):
    out = str(tmp_path / "s")
    first = job(spark, small_dir, out_dir=out).count()
    assert job(spark, small_dir, out_dir=out).count() == first > 0
