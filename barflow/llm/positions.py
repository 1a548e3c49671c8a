"""Global positions in two passes: sizes are summed within each task, then task totals are summed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_start(rows: DataFrame, size: str, name: str = "first") -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before, by task and then by place in the task.

    ``rows`` is a written table with ``task`` (number of the task that wrote the row) and ``before`` (sum of
    ``size`` over that task's earlier rows). Only one total per task passes through a single window.
    """
    totals = rows.groupBy("task").agg(F.sum(size).alias("total"))
    earlier = F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("task", F.coalesce(earlier, F.lit(0)).alias("task_start"))
    # One small row per writing task.
    return rows.join(F.broadcast(starts), "task").withColumn(name, F.col("task_start") + F.col("before")).drop("task_start")
