"""Session helpers: the shared work folder and a few settings jobs rely on."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stores and written outputs below it, so that every
    executor sees them. When the setting is absent and Spark runs in local
    mode, one private folder is made for the session and registered as the
    checkpoint directory; on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = spark.sparkContext.applicationId
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="barflow-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    _LOCAL_FALLBACK[key] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it below the shared folder if unset."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for a job's written tables."""
    return "/".join([checkpoint_root(spark), "barflow", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Grouped Arrow kernels run in worker processes, which import the package by
    name. On a cluster the package is deployed with the job (``--py-files`` or
    an installed wheel); in local mode the workers may start in another folder,
    so a zip of the package is added once per session with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    _SHIPPED.add(sc.applicationId)
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="barflow-pyfiles-")
    archive = shutil.make_archive(os.path.join(folder, "barflow"), "zip", root_dir=os.path.dirname(package),
                                  base_dir=os.path.basename(package))
    sc.addPyFile(archive)
