"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or that end an iteration are materialized there as Parquet. This truncates the
lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airside.sources.folders import ManagedFolder, qualify_path
from airside.sources.sinks import write_parquet

Store = Callable[[DataFrame], DataFrame]

_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_run_folders_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else Hadoop's working folder on the default file system.

    A cluster whose default file system is each machine's own disk has to name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    root = qualify_path(
        spark, checkpoint_dir or spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    )
    if (
        not checkpoint_dir
        and root.startswith("file:")
        and not sc.master.startswith("local")
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    root = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _run_folders_lock:
        if key not in _run_folders:
            _run_folders[key] = ManagedFolder(
                spark, f"{root}/airside-{uuid.uuid4().hex}"
            )
            _run_folders[key].remove_on_exit()
    return f"{_run_folders[key].location}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return write_parquet(df, scratch_path(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    folder = ManagedFolder(spark, scratch_path(spark, label))
    try:
        yield lambda df: write_parquet(
            df, f"{folder.location}/{uuid.uuid4().hex[:12]}", spark
        )
    finally:
        folder.remove()
