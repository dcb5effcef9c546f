"""Intermediate tables on the storage that all executors share, and Spark jobs that run side by side."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output under the session's checkpoint folder.

    On a cluster the session must name a shared folder in ``spark.checkpoint.dir``:
    a folder on one machine would be out of reach for executors elsewhere. A local
    session, which has one machine only, gets a temporary folder if it names none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/starmart/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so later steps neither recompute it nor need its executors."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables that ``stored`` returned, once nothing will read them again."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run a handful of independent Spark jobs at once, so that small ones share the cluster; the first failure is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]:
            job.result()
