"""Session-level helpers: the shared work folder and tables written to it."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stores, staging tables and streaming checkpoints made by query runs live
    under it, so they survive the loss of any executor. Only a session that runs
    in one process (master ``local``) may leave the setting out; it gets a new
    temporary folder. On a cluster a missing setting raises.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="matchframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/matchframe-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Cuts the lineage so that later steps and lost executors never repeat the work
    behind ``df``, and gives the optimizer the real size of the result. ``options`` are those of the Parquet writer.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, **values: object) -> Iterator[None]:
    """Session settings that hold for a while; in their names, ``__`` stands for a dot."""
    names = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def listing_tasks(spark: SparkSession) -> dict[str, int]:
    """For ``settings``: list very many files in a few tasks for each core, as Spark otherwise starts a task for each file."""
    return {"spark__sql__sources__parallelPartitionDiscovery__parallelism": 4 * spark.sparkContext.defaultParallelism}


# Rows that one task of a large shuffle takes, about.
ROWS_A_TASK = 500_000


def tasks_for(rows: int, spark: SparkSession) -> list[int]:
    """The number of tasks to give to ``repartition`` for so many rows; empty if a task for each core is enough.

    Without a number, adaptive execution joins tasks by the compressed size of their rows, which may be a small part of the
    memory that they take.
    """
    tasks = -(-rows // ROWS_A_TASK)
    return [tasks] if tasks > spark.sparkContext.defaultParallelism else []
