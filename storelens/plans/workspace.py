"""Where jobs keep what they write: the cluster's shared checkpoint folder.

On a cluster every executor must see checkpoints, snapshots and stream progress, so they go
under the folder the session names in ``spark.checkpoint.dir`` (or one set with
``SparkContext.setCheckpointDir``). Only a local session without that setting gets a private
temporary folder, so that local runs and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a local temporary one only when a local
    session has none; a cluster session without one is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs write checkpoints, snapshots and stream progress there"
            )
        configured = tempfile.mkdtemp(prefix="storelens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with :func:`fresh_dir`."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


@contextmanager
def written_once(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A Parquet copy of ``df`` in the shared folder, deleted when the ``with`` block ends.

    Readers prune its columns and skip row groups, which a checkpoint's whole rows do not allow.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        delete_made(spark, path)


def written(df: DataFrame, label: str) -> DataFrame:
    """A Parquet copy of ``df`` in the shared folder, for results that are read after the job."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it.

    Used between the rounds of iterative graph algorithms so that plans stay short and a lost
    executor never forces a recomputation from the first round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
