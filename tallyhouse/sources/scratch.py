"""Working storage that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = Lock()


def _create_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(
                CHECKPOINT_DIR_KEY, None
            ) or _create_local_temp_folder(sc.master)
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage and avoiding recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like :func:`checkpoint`, but as Parquet, so that later reads can prune columns.

    The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.parquet(path, compression="zstd")
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)
