"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storesift.session import setting
from storesift.sources.folders import Folder
from storesift.sources.tables import write_table

MAX_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="storesift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder for `stage`. It is deleted with its tables when the block exits."""
    return Folder(spark, _application_folder(spark)).temporary_child()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes."""
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in the shared folder."""
    return str(output_dir) if output_dir else new_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. This writes faster than `stage`."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize `df` as a Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner its actual size.
    Iterative jobs need this: a checkpoint keeps the size estimate, which every self-join squares.
    Upstream shuffle files are deleted immediately, since they are no longer needed.
    Pass a `workspace` as `within` for a table that is only needed temporarily.
    """
    spark = df.sparkSession
    path = f"{within}/{uuid.uuid4().hex}" if within else new_folder(spark, "stage")
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return write_table(df, path)


def stage_and_aggregate(
    df: DataFrame, agg_expr: Column, within: str | None = None
) -> tuple[DataFrame, Any]:
    """Stage `df` and compute one aggregate over it in the same pass."""
    observation = Observation()
    staged = stage(df.observe(observation, agg_expr.alias("measure")), within)
    return staged, observation.get["measure"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, and add a broadcast hint if its measured size is within the limit."""
    observation = Observation()
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    checkpointed = checkpoint(df.observe(observation, size_bytes.alias("size")))
    return (
        F.broadcast(checkpointed)
        if (observation.get["size"] or 0) <= MAX_BROADCAST_BYTES
        else checkpointed
    )


def _application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}"
