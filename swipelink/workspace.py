"""Shared storage for intermediate results that survives executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Environment variable with the fallback directory for local-mode sessions that configure no checkpoint directory.
LOCAL_FOLDER_VARIABLE = "SWIPELINK_LOCAL_DIR"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    On a cluster it is an error to name none. A session on one machine then uses the folder in
    :data:`LOCAL_FOLDER_VARIABLE`, or else one in its warehouse.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = (
            os.environ.get(LOCAL_FOLDER_VARIABLE)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/swipelink"
        )
    if not current_dir or urlparse(shared_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so it is not recomputed and survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet. Use this for results passed between loop iterations.

    A checkpoint keeps Catalyst's size estimate, and every join multiplies its inputs' estimates. After a dozen
    iterations the estimate has millions of digits and planning stalls. Reading from Parquet resets it to the real size.
    """
    path = new_folder(frame.sparkSession, "iteration")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Use this for long chains of materialized steps.

    Otherwise shuffle files stay on the executors' disks until garbage collection happens to release them.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that one step's small jobs do not leave the cluster idle."""
    shared_folder(
        spark
    )  # Set the checkpoint directory first, so the threads do not race to set it
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
