"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import threading
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from postlens.session import temporary_settings
from postlens.sources.folders import resolve_hadoop_path, new_work_folder

_WORK_TABLE_FOLDER_KEY = "spark.postlens.workTableFolder.{thread}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to storage and return a DataFrame backed by the written files.

    Spark can only estimate the size of a derived table, and would shuffle the other side of a join before finding
    that it is small. A materialized table has accurate size statistics, so it is broadcast if under the threshold.
    Otherwise it uses a regular shuffle join, where adaptive query execution can split skewed partitions.
    """
    workspace_dir = df.sparkSession.conf.get(
        _WORK_TABLE_FOLDER_KEY.format(thread=threading.get_ident()), None
    )
    return _write_and_reload(
        df,
        (
            f"{workspace_dir}/{uuid.uuid4().hex}"
            if workspace_dir
            else new_work_folder(df.sparkSession, purpose)
        ),
    )


class Workspace:
    """A temporary directory for one job's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_work_folder(spark, purpose)
        self._tables = 0

    def store(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize ``df`` in this workspace, partitioned by any ``partition_cols``. See :func:`materialize`."""
        return _write_and_reload(df, self.new_location(), *partition_cols)

    def new_location(self) -> str:
        """Allocate a path for a new table in this workspace."""
        self._tables += 1
        return f"{self._folder}/{self._tables}"

    def adopting(self) -> AbstractContextManager[None]:
        """Redirect this thread's :func:`materialize` calls to this workspace within a ``with`` block.

        The resulting DataFrames must not outlive the workspace.
        """
        return temporary_settings(
            self._spark,
            {_WORK_TABLE_FOLDER_KEY.format(thread=threading.get_ident()): self._folder},
        )

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)


def _write_and_reload(df: DataFrame, location: str, *partition_cols: str) -> DataFrame:
    df.write.partitionBy(*partition_cols).parquet(location, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(location)
