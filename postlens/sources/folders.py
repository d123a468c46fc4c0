"""Utilities for Spark-supported file systems and the cluster's shared working directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="postlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, in the form Spark uses to report file paths."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def open_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified location.

    Intended for Python tasks, which cannot access Spark's Hadoop file system. Arrow reads credentials from the
    executor's environment, not from the session's Hadoop configuration.
    """
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", location), safe="/:@")
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match a glob pattern."""
    root = qualify_path(spark, folder)
    return [
        path.removeprefix(f"{root}/")
        for path in find(spark, f"{escape_glob(root)}/{pattern}")
    ]


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a directory, paginating if the file system supports it."""
    file_system, path = resolve_hadoop_path(spark, folder)
    listing = file_system.listStatusIterator(path)
    while listing.hasNext():
        yield listing.next().getPath().getName()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not file_system.exists(target_path.getParent()):
        file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def require_no_path_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ``ValueError`` if overwriting ``output`` would destroy an input or add files to it."""
    output_prefix = qualify_path(spark, output) + "/"
    for location in inputs:
        input_prefix = qualify_path(spark, location) + "/"
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(f"The output {output} overlaps the input {location}")


def require_output_not_in_inputs(df: DataFrame, output: str) -> None:
    """Raise ``ValueError`` if ``output`` overlaps a file source in the DataFrame's logical plan."""
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for leaf in as_java(df._jdf.queryExecution().analyzed().collectLeaves()):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            root_paths = as_java(leaf.relation().location().rootPaths())
            require_no_path_overlap(
                df.sparkSession, output, *(root.toString() for root in root_paths)
            )


def require_replaceable(spark: SparkSession, output: str) -> None:
    """Raise ``ValueError`` if ``output`` is a file or contains non-table data, which suggests a mistyped path."""
    file_system, path = resolve_hadoop_path(spark, output)
    if not file_system.exists(path):
        return
    visible_entry_count, table_entry_count = (
        len(
            file_system.globStatus(
                resolve_hadoop_path(spark, f"{escape_glob(output)}/{pattern}")[1]
            )
            or ()
        )
        for pattern in ("[^._]*", "{part-,brand=}*")
    )
    if visible_entry_count > table_entry_count or file_system.isFile(path):
        raise ValueError(
            f"{output} holds something other than a stored table and will not be replaced"
        )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
