"""Restore a drop folder from a table of file paths and contents."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.partitioning import repartition_if_small
from postlens.sources.folders import open_file_system, qualify_path


def unpack_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each ``(file_path, content)`` row as a UTF-8 file under ``output_dir`` and return the file count.

    Writes run on the executors and are idempotent, so task retries are safe.
    """
    root = qualify_path(files_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_file_system(root)
        for batch in batches:
            for relative_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                target_path = posixpath.normpath(
                    posixpath.join(base_path, relative_path)
                )
                if not target_path.startswith(f"{base_path}/"):
                    raise ValueError(
                        f"The path {relative_path!r} leads out of the folder"
                    )
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = repartition_if_small(
        files_df.select("file_path", "content"), "file_path"
    ).mapInArrow(write_partition, "files bigint")
    return counts_df.agg(F.sum("files")).first()[0] or 0
