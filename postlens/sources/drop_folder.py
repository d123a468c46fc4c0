"""List and read the scrapers' CSV exports in a directory tree.

Both steps run on the executors. Spark's built-in listing collects all paths on the driver, and skips empty files and
directories whose names start with ``_`` or ``.``.
"""

import io
import math
import posixpath
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, posexplode_outer

from postlens.functions.files import base_name
from postlens.operators.partitioning import repartition_by_cost
from postlens.sources import folders
from postlens.sources.csv_records import (
    READ_BYTES,
    OversizedRecord,
    split_fields,
    split_records,
)
from postlens.sources.exports import DEFAULT_FORMAT, ExportFormat, Exports
from postlens.sources.folders import open_file_system
from postlens.sources.workspace import materialize

FILE_SCHEMA = "file_path string, bytes long"

_BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, which keeps small files from all being assigned to one task.
_FILE_OPEN_COST_BYTES = 2**16
_FOLDERS_PER_TASK = 4
_BYTES_PER_ROW = 100
_LISTING_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "bytes": pa.int64(), "is_folder": pa.bool_()}
)
_BUFFER_BYTES = 2**16
_CHUNK_SCHEMA = "file_path string, header binary, first_no long, records array<binary>, oversized string"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "header": pa.binary(),
        "first_no": pa.int64(),
        "records": pa.list_(pa.binary()),
        "oversized": pa.string(),
    }
)


@dataclass(frozen=True)
class DropFolder:
    """The landing directory where scrapers write their exports as UTF-8 files."""

    spark: SparkSession
    location: str
    format: ExportFormat = DEFAULT_FORMAT

    @property
    def root(self) -> str:
        """The fully qualified path of the drop folder."""
        return folders.qualify_path(self.spark, self.location)

    def read(self) -> Exports:
        """Read the files that match the naming scheme. Raise ``FileNotFoundError`` if there are none."""
        exports = self.exports_of(materialize(self.export_files(), "listing"))
        if not exports.file_count:
            raise FileNotFoundError(
                f"No file under {self.location} is named {self.format.naming.glob}"
            )
        return exports

    def read_all(self) -> Exports:
        """Read all files regardless of name, for validating the scrapers' output."""
        return self.exports_of(materialize(self.files(), "listing"))

    def files(self) -> DataFrame:
        """List each file's relative ``file_path`` and size in ``bytes``. Every action reruns the listing."""
        if not folders.exists(self.spark, self.location):
            raise FileNotFoundError(f"The drop folder {self.location} does not exist")
        num_tasks = self.spark.sparkContext.defaultParallelism
        schema = f"{FILE_SCHEMA}, is_folder boolean"
        root_df = self.spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "0L AS bytes", "true AS is_folder"
        )
        frontier_df = root_df.mapInArrow(
            partial(
                _walk_folders, root=self.root, enough=_FOLDERS_PER_TASK * num_tasks
            ),
            schema,
        )
        files_df = frontier_df.repartition(num_tasks, "file_path").mapInArrow(
            partial(_walk_folders, root=self.root), schema
        )
        return files_df.drop("is_folder")

    def export_files(self) -> DataFrame:
        """Filter :meth:`files` to those that match the naming scheme."""
        return self.files().filter(
            self.format.naming.matches(base_name(col("file_path")))
        )

    def exports_of(self, files: DataFrame) -> Exports:
        """Split the listed files into records, balancing bytes across tasks.

        Each file is streamed, so its size affects neither memory usage nor the result.
        """
        file_count, total_bytes = files.agg(count("*"), F.sum("bytes")).first()
        num_tasks = max(
            math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        balanced_df = repartition_by_cost(
            files, "file_path", col("bytes") + _FILE_OPEN_COST_BYTES, num_tasks
        )
        chunks_df = balanced_df.mapInArrow(
            partial(_read_record_chunks, root=self.root), _CHUNK_SCHEMA
        )
        records_df = (
            chunks_df.withColumn("header", split_fields(_decode_utf8("header")))
            .select("*", posexplode_outer("records").alias("pos", "record"))
            .withColumns(
                {
                    "record_no": col("first_no") + col("pos"),
                    "record": _decode_utf8("record"),
                }
            )
        )
        return Exports(
            records_df.select(
                "file_path", "header", "record_no", "record", "oversized"
            ),
            file_count,
            self.format,
        )


def _decode_utf8(column: str) -> Column:
    return make_valid_utf8(col(column).cast("string"))


def _walk_folders(
    batches: Iterator[pa.RecordBatch], root: str, enough: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """List files breadth-first. Once ``enough`` directories are queued, yield them for downstream tasks to list."""
    file_system, base_path = open_file_system(root)
    for batch in batches:
        entries, pending_dirs = list(zip(*batch.to_pydict().values())), deque()
        while True:
            yield _batch(
                [entry for entry in entries if not entry[2]], _LISTING_ARROW_SCHEMA
            )
            pending_dirs.extend(entry for entry in entries if entry[2])
            if not 0 < len(pending_dirs) < enough:
                break
            dir_path, _, _ = pending_dirs.popleft()
            entries = [
                (
                    posixpath.join(dir_path, file_info.base_name),
                    file_info.size,
                    not file_info.is_file,
                )
                for file_info in file_system.get_file_info(
                    fs.FileSelector(posixpath.join(base_path, dir_path))
                )
                if file_info.type in (fs.FileType.File, fs.FileType.Directory)
            ]
        yield _batch(list(pending_dirs), _LISTING_ARROW_SCHEMA)


def _read_record_chunks(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Yield each file's records in chunks. Record 0 is the header, which is null for an empty file.

    An oversized record gets its own chunk, which reports its size and byte offset instead of its content.
    """
    file_system, base_path = open_file_system(root)
    chunks, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with io.BufferedReader(
            file_system.open_input_file(posixpath.join(base_path, path)), _BUFFER_BYTES
        ) as file:
            records, chunk = split_records(file), None
            first_record = next(records, None)
            header = b"" if isinstance(first_record, OversizedRecord) else first_record
            for record_no, record in enumerate(chain([first_record], records)):
                if isinstance(record, OversizedRecord):
                    chunks.append(
                        (
                            path,
                            header,
                            record_no,
                            [None],
                            f"{record.size} bytes from byte {record.start}",
                        )
                    )
                    chunk = None
                    continue
                if chunk is None:
                    chunks.append((path, header, record_no, chunk := [], None))
                chunk.append(record)
                buffered_bytes += len(record or b"") + _BYTES_PER_ROW
                if buffered_bytes >= READ_BYTES:
                    yield _batch(chunks, _CHUNK_ARROW_SCHEMA)
                    chunks, buffered_bytes, chunk = [], 0, None
    yield _batch(chunks, _CHUNK_ARROW_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
