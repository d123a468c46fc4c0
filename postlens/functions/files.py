"""Expressions for extracting post metadata from file names and paths."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode


@dataclass(frozen=True)
class FileNaming:
    """Naming convention for per-brand files: ``<prefix><brand><extension>``."""

    prefix: str
    extension: str

    @property
    def glob(self) -> str:
        """Glob pattern for file names that follow this convention."""
        return f"{self.prefix}*{self.extension}"

    def matches(self, file_name: Column) -> Column:
        """Check whether the file name follows this convention (case-sensitive)."""
        return file_name.startswith(self.prefix) & file_name.endswith(self.extension)

    def brand(self, file_name: Column) -> Column:
        """Extract the brand: the text after the last prefix (or the whole name if absent), minus the extension."""
        return replace(substring_index(file_name, self.prefix, -1), lit(self.extension))


EXPORT_NAMING = FileNaming("site_posts_", ".csv")
PREPARED_NAMING = FileNaming("prepared_site_", ".parquet")


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def input_file_path() -> Column:
    """Return each row's source file path, decoding Spark's percent-encoding."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
