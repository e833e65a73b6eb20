"""The file that each row of a scan comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added on request: the file of a row, as a struct of ``path`` and ``modified``.
SOURCE_FILE = "source_file"


def with_source_file(scan: DataFrame) -> DataFrame:
    """A file scan with the column ``source_file``; later steps can no longer see where rows come from."""
    return scan.select("*", F.struct(F.col("_metadata.file_path").alias("path"),
                                     F.col("_metadata.file_modification_time").alias("modified")).alias(SOURCE_FILE))
