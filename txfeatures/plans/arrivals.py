"""When rows arrived, for sources that do not say so: by the files that hold them.

A file log notes for each input file when a refresh first saw it. Rows of a file that is not in the log yet have just
arrived, whatever the file's own time stamp says, so copied or slowly committed files are not missed. A file that is
replaced under the same name counts as a new one. All joins here are on one row per file, never on transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.time import ntz_literal
from txfeatures.schema import FILE_LOG
from txfeatures.sources.files import SOURCE_FILE
from txfeatures.sources.parquet import read_feature_table

FILE_KEY = ["path", "modified"]


def note_new_files(tx: DataFrame, file_log: str, seen_at: dt.datetime) -> None:
    """Append the input files of ``tx`` that ``file_log`` lacks, as seen at ``seen_at``."""
    known = read_feature_table(tx.sparkSession, file_log, FILE_LOG)
    new = tx.select(f"{SOURCE_FILE}.*").distinct().join(known, FILE_KEY, "left_anti")
    if not new.isEmpty():
        new.select(*FILE_KEY, ntz_literal(seen_at).alias("seen_at")).write.mode("append").parquet(file_log)


def arrivals_by_file(tx: DataFrame, file_log: str) -> DataFrame:
    """Rows per day and the time when the last of them was first seen: ``date, rows, last_load``."""
    seen = (read_feature_table(tx.sparkSession, file_log, FILE_LOG).groupBy(*FILE_KEY)
            .agg(F.min("seen_at").alias("seen_at")))
    per_file = tx.groupBy(f"{SOURCE_FILE}.path", f"{SOURCE_FILE}.modified", "date").agg(F.count(F.lit(1)).alias("rows"))
    return (per_file.join(seen, FILE_KEY).groupBy("date")
            .agg(F.sum("rows").alias("rows"), F.max("seen_at").alias("last_load")))


def arrivals_by_row(tx: DataFrame) -> DataFrame:
    """The same from each row's own ``loaded_at``."""
    return tx.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_load"))
