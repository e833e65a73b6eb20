"""Parquet sources: fold trees of raw transactions and stored feature tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txfeatures.functions.time import event_date, normalize_event_time
from txfeatures.operators.checks import REQUIRED_COLUMNS, require_columns, require_non_empty
from txfeatures.schema import DAILY_FEATURES
from txfeatures.sources.files import SOURCE_FILE, with_source_file
from txfeatures.sources.mixed_folds import scan_mixed_folds


def scan_parquet_folds(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file at any depth below ``<root>/fold=*`` as one table.

    A ``**`` glob would only match one directory level and lose deeper files,
    so the scan lists each fold folder recursively and keeps ``*.parquet``
    files only. Recursive listing turns off partition discovery, so the
    folder's ``fold=K`` value is not added as a column; the rows carry their
    own ``fold``. Without a ``schema``, the columns of all files are merged.
    """
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").option("mergeSchema", "true"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/fold=*")


def normalize_event_times(df: DataFrame, column: str = "event_time") -> DataFrame:
    """``df`` with ``column`` as a zoneless timestamp, whatever its stored type."""
    return df.withColumn(column, normalize_event_time(F.col(column), df.schema[column].dataType))


def prepare_transactions(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Validate the raw columns, normalise ``event_time`` and add the calendar ``date``.

    The required raw columns are checked before anything else, so a missing
    ``event_time`` gives the same error as any other missing column. No row is
    dropped; a null event time gives a null date. An input column named
    ``date`` is replaced.
    """
    require_columns(df, required)
    out = normalize_event_times(df)
    return out.withColumn("date", event_date(F.col("event_time")))


def load_transactions(spark: SparkSession, path: str, *, folds: bool = False,
                      non_empty: bool = False, files: bool = False) -> DataFrame:
    """Read raw transactions and prepare them (see ``prepare_transactions``).

    ``folds=True`` reads a ``fold=*`` tree with ``scan_parquet_folds``;
    otherwise ``path`` is any Parquet file or folder. Folds whose files differ in
    column types are brought to common types (see ``sources.mixed_folds``).
    ``non_empty=True`` also fails on an input without rows. ``files=True`` adds
    the file of each row as ``source_file``.
    """
    raw = scan_mixed_folds(spark, path) if folds else with_source_file(spark.read.parquet(path))
    tx = prepare_transactions(raw if files else raw.drop(SOURCE_FILE))
    return require_non_empty(tx) if non_empty else tx


def read_feature_table(spark: SparkSession, path: str,
                       schema: T.StructType = DAILY_FEATURES) -> DataFrame:
    """Read a stored feature table with its declared schema and column order.

    Works for plain and date-partitioned tables (partition folders put
    ``date`` last on disk; the columns are selected back into declared order)
    and for a table that holds no rows or was never written.
    """
    names = [f.name for f in schema.fields]
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(n).cast(schema[n].dataType).alias(n) for n in names])


def read_feature_days(spark: SparkSession, path: str, days, schema: T.StructType = DAILY_FEATURES,
                      date_col: str = "date") -> DataFrame:
    """Read only the given day folders of a date-partitioned table, in declared column order.

    Naming the folders avoids listing every day of a long-lived table, which a
    read of the whole table followed by a date filter would do.
    """
    days = sorted(set(days))
    names = [f.name for f in schema.fields]
    if not days:
        return spark.createDataFrame([], schema)
    folders = [f"{path.rstrip('/')}/{date_col}={d.isoformat()}" for d in days]
    df = spark.read.option("basePath", path).schema(schema).parquet(*folders)
    return df.select(*[F.col(n).cast(schema[n].dataType).alias(n) for n in names])
