"""Fold trees whose files were written with different column types, read as one table.

A Parquet scan fails on a file whose column has another type than the rest. So executors first read the footers and
report which kinds of file each folder holds. Each kind is scanned on its own, its columns are converted, and the
scans are put together. A value that does not fit the common type stops the job and names its file; none is changed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txfeatures.functions.time import normalize_event_time
from txfeatures.operators.checks import REQUIRED_COLUMNS, MissingColumnsError
from txfeatures.schema import TRANSACTIONS
from txfeatures.sources.archives import arrow_uri
from txfeatures.sources.files import SOURCE_FILE, with_source_file


def file_kinds(spark: SparkSession, root: str) -> DataFrame:
    """One row per Parquet file below ``<root>/fold=*``: its ``folder``, ``path`` and ``kind``, its columns with types."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(f"{root.rstrip('/')}/fold=*").select("path"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, kinds = batch.column("path").to_pylist(), []
            for path in paths:
                filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(path))
                with filesystem.open_input_file(inner) as file:
                    kinds.append(sorted(f"{field.name}\t{field.type}" for field in pq.read_schema(file)))
            folders = [posixpath.dirname(p) for p in paths]
            yield pa.RecordBatch.from_arrays([pa.array(folders), pa.array(paths), pa.array(kinds, pa.list_(pa.string()))],
                                             ["folder", "path", "kind"])

    return files.mapInArrow(read, "folder string, path string, kind array<string>")


def paths_by_kind(files: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """What to scan for each kind: whole folders where all files are alike, else single files."""
    found: dict[tuple[str, ...], list[str]] = {}
    mixed = []
    for folder, kinds in files.groupBy("folder").agg(F.collect_set("kind")).collect():
        if len(kinds) == 1:
            found.setdefault(tuple(kinds[0]), []).append(f"{folder}/*.parquet")
        else:
            mixed.append(folder)
    if mixed:
        for path, kind in files.where(F.col("folder").isin(mixed)).select("path", "kind").collect():
            found.setdefault(tuple(kind), []).append(path)
    return found


def common_type(name: str, types: Sequence[T.DataType]) -> T.DataType:
    """The type all files share, else the declared one of a transaction column, else text."""
    if len(set(types)) == 1:
        return types[0]
    return TRANSACTIONS[name].dataType if name in TRANSACTIONS.names else T.StringType()


def converted(name: str, source: T.DataType, target: T.DataType) -> Column:
    """Column ``name`` as ``target``; a value that it cannot hold exactly raises an error with the value and its file."""
    value = F.col(name)
    if source == target:
        return value
    if isinstance(target, T.TimestampNTZType):
        new = normalize_event_time(value, source)
        exact = new.isNotNull()
    else:
        new = value.try_cast(target)
        exact = new.isNotNull() if isinstance(source, T.StringType) else new.try_cast(source).eqNullSafe(value)
    problem = F.concat(F.lit(f"{name} cannot be read as {target.simpleString()}: "), value.cast("string"), F.lit(" in "),
                       F.col(SOURCE_FILE)["path"])
    return F.when(value.isNull() | exact, new).otherwise(F.raise_error(problem)).alias(name)


def scan_mixed_folds(spark: SparkSession, root: str, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every row of every Parquet file below ``<root>/fold=*``, each column in one type, with its ``source_file``.

    Fails with every required column that any file lacks; a file without another column gives nulls there. Times may
    be stored as timestamps, ISO text or integer microseconds.
    """
    kinds = paths_by_kind(file_kinds(spark, root))
    missing = {c for kind in kinds for c in set(required) - {field.split("\t")[0] for field in kind}}
    if missing:
        raise MissingColumnsError([c for c in required if c in missing])
    scans = [with_source_file(spark.read.parquet(*sorted(paths))) for _, paths in sorted(kinds.items())]
    if not scans:
        raise FileNotFoundError(f"no Parquet files below {root}/fold=*")
    types: dict[str, list[T.DataType]] = {}
    for scan in scans:
        for field in scan.schema:
            types.setdefault(field.name, []).append(field.dataType)
    parts = [scan.select(*[converted(f.name, f.dataType, common_type(f.name, types[f.name])) for f in scan.schema])
             for scan in scans]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return whole.select(*[c for c in types if c != SOURCE_FILE], SOURCE_FILE)
