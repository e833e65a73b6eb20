"""Compressed tar archives of transaction Parquet files, read in parallel.

Each archive is one gzip stream, which cannot be split, so the unit of
parallelism is the archive. Spark lists the archives with the ``binaryFile``
source (paths only), and each task streams its archives from storage and turns
every Parquet member below ``member_prefix`` into Arrow batches
(``mapInArrow``). A task holds one Parquet member in memory at a time, never a
whole archive, and nothing is extracted to disk. A member whose path is
absolute or climbs with ``..`` is refused, and an archive that cannot be read
fails the job with its path.

Streaming opens the files with pyarrow's file systems (local, S3, HDFS, GCS).
Where only Spark's own storage settings reach the files, ``stream=False`` has
Spark read each archive instead; then one archive must fit in a task's memory
and ``binaryFile`` caps a file at 2 GiB.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import tarfile
import zlib
from typing import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txfeatures.schema import TRANSACTIONS


class UnsafeMemberError(ValueError):
    """An archive member's path is absolute or leaves the archive root."""


class CorruptArchiveError(RuntimeError):
    """An archive could not be read."""


class StrictTarInfo(tarfile.TarInfo):
    """Accepts only a valid header or the end marker; by default a damaged later header counts as the end."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError, tarfile.EmptyHeaderError) as err:
            raise tarfile.SubsequentHeaderError(str(err)) from err


#: What reading a damaged archive can raise.
READ_ERRORS = (tarfile.TarError, OSError, EOFError, zlib.error)


def is_safe_member(name: str) -> bool:
    """True when ``name`` stays inside the archive root."""
    if name.startswith("/") or name.startswith("\\") or (len(name) > 1 and name[1] == ":"):
        return False
    parts = name.replace("\\", "/").split("/")
    return ".." not in parts


def _wanted(name: str, prefix: str) -> bool:
    norm = posixpath.normpath(name.replace("\\", "/")).lstrip("./")
    return norm.startswith(prefix) and norm.endswith(".parquet")


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
        T.StringType: pa.string(), T.TimestampNTZType: pa.timestamp("us"), T.DateType: pa.date32(),
    }
    return pa.schema([pa.field(f.name, mapping[type(f.dataType)]) for f in schema.fields])


def arrow_uri(path: str) -> str:
    """``path`` with Hadoop's S3 schemes mapped to pyarrow's."""
    for scheme in ("s3a://", "s3n://"):
        if path.startswith(scheme):
            return "s3://" + path[len(scheme):]
    return path


def _open_stream(path: str):
    """A sequential reader of ``path``."""
    filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(path))
    return filesystem.open_input_stream(inner, compression=None)


def _batches_of_archive(path: str, source, prefix: str, target: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the wanted members of one archive, read front to back from ``source``."""
    unpacked = gzip.GzipFile(fileobj=source)
    try:
        archive = tarfile.open(fileobj=unpacked, mode="r|", tarinfo=StrictTarInfo)
    except READ_ERRORS as err:
        raise CorruptArchiveError(f"cannot read archive {path}: {err}") from err
    with archive:
        members = iter(archive)
        while True:
            try:
                member = next(members, None)
                while member is None and unpacked.read(1 << 20):
                    pass  # the checksum is verified at the end of the stream
            except READ_ERRORS as err:
                raise CorruptArchiveError(f"cannot read archive {path}: {err}") from err
            if member is None:
                return
            if not is_safe_member(member.name):
                raise UnsafeMemberError(f"archive {path} has an unsafe member path: {member.name!r}")
            if not member.isfile() or not _wanted(member.name, prefix):
                continue
            try:
                handle = archive.extractfile(member)
                data = handle.read() if handle is not None else None
            except READ_ERRORS as err:
                raise CorruptArchiveError(f"cannot read archive {path}: {err}") from err
            if data is None:
                continue
            try:
                table = pq.read_table(io.BytesIO(data))
            except (pa.ArrowInvalid, OSError) as err:
                raise CorruptArchiveError(f"archive {path}: member {member.name} is not Parquet: {err}") from err
            table = table.select(target.names).cast(target)
            yield from table.to_batches()


def ingest_archives(spark: SparkSession, paths: str | list[str], *, member_prefix: str = "detail/trx/",
                    schema: T.StructType = TRANSACTIONS, stream: bool = True) -> DataFrame:
    """All rows of the Parquet members below ``member_prefix`` in the given ``.tar.gz`` archives.

    ``paths`` are archive files, folders or globs. Other members are ignored.
    Output columns follow ``schema``; members must hold those columns.
    With ``stream`` (the default) each task reads its archives from storage
    front to back; otherwise Spark reads each whole archive into the task.
    """
    target = _arrow_schema(schema)
    prefix = member_prefix.strip("/") + "/"
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.tar.gz").load(paths)
    # Selecting the path alone keeps binaryFile from reading the archives' bytes.
    files = listed.select("path") if stream else listed.select("path", "content")

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path = batch.column("path")[i].as_py()
                if stream:
                    try:
                        source = _open_stream(path)
                    except (OSError, pa.ArrowException) as err:
                        raise CorruptArchiveError(f"cannot open archive {path}: {err}") from err
                else:
                    source = io.BytesIO(batch.column("content")[i].as_py())
                with source:
                    yield from _batches_of_archive(path, source, prefix, target)

    return files.mapInArrow(read_archives, schema)
