"""Archives and the partner text feed."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import tarfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from txfeatures.operators.checks import MissingColumnsError
from txfeatures.sources.archives import ingest_archives, is_safe_member
from txfeatures.sources.partner_feed import parse_feed, quarantined_lines, valid_lines, write_parsed_feed
from txfeatures.sources.parquet import load_transactions

TX = pa.table({
    "tx_id": pa.array([1, 2], pa.int64()), "client_id": pa.array([10, 11], pa.int64()),
    "event_time": pa.array([dt.datetime(2024, 1, 1), None], pa.timestamp("us")),
    "amount": pa.array([1.5, None], pa.float64()), "event_type": ["fee", None], "mcc": pa.array([None, 5411], pa.int32()),
    "currency": ["EUR", "EUR"], "memo": [None, "x"], "fold": pa.array([0, 1], pa.int32()),
    "loaded_at": pa.array([dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)], pa.timestamp("us")),
})


def _archive(path, members):
    with tarfile.open(path, "w:gz") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def _parquet_bytes(table):
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


@pytest.mark.parametrize("stream", [True, False])
def test_archives_round_trip(spark, tmp_path, stream):
    data = _parquet_bytes(TX)
    _archive(tmp_path / "a.tar.gz", [("detail/trx/fold=0/p.parquet", data), ("detail/README", b"text")])
    _archive(tmp_path / "b.tar.gz", [("detail/trx/fold=1/deep/er/p.parquet", data),
                                    ("other/p.parquet", data)])
    got = ingest_archives(spark, str(tmp_path), stream=stream)
    assert got.count() == 4
    assert sorted(r["tx_id"] for r in got.collect()) == [1, 1, 2, 2]


@pytest.mark.parametrize("stream", [True, False])
def test_unsafe_member_is_refused(spark, tmp_path, stream):
    # A made-up archive whose member path climbs out of the archive root.
    _archive(tmp_path / "bad.tar.gz", [("../escape.parquet", _parquet_bytes(TX))])
    with pytest.raises(Exception, match="unsafe member"):
        ingest_archives(spark, str(tmp_path), stream=stream).collect()
    assert not is_safe_member("/etc/passwd") and not is_safe_member("a/../../b") and is_safe_member("a/b.parquet")


@pytest.mark.parametrize("stream", [True, False])
def test_corrupt_archive_names_itself(spark, tmp_path, stream):
    # Deliberately corrupt archive bytes, made up for the test.
    (tmp_path / "broken.tar.gz").write_bytes(b"not a gzip stream")
    with pytest.raises(Exception, match="broken.tar.gz"):
        ingest_archives(spark, str(tmp_path), stream=stream).collect()


def test_truncated_archive_names_itself(spark, tmp_path):
    # A made-up archive cut off halfway, as a stopped upload would leave it.
    _archive(tmp_path / "whole.tar.gz", [("detail/trx/fold=0/p.parquet", _parquet_bytes(TX))] * 3)
    data = (tmp_path / "whole.tar.gz").read_bytes()
    (tmp_path / "whole.tar.gz").unlink()
    (tmp_path / "cut.tar.gz").write_bytes(data[: len(data) // 2])
    with pytest.raises(Exception, match="cut.tar.gz"):
        ingest_archives(spark, str(tmp_path)).collect()


# Made-up feed lines for the test, one per parsing rule.
LINES = [
    ("f1", 1, " 0044 ", "2024-01-02 03:04:05", "12.30", "fee ", "EUR"),
    ("f1", 1, " 0044 ", "2024-01-02 03:04:05", "12.30", "fee ", "EUR"),
    ("f1", 2, "45", "2024-01-02T03:04:05.123456", "-7", "", "EUR"),
    ("f1", 3, "N/A", "2024-01-02 03:04:05", "1", "fee", "EUR"),
    ("f1", 4, "46", "02/01/2024 03:04", "1", "fee", "EUR"),
    ("f1", 5, "47", "2024-02-30 03:04:05", "1", "fee", "EUR"),
    ("f1", 6, "48", "2024-01-02 03:04:05", "1,5", "fee", "EUR"),
    ("f1", 7, "", "null", "n/a", "fee", "EUR"),
    ("f1", 8, "49", "2024-01-02 03:04:05", "1,000.00", "fee", "EUR"),
    ("f1", 9, "50", " 2024-01-02 03:04:05 ", " 3.5 ", "FEE", "EUR"),
]
FEED_SCHEMA = ("source_file string, line_no long, client_id string, event_time string, amount string, "
               "event_type string, currency string")


def test_partner_feed_parsing(spark):
    parsed = parse_feed(spark.createDataFrame(LINES, FEED_SCHEMA))
    valid = {r["line_no"]: r for r in valid_lines(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in quarantined_lines(parsed).collect()}
    assert sorted(valid) == [1, 2, 9]
    assert valid[1]["client_id"] == 44 and valid[1]["amount"] == 12.3 and valid[1]["event_type"] == "fee "
    assert valid[2]["event_time"] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456) and valid[2]["event_type"] is None
    assert valid[9]["amount"] == 3.5 and valid[9]["event_type"] == "FEE"
    assert bad == {3: "client_id", 4: "event_time", 5: "event_time", 6: "amount", 7: "client_id", 8: "amount"}


@pytest.mark.parametrize("damage", ["header", "marker", "checksum"])
@pytest.mark.parametrize("stream", [True, False])
def test_every_damage_to_an_archive_is_an_error(spark, tmp_path, damage, stream):
    """The archives are damaged on purpose."""
    plain = io.BytesIO()
    with tarfile.open(fileobj=plain, mode="w") as tar:
        for k in range(3):
            info = tarfile.TarInfo(f"detail/trx/fold=0/p{k}.parquet")
            data = _parquet_bytes(TX)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    raw = bytearray(plain.getvalue())
    second = 512 + -(-len(data) // 512) * 512
    if damage == "header":
        raw[second:second + 20] = b"#" * 20
    if damage == "marker":
        raw = raw[:second]
    packed = bytearray(gzip.compress(bytes(raw)))
    if damage == "checksum":
        packed[-8] ^= 1
    (tmp_path / "hurt.tar.gz").write_bytes(packed)
    with pytest.raises(Exception, match="cannot read archive .*hurt.tar.gz"):
        ingest_archives(spark, str(tmp_path), stream=stream).count()


def test_corrected_feed_replaces_both_outcomes(spark, tmp_path):
    schema = "source_file string, line_no long, outcome string"
    path = str(tmp_path / "feed")
    for outcomes in (["valid", "quarantine"], ["valid", "valid"]):
        write_parsed_feed(spark.createDataFrame([("f", k, o) for k, o in enumerate(outcomes)], schema), path)
    assert sorted((r.line_no, r.outcome) for r in spark.read.parquet(path).collect()) == [(0, "valid"), (1, "valid")]


def test_folds_with_missing_and_extra_columns(spark, tmp_path):
    tx = spark.createDataFrame([(1, 1, "2025-01-01 10:00:00", 1.0, "A")], "tx_id long, client_id long, event_time string, amount double, event_type string")
    tx.write.parquet(str(tmp_path / "good" / "fold=0"))
    tx.withColumn("channel", F.lit("web")).write.parquet(str(tmp_path / "good" / "fold=1" / "x"))
    rows = load_transactions(spark, str(tmp_path / "good"), folds=True).collect()
    assert sorted((r.channel or "") for r in rows) == ["", "web"]
    tx.write.parquet(str(tmp_path / "bad" / "fold=0"))
    tx.drop("amount").write.parquet(str(tmp_path / "bad" / "fold=1"))
    tx.drop("event_type").write.parquet(str(tmp_path / "bad" / "fold=2"))
    with pytest.raises(MissingColumnsError, match="'amount', 'event_type'"):
        load_transactions(spark, str(tmp_path / "bad"), folds=True)
