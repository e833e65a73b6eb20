"""Approximate summaries within their error bounds; the target model's quality and laws."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from tests.support import duckdb_result
from txfeatures.jobs import approx
from txfeatures.jobs.common import raw_table, transactions
from txfeatures.plans.approx import sample_clients


def test_distinct_clients_per_day(spark, medium_dir):
    got = {r["date"]: r["approx_clients"] for r in approx.approx_distinct_clients_per_day(spark, medium_dir).collect()}
    _, exact = duckdb_result("SELECT CAST(event_time AS DATE), count(DISTINCT client_id) FROM trx "
                             "WHERE event_time IS NOT NULL AND client_id IS NOT NULL GROUP BY 1", medium_dir)
    assert len(got) == len(exact)
    for day, n in exact:
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_amount_quantiles_rank_error(spark, medium_dir):
    got = approx.approx_amount_quantiles(spark, medium_dir).collect()
    _, groups = duckdb_result("SELECT event_type, list(amount ORDER BY amount) FROM trx "
                              "WHERE amount IS NOT NULL GROUP BY 1", medium_dir)
    by_type = dict(groups)
    assert len(got) == len(by_type)
    for row in got:
        values = by_type[row["event_type"]]
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_heavy_clients_bounds(spark, medium_dir):
    got = {r["client_id"]: r["est_rows"] for r in approx.approx_heavy_clients(spark, medium_dir).collect()}
    _, counts = duckdb_result("SELECT client_id, count(*) FROM trx WHERE client_id IS NOT NULL GROUP BY 1", medium_dir)
    total = raw_table(spark, medium_dir, "trx").count()
    for client, n in counts:
        if n >= 0.01 * total:
            assert client in got and abs(got[client] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert client not in got


def test_sample_is_whole_clients_and_repeatable(spark, medium_dir):
    tx = raw_table(spark, medium_dir, "trx")
    a = sample_clients(tx, 0.05, 7)
    chosen = {r[0] for r in a.select("client_id").distinct().collect()}
    per_client = tx.where(F.col("client_id").isin(list(chosen))).count()
    assert a.count() == per_client
    assert chosen == {r[0] for r in sample_clients(tx, 0.05, 7).select("client_id").distinct().collect()}
    assert chosen != {r[0] for r in sample_clients(tx, 0.05, 8).select("client_id").distinct().collect()}
