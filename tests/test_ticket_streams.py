"""Ticket files taken as a stream: order, repetition and restarts don't change the tables."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from turnstile.operators.tickets import clean_transactions, daily_sales, quarantined_transactions
from turnstile.sources.tables import SCHEMAS
from turnstile.streaming import tickets
from turnstile.streaming.state import KeyedTable


def row(txn, created, quantity, file, hour):
    return (txn, 1, 2026, None, created, quantity, "Weekend", file, dt.datetime(2026, 1, 2, hour))


# Transaction 2 is exported again, 3 is decided by the later file, 4 has no readable time, 5 repeats within a file.
EARLY = [row(1, "2026-01-01 10:00:00", "2", "a.csv", 1), row(2, "2026-01-01 11:00:00", "3", "a.csv", 1),
         row(3, "2026-01-05 10:00:00", "9", "a.csv", 9), row(4, "later", "1", "a.csv", 1), row(5, "2026-01-02 10:00:00", "1", "a.csv", 1)]
LATE = [row(2, "2026-01-03 11:00:00", "8", "b.csv", 5), row(3, "2026-01-04 10:00:00", "1", "b.csv", 2), row(6, None, "1", "b.csv", 2)]
MORE = [row(5, "2026-01-02 10:00:00", "1", "a.csv", 1), row(7, "2026-01-04 12:00:00", "-1", "c.csv", 3)]


@pytest.fixture(scope="module")
def editions(spark):
    return spark.createDataFrame([], SCHEMAS["event_editions"])


def same(left, right):
    return left.exceptAll(right).count() == right.exceptAll(left).count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_tables_and_report_do_not_depend_on_arrival(spark, editions, tmp_path, order):
    files = [spark.createDataFrame(rows, SCHEMAS["ticket_txns"]).coalesce(1) for rows in (EARLY, LATE, MORE)]
    everything = files[0].union(files[1]).union(files[2])
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "out", "checkpoint"))
    for version, n in enumerate(order):
        # Every round is a new start from the checkpoint.
        files[n].write.mode("append").parquet(source)
        report = tickets.load_ticket_files(spark, source, editions, out, checkpoint, str(version))
    found = {r.source_file: tuple(r)[1:] for r in report.collect()}
    assert found == {"a.csv": (6, 3, 1, 2, 6.0), "b.csv": (3, 1, 1, 1, 1.0), "c.csv": (1, 1, 0, 0, -1.0)}
    clean = clean_transactions(everything, editions)
    written = spark.read.parquet(f"{out}/clean/2").select(clean.columns)
    assert same(written, clean)
    assert same(spark.read.parquet(f"{out}/quarantine/2").select("txn_id", "reason"), quarantined_transactions(everything).select("txn_id", "reason"))
    # Taking a file again changes neither what is loaded nor the tickets.
    files[0].write.mode("append").parquet(source)
    again = tickets.load_ticket_files(spark, source, editions, out, checkpoint, "again")
    assert {r.source_file: (r.loaded, r.tickets) for r in again.collect()} == {f: (v[1], v[4]) for f, v in found.items()}


def test_late_rows_revise_days_and_a_replayed_batch_counts_once(spark, editions, tmp_path):
    files = [spark.createDataFrame(rows, SCHEMAS["ticket_txns"]) for rows in (EARLY, LATE, MORE)]
    for batch_id, n in enumerate((0, 1, 1, 2)):
        tickets.revise_days(files[n], batch_id, editions, str(tmp_path))
        tickets.revise_days(files[n], batch_id, editions, str(tmp_path))
    everything = files[0].union(files[1]).union(files[2])
    assert same(tickets.daily_totals(spark, str(tmp_path)), daily_sales(clean_transactions(everything, editions)))


def test_keyed_table_is_the_same_before_and_after_merging(spark, tmp_path):
    schema = spark.range(1).select(F.col("id").alias("key"), F.col("id").alias("at")).schema
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["at"], merge_every=2)
    seen = {}
    for batch_id, at in enumerate((5, 3, 4, 1, 2)):
        rows = [(key, at + key % 2) for key in itertools.chain(range(4), [batch_id + 10])]
        table.add(spark.createDataFrame(rows, schema), batch_id)
        for key, value in rows:
            seen[key] = min(value, seen.get(key, value))
        assert {r.key: r["at"] for r in table.rows().collect()} == seen
