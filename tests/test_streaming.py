"""Streams must end equal to the batch jobs, whatever the arrival order,
across restarts from their checkpoints and when a micro-batch is replayed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import funnel, pricing, stock
from shelfwise.schemas import TABLES
from shelfwise.sinks.publish import folders, publish_days, read_current
from shelfwise.sources.tables import read_table, stream_path
from shelfwise.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _arrive(spark, df, folder, parts):
    """Write ``df`` into ``folder`` as one new file per part, in the given order."""
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_stops(spark, scratch, table, df, first, second, make):
    source = f"{scratch}/in_{table}"
    ckpt = f"{scratch}/ckpt_{table}"
    job = make(f"{scratch}/state_{table}")
    _arrive(spark, df, source, [first])
    jobs.run_to_end(job, stream_path(spark, source, TABLES[table], 1), ckpt)
    _arrive(spark, df, source, [second])
    job = make(f"{scratch}/state_{table}")
    jobs.run_to_end(job, stream_path(spark, source, TABLES[table], 1), ckpt)
    return job


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return str(data_root / request.param)


def test_cost_stream_with_late_older_loads(spark, folder, scratch):
    costs = read_table(spark, folder, "cost_files")
    newest = costs.agg(F.max("DateUP")).first()[0]
    late = F.col("DateUP") < F.lit(newest)
    job = _run_in_two_stops(
        spark, scratch, "cost_files", costs, ~late, late, lambda r: jobs.cost_stream(spark, r)
    )
    assert _rows(jobs.cost_stream_answer(job)) == _rows(pricing.top_cost_per_sku(costs))


def test_store_stream_counts_each_row_once(spark, folder, scratch):
    balances = read_table(spark, folder, "store_balances")
    cut = F.col("LoadedAt") < F.lit(dt.datetime(2025, 2, 15))
    job = _run_in_two_stops(
        spark, scratch, "store_balances", balances, cut, ~cut,
        lambda r: jobs.store_balances_stream(spark, r),
    )
    expected = _rows(stock.store_stock_history(balances))
    assert _rows(job.state()) == expected
    # Replaying an already written micro-batch must not count its rows again.
    job.process(balances.where(cut), 0)
    assert _rows(job.state()) == expected


def test_funnel_stream_any_order(spark, folder, scratch):
    export = read_table(spark, folder, "funnel_export")
    journey = read_table(spark, folder, "journey")
    # Later workbooks arrive first.
    late = F.col("source_file") >= F.lit("funnel/00-00002.xlsx")
    job = _run_in_two_stops(
        spark, scratch, "funnel_export", export, late, ~late, lambda r: jobs.funnel_stream(spark, r)
    )
    assert _rows(jobs.funnel_stream_answer(job, journey)) == _rows(funnel.backfill_views(journey, export))
    assert _rows(job.side_rows()) == _rows(funnel.quarantined_rows(export))


def test_price_book_stream_quarantines_over_whole_stream(spark, folder, scratch):
    prices = read_table(spark, folder, "price_list")
    costs = read_table(spark, folder, "cost_files")
    book = read_table(spark, folder, "price_book")
    older = costs.where(F.col("DateUP") < F.lit(dt.date(2025, 3, 31)))
    cut = F.col("PricesOnDate") < F.lit(dt.date(2025, 3, 25))
    as_of = dt.date(2025, 3, 15)
    job = _run_in_two_stops(
        spark, scratch, "price_list", prices, cut, ~cut,
        lambda r: jobs.price_book_stream(spark, r),
    )
    # The same state answers for the cost load before and for the newest one.
    for load in (older, costs):
        assert _rows(jobs.price_book_stream_answer(job, load, book, as_of)) == _rows(
            pricing.price_book_refresh(prices, load, book, as_of)
        )
    assert _rows(jobs.price_book_stream_quarantine(job, costs, as_of)) == _rows(
        pricing.quarantined_candidates(pricing.price_book_rows(prices, costs, as_of))
    )


def test_compaction_keeps_the_answer(spark, folder, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    balances = read_table(spark, folder, "store_balances")
    job = jobs.store_balances_stream(spark, f"{scratch}/state")
    parts = [F.pmod(F.col("InitialStatus"), F.lit(5)) == k for k in range(5)] + [F.col("InitialStatus").isNull()]
    for batch_id, part in enumerate(parts):
        job.process(balances.where(part), batch_id)
        job.process(balances.where(part), batch_id)  # as after a stop before the checkpoint was written
    assert len(job.log.paths()) < len(parts)
    assert _rows(job.state()) == _rows(stock.store_stock_history(balances))


def test_many_micro_batches_in_one_run(spark, folder, scratch):
    balances = read_table(spark, folder, "store_balances")
    source = f"{scratch}/in_many"
    parts = [F.pmod(F.hash("MDK", "EndPeriod"), F.lit(4)) == k for k in range(4)]
    _arrive(spark, balances, source, parts)
    job = jobs.store_balances_stream(spark, f"{scratch}/state_many")
    jobs.run_to_end(job, stream_path(spark, source, TABLES["store_balances"], 1), f"{scratch}/ckpt_many")
    assert len(job.log.committed_batches()) == 4
    assert _rows(job.state()) == _rows(stock.store_stock_history(balances))


def test_one_new_row_rewrites_one_day(spark, folder, scratch):
    """Each of many micro-batches publishes its own days; the table is whole all the same."""
    balances, target = read_table(spark, folder, "store_balances"), f"{scratch}/days"
    job = jobs.store_balances_stream(spark, f"{scratch}/days_state")
    written = []
    job.after_batch = lambda done, added: written.append(publish_days(done.state(), target, added, whole_after=3))
    job.process(balances, 0)
    whole = read_current(spark, target).count()
    row = balances.where("MDK IS NOT NULL").limit(1)
    for batch_id in range(1, 7):
        job.process(row, batch_id)
        assert _rows(read_current(spark, target, job.log_schema)) == _rows(job.state().select(*job.log_schema.names))
    days = [len(folders(spark, path)) for path in written]
    assert days == [days[0], 1, 1, 1, days[0], 1, 1] and days[0] > 1
    assert read_current(spark, target).count() == whole
