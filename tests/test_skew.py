"""One key may hold a third of all rows: results stay exact and aggregation stays map-side."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import defaultdict

from shelfwise.operators.batching import with_batches
from shelfwise.plans import catalog, stock
from shelfwise.schemas import CARDS, STORE_BALANCES


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_hot_sku_store_history(spark):
    # Made-up balances: SKU "HOT" holds a third of all rows.
    rows = []
    for i in range(3000):
        sku = "HOT" if i % 3 == 0 else f"S{i % 97}"
        end = dt.datetime(2025, 3, 1) + dt.timedelta(hours=i % 240)
        rows.append((sku, f"{i % 25:03d}", i % 11 - 3, end, end + dt.timedelta(hours=2)))
    balances = spark.createDataFrame(rows, STORE_BALANCES).repartition(6)
    expected = defaultdict(int)
    for sku, store, units, end, _ in rows:
        expected[(end.date() + dt.timedelta(days=1), sku, store)] += units
    history = stock.store_stock_history(balances)
    got = {(r.date, r.mdc, r.store_number): r.eop_u for r in history.collect()}
    assert got == dict(expected)
    plan = _plan(history)
    assert "partial_sum" in plan


def test_hot_workbook_batches(spark):
    # Made-up sheet rows: one workbook holds a third of all rows.
    rows = [("hot.xlsx" if i % 3 == 0 else f"f{i % 50}.xlsx", i + 1) for i in range(6000)]
    df = spark.createDataFrame(rows, "source_file string, row_no long")
    out = with_batches(df, ["source_file"], "row_no", 999, block_rows=256).where("source_file = 'hot.xlsx'")
    got = sorted((r.row_no, r.position, r.batch) for r in out.collect())
    assert [p for _, p, _ in got] == list(range(1, 2001))
    assert [b for _, _, b in got] == [(p - 1) // 999 + 1 for p in range(1, 2001)]


def test_hot_model_split(spark):
    # Made-up cards: model "HOT" holds a third of all cards, in two bundles.
    rows = []
    for i in range(1500):
        if i % 3 == 0:
            rows.append((f"HOT-{i:05d}", str(10_000 + i), "1" if i % 2 else "2", None))
        else:
            rows.append((f"M{i}-01", str(10_000 + i), str(100 + i), None))
    cards = spark.createDataFrame(rows, CARDS).repartition(5)
    hot = catalog.split_models(cards).where("md = 'HOT'").collect()[0]
    assert hot.bundle_count == 2 and hot.total_mdc == 500
    assert hot.nm_ids == sorted(10_000 + i for i in range(0, 1500, 3))
    assert "partial_collect_set" in _plan(catalog.split_models(cards))
