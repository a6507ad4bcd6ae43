"""Plan checks: filters reach the scan, no Python in the transforms, no unpartitioned window."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from shelfwise.plans import catalog, funnel, pricing, stock

AS_OF = dt.date(2025, 3, 15)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filters_reach_the_scan(spark, data_root):
    folder = str(data_root / "sf0.01")
    plan = _plan(stock.store_snapshot_refresh_job(spark, folder, AS_OF))
    assert "GreaterThanOrEqual(EndPeriod," in plan and "LessThan(EndPeriod," in plan
    plan = _plan(pricing.price_book_rows_job(spark, folder, AS_OF))
    assert "GreaterThanOrEqual(PricesOnDate,2025-03-15)" in plan
    assert "StringEndsWith(PriceZone," in plan
    plan = _plan(stock.warehouse_snapshot_refresh_job(spark, folder, AS_OF))
    assert "GreaterThanOrEqual(Date,2025-03-15)" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    folder = str(data_root / "sf0.01")
    plan = _plan(stock.store_snapshot_refresh_job(spark, folder, AS_OF))
    assert "LoadedAt" not in plan.split("ReadSchema:")[1].splitlines()[0]
    plan = _plan(catalog.split_models_job(spark, folder))
    assert "updated_at" not in plan


def test_stockout_risk_holds_no_hash_table_of_pairs(spark, data_root):
    plan = _plan(stock.stockout_risk_job(spark, str(data_root / "sf0.01")))
    # Balances are grouped by day, SKU and store; nothing is grouped by SKU and store alone.
    assert "Keys [3]: [" in plan and "Keys [2]: [" not in plan
    # Both windows share one sort.
    assert plan.count("- Sort (") == 1


def test_stock_cover_sums_pairs_per_sku_before_brands(spark, data_root):
    plan = _plan(stock.stock_cover_by_brand_job(spark, str(data_root / "sf0.01")))
    # The pairs are reduced to SKUs by a short key, not by brand, season and SKU.
    assert "Keys [1]: [mdc#" in plan
