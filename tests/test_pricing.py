from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import cleaning as cc
from shelfwise.plans import pricing as pr
from shelfwise.plans import pricing_sql as sql
from shelfwise.schemas import COST_FILES, PRICE_BOOK, PRICE_LIST
from tests.support import assert_same_rows

AS_OF = dt.date(2025, 3, 15)

CASES = {
    "latest_cost_load": (pr.latest_cost_load_job, {}, sql.LATEST_COST_LOAD),
    "top_cost_per_sku": (pr.top_cost_per_sku_job, {}, sql.TOP_COST_PER_SKU),
    "top_cost_numeric": (pr.top_cost_numeric_job, {}, sql.TOP_COST_NUMERIC),
    "cost_load_history": (pr.cost_load_history_job, {}, sql.COST_LOAD_HISTORY),
    "cost_changes": (pr.cost_changes_job, {}, sql.COST_CHANGES),
    "price_moves": (pr.price_moves_job, {}, sql.PRICE_MOVES),
    "price_zone_gaps": (pr.price_zone_gaps_job, {"as_of": AS_OF}, sql.PRICE_ZONE_GAPS),
    "parse_money": (cc.parse_money_job, {}, sql.PARSE_MONEY),
    "parse_quantity": (cc.parse_quantity_job, {}, sql.PARSE_QUANTITY),
    "zone_brand": (cc.zone_brand_job, {}, sql.ZONE_BRAND),
    "price_type_decode": (cc.price_type_decode_job, {}, sql.PRICE_TYPE_DECODE),
    "normalize_sku": (cc.normalize_sku_job, {}, sql.NORMALIZE_SKU),
    "price_book_rows": (pr.price_book_rows_job, {"as_of": AS_OF}, sql.PRICE_BOOK_ROWS),
    "price_book_numeric_cost": (
        pr.price_book_rows_job,
        {"as_of": AS_OF, "cost_order": "numeric"},
        sql.PRICE_BOOK_NUMERIC_COST,
    ),
    "price_book_repeated_skus": (
        pr.price_book_repeated_skus_job,
        {"as_of": AS_OF},
        sql.PRICE_BOOK_REPEATED_SKUS,
    ),
    "missing_cost_skus": (pr.missing_cost_skus_job, {"as_of": AS_OF}, sql.MISSING_COST_SKUS),
    "sku_lookalike_collisions": (
        pr.sku_lookalike_collisions_job,
        {},
        sql.SKU_LOOKALIKE_COLLISIONS,
    ),
    "price_book_refresh": (pr.price_book_refresh_job, {"as_of": AS_OF}, sql.PRICE_BOOK_REFRESH),
    "price_book_changes": (pr.price_book_changes_job, {"as_of": AS_OF}, sql.PRICE_BOOK_CHANGES),
    "price_book_replay": (
        pr.price_book_replay_job,
        {"start": dt.date(2025, 3, 1), "end": AS_OF},
        sql.PRICE_BOOK_REPLAY,
    ),
    "price_book_quarantine": (pr.price_book_quarantine_job, {"as_of": AS_OF}, sql.PRICE_BOOK_QUARANTINE),
    "price_book_price_patch": (pr.price_book_price_patch_job, {}, sql.PRICE_BOOK_PRICE_PATCH),
    "discount_vs_book": (pr.discount_vs_book_job, {}, sql.DISCOUNT_VS_BOOK),
    "unlisted_priced_skus": (pr.unlisted_priced_skus_job, {}, sql.UNLISTED_PRICED_SKUS),
    "price_book_margins": (pr.price_book_margins_job, {}, sql.PRICE_BOOK_MARGINS),
    "card_price_coverage": (pr.card_price_coverage_job, {}, sql.CARD_PRICE_COVERAGE),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, kwargs, text = CASES[name]
    path = str(data_root / folder)
    assert_same_rows(job(spark, path, **kwargs), path, text)


def _price_list(spark, rows):
    full = [
        (mdk, brand, "S", "D", "C", "SC", "I", reason, zone, price, dt.date.fromisoformat(d))
        for mdk, brand, reason, zone, price, d in rows
    ]
    return spark.createDataFrame(full, PRICE_LIST)


def _cost_files(spark, rows):
    return spark.createDataFrame(
        [(m, c, dt.date.fromisoformat(d)) for m, c, d in rows], COST_FILES
    )


NB = "\u00a0"  # no-break space
HA = "\u0425"  # Cyrillic capital Ha


def _golden_inputs(spark):
    # Made-up price rows and cost loads for the test.
    prices = _price_list(
        spark,
        [
            ("A1-01X", "ALFA", "Красный ценник", "Зона ALFA ПЗ1", f"1{NB}299,90", "2025-01-15"),
            ("A1-01X", "ALFA", "Красный ценник", "Зона ALFA ПЗ1", f"1{NB}299,90", "2025-01-16"),
            (f"A2-01{HA}", "ALFA", "Регулярная цена", "Зона ALFA ПЗ1", "500", "2025-01-15"),
            ("A3-01X", "ALFA", "Специальная цена", "Зона ALFA ПЗ1", "1 000", "2025-01-20"),
            (f"YW607-01{HA}", "ALFA", "Promo", "Зона ALFA ПЗ1", "10", "2025-01-15"),
            ("YW607-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", "20", "2025-01-15"),
            ("A4-01X", "ALFA", "Promo", "Зона ALFA ПЗ2", "10", "2025-01-15"),
            ("A5-01X", "ALFA", "Promo", "Зона BETA ПЗ1", "10", "2025-01-15"),
            ("A6-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", "10", "2025-01-14"),
            ("A7-01X", "BIG CO", "Promo", "Зона BIG CO ПЗ1", "10", "2025-01-15"),
            ("A8-01X", "ALFA", "Promo", "ALFA ПЗ1", "10", "2025-01-15"),
            (None, "ALFA", "Promo", "Зона ALFA ПЗ1", "10", "2025-01-15"),
        ],
    )
    costs = _cost_files(
        spark,
        [
            ("A1-01X", "950,00", "2025-01-10"),
            ("A1-01X", f"1{NB}200,00", "2025-01-10"),
            ("A1-01X", None, "2025-01-10"),
            ("A2-01X", "100,50", "2025-01-10"),
            ("A3-01X", "70,00", "2025-01-03"),
        ],
    )
    return prices, costs


def test_price_book_rows_golden(spark):
    prices, costs = _golden_inputs(spark)
    out = pr.price_book_rows(prices, costs, as_of="2025-01-15")
    got = sorted(
        (r.mdc, r.price_type, r.price_retail, r.cost)
        for r in out.select("mdc", "price_type", "price_retail", "cost").collect()
    )
    assert got == [
        ("A1-01X", "Clearance", 1299, Decimal("950.00")),
        ("A2-01X", "Regular", 500, Decimal("0.00")),
        ("A3-01X", "Special price", 0, Decimal("0.00")),
        ("YW607-01X", "Promo", 10, Decimal("0.00")),
    ]
    numeric = pr.price_book_rows(prices, costs, as_of="2025-01-15", cost_order="numeric")
    a1 = numeric.where(F.col("mdc") == "A1-01X").select("cost").first()[0]
    assert a1 == Decimal("1200.00")


def test_missing_cost_reasons(spark):
    prices, costs = _golden_inputs(spark)
    costs = costs.unionByName(_cost_files(spark, [("A1-01X", "n/a", "2025-01-10")]))
    # The top text of A1 is now "n/a", which does not parse.
    got = dict(pr.missing_cost_skus(prices, costs, as_of="2025-01-15").collect())
    assert got == {
        "A1-01X": "unparsed_cost",
        "A2-01X": "no_cost_row",
        "A3-01X": "no_cost_row",
        "YW607-01X": "no_cost_row",
    }


def _book(spark, rows):
    return spark.createDataFrame(
        [(m, "B", None, None, None, None, None, None, p, Decimal("1.00")) for m, p in rows],
        PRICE_BOOK,
    )


def test_refresh_quarantines_and_is_idempotent(spark):
    # Made-up price rows, costs and book for the test.
    prices = _price_list(
        spark,
        [
            ("K1-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", "10", "2025-03-15"),
            ("K2-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", "20", "2025-03-15"),
            ("K2-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", "21", "2025-03-16"),
            (f"K3-01{HA}", "ALFA", "Promo", "Зона ALFA ПЗ1", "30", "2025-03-15"),
            ("K3-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", "30", "2025-03-15"),
            ("K4-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", None, "2025-03-15"),
        ],
    )
    costs = _cost_files(spark, [("K1-01X", "5,00", "2025-03-10")])
    book = _book(spark, [("K1-01X", 1), ("K2-01X", 2), ("K9-01X", 9)])
    out = pr.price_book_refresh(prices, costs, book, as_of="2025-03-15")
    got = {r.mdc: (r.price_retail, r.cost) for r in out.collect()}
    assert got == {
        "K1-01X": (10, Decimal("5.00")),
        "K2-01X": (2, Decimal("1.00")),
        "K3-01X": (30, Decimal("0.00")),
        "K4-01X": (0, Decimal("0.00")),
        "K9-01X": (9, Decimal("1.00")),
    }
    again = pr.price_book_refresh(prices, costs, out, as_of="2025-03-15")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    quarantined = pr.quarantined_candidates(pr.price_book_rows(prices, costs, "2025-03-15"))
    assert sorted(r.price_retail for r in quarantined.collect()) == [20, 21]


def _replay_by_days(spark, prices, costs, book, start, end):
    """Brute force: apply the daily refresh once per day, in order."""
    day = start
    while day <= end:
        book = pr.price_book_refresh(prices, costs, book, as_of=day).checkpoint()
        day += dt.timedelta(days=1)
    return book


def test_replay_equals_daily_runs(spark):
    # Made-up price history for the test.
    rows = []
    for k in range(12):
        for d in range(0, 20, 3 + k % 4):
            day = (dt.date(2025, 2, 26) + dt.timedelta(days=d)).isoformat()
            price = str(100 + k * 10 + (d // 7 if k % 3 else 0))
            rows.append((f"R{k}-01X", "ALFA", "Promo", "Зона ALFA ПЗ1", price, day))
    rows.append((f"R1-01{HA}", "ALFA", "Promo", "Зона ALFA ПЗ1", "5", "2025-03-20"))
    prices = _price_list(spark, rows)
    costs = _cost_files(spark, [("R2-01X", "7,00", "2025-03-10")])
    book = _book(spark, [("R0-01X", 1), ("R5-01X", 2), ("Z-01X", 3)])
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 15)
    expected = _replay_by_days(spark, prices, costs, book, start, end)
    got = pr.price_book_replay(prices, costs, book, start, end)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_replay_matches_daily_runs_on_odd_tables(spark, data_root):
    folder = str(data_root / "odd")
    prices, costs, book = (
        pr.read_table(spark, folder, n) for n in ("price_list", "cost_files", "price_book")
    )
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 15)
    expected = _replay_by_days(spark, prices, costs, book, start, end)
    got = pr.price_book_replay(prices, costs, book, start, end)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    path = str(data_root / folder)
    book = pr.read_table(spark, path, "price_book").select("brand_name", "price_retail").collect()
    by_brand = {}
    for brand, price in book:
        by_brand.setdefault(brand, []).append(price)
    got = {r.brand_name: r for r in pr.approx_price_quantiles_by_brand_job(spark, path).collect()}
    assert set(got) == set(by_brand)
    for brand, prices in by_brand.items():
        values = sorted(p for p in prices if p is not None)
        for q, est in ((0.5, got[brand].p50), (0.9, got[brand].p90)):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)))]
            assert lo <= est <= hi, (brand, q, est, lo, hi)
