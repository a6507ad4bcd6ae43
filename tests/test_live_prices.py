"""Prices rebuilt from accepted requests: reference SQL, and small cases made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shelfwise.plans import live_prices as lp
from shelfwise.plans import live_prices_sql as sql
from shelfwise.schemas import API_RESPONSES, CARDS, DISCOUNT_SHEET, JOURNEY, PRICE_BOOK, SALE_SHEET
from tests.support import assert_same_rows

RUN_DATE = dt.date(2025, 3, 15)

CASES = {
    "live_card_prices": (lp.live_card_prices_job, {}, sql.LIVE_CARD_PRICES, ()),
    "results_by_price": (lp.results_by_price_job, {}, sql.RESULTS_BY_PRICE, ()),
    "discount_effect": (lp.discount_effect_job, {}, sql.DISCOUNT_EFFECT, ()),
    "price_sync_requests": (lp.price_sync_requests_job, {"run_date": RUN_DATE}, sql.PRICE_SYNC_REQUESTS, ("body",)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, kwargs, text, json_cols = CASES[name]
    path = str(data_root / folder)
    assert_same_rows(job(spark, path, **kwargs), path, text, json_cols)


def _day(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def _reply(request_id: str, sent_at: dt.datetime, status: int | None = 200, errors: list | None = None) -> tuple:
    body = json.dumps({"successCount": 1, "errorCount": len(errors or []), "errors": errors or []})
    return (request_id.split(":")[0], request_id, sent_at, status, body, None)


def test_rejected_items_keep_the_price_of_an_earlier_reply(spark):
    sales = spark.createDataFrame(
        [("a", 1, "m", "01", 10.0, "8"), ("a", 2, "m", "02", 20.0, ""), ("b", 1, "m", "01", 11.0, None),
         ("b", 2, "m", "02", None, None), ("b", 3, "m", "3", 30.0, "0"), ("b", 4, "m", None, 5.0, None)],
        SALE_SHEET,
    )
    replies = [
        _reply("sale:a#1", _day(1)),
        _reply("sale:b#1", _day(2), errors=[{"sku": "01"}, {"sku": 3}, "no item", {"code": 7}]),
        _reply("sale:a#1", _day(3), status=500),
        _reply("sale:unknown#1", _day(4)),
    ]
    responses = spark.createDataFrame(replies + replies, API_RESPONSES)
    found = {r.card_id: r for r in lp.live_card_prices(lp.sale_items(sales), responses).collect()}
    assert {card: (r.price, r.sale_price, r.request_id) for card, r in found.items()} == {
        "01": (10.0, 8.0, "sale:a#1"),
        "02": (20.0, None, "sale:a#1"),
    }
    again = spark.createDataFrame([*replies, _reply("sale:b#1", _day(5))], API_RESPONSES)
    found = {r.card_id: r.price for r in lp.live_card_prices(lp.sale_items(sales), again).collect()}
    assert found == {"01": 11.0, "02": 20.0, "3": 30.0}


def _discounts(spark):
    """Card 7 is repriced twice within a week and once more in the same workbook; card 8 has no facts."""
    rows = [("a", 1, "m", 7, 100, 10), ("a", 2, "m", 8, 100, 10), ("b", 1, "m", 7, 80, 10), ("b", 2, "m", 7, 90, 20)]
    facts = [("7", dt.date(2025, 3, day), day, None, 1) for day in range(1, 31)]
    replies = [_reply("discount:a#1", _day(10, 5)), _reply("discount:a#1", _day(12)), _reply("discount:b#1", _day(14))]
    return (
        lp.discount_items(spark.createDataFrame(rows, DISCOUNT_SHEET)),
        spark.createDataFrame(replies, API_RESPONSES),
        spark.createDataFrame(facts, JOURNEY),
    )


def test_overlapping_weeks_count_for_every_repricing(spark):
    found = {r.discount: tuple(r)[1:] for r in lp.discount_effect(*_discounts(spark)).collect()}
    assert found[10] == (2, sum(range(3, 10)), 0, 7, sum(range(11, 18)), 0, 7)
    assert found[20] == (1, sum(range(7, 14)), 0, 7, sum(range(15, 22)), 0, 7)


def test_a_price_counts_from_the_next_midnight(spark):
    items, responses, facts = _discounts(spark)
    found = {(r.price, r.discount): (r.first_date.day, r.last_date.day, r.days) for r in
             lp.results_by_price(facts, items, responses).collect()}
    assert found == {(100, 10): (11, 13, 3), (90, 20): (14, 30, 17)}


def test_only_cards_out_of_line_with_the_book_are_repriced(spark):
    items, responses, _ = _discounts(spark)
    book = spark.createDataFrame(
        [(mdc, *[None] * 7, price, None) for mdc, price in (("x", 90), ("y", 120), ("z", 0), ("w", 5))], PRICE_BOOK
    )
    cards = [("x", "7"), ("y", "8"), ("z", "9"), ("w", "11"), ("w", "10"), ("w", "10"), ("none", "12")]
    cards = spark.createDataFrame([(mdc, nm_id, None, None) for mdc, nm_id in cards], CARDS)
    live = lp.live_card_prices(items, responses)
    found = lp.price_sync_requests(cards, book, live, RUN_DATE, size=2).orderBy("request_id").collect()
    assert [(r.request_id, r.n_items) for r in found] == [
        ("discount:price_book/2025-03-15#1", 2),
        ("discount:price_book/2025-03-15#2", 1),
    ]
    sent = [tuple(item.values()) for r in found for item in json.loads(r.body)["data"]]
    assert sent == [(8, 120, 10), (10, 5, None), (11, 5, None)]
