"""Card reports: reference SQL, and small cases made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.running import with_total_before
from shelfwise.plans import cards as reports
from shelfwise.plans import cards_sql, catalog, catalog_sql
from shelfwise.schemas import CARDS, JOURNEY, PRICE_BOOK
from tests.support import assert_same_rows

CASES = {
    "revenue_classes": (reports.revenue_classes_job, {}, cards_sql.REVENUE_CLASSES),
    "repricing_base": (reports.repricing_base_job, {"as_of": dt.date(2025, 3, 15)}, cards_sql.REPRICING_BASE),
    "merge_outcome": (catalog.merge_outcome_job, {}, catalog_sql.MERGE_OUTCOME),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, kwargs, text = CASES[name]
    path = str(data_root / folder)
    assert_same_rows(job(spark, path, **kwargs), path, text)


def _book(spark, prices: dict[str, int]):
    return spark.createDataFrame([(mdc, *[None] * 7, price, None) for mdc, price in prices.items()], PRICE_BOOK)


def _cards(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, None) for row in rows], CARDS)


def test_revenue_classes_match_brute_force_with_many_ties(spark):
    rng = random.Random(5)
    prices = {f"s{i}": rng.choice([0, 10, 10, 200]) for i in range(40)}
    cards = [(f"s{i % 40}", str(i), None) for i in range(400)]
    orders = {str(i): rng.choice([None, 0, 1, 1, 30]) for i in range(350)}
    journey = spark.createDataFrame([(i, dt.date(2025, 3, 1), 1, 1, n) for i, n in orders.items()], JOURNEY)
    found = reports.revenue_classes(_cards(spark, cards + cards[:50]), journey, _book(spark, prices)).collect()
    revenue = {nm_id: (orders.get(nm_id) or 0) * prices[mdc] for mdc, nm_id, _ in cards}
    total = sum(revenue.values())

    def expected(nm_id: str) -> str:
        ahead = sum(other for other in revenue.values() if other > revenue[nm_id])
        return "A" if 100 * ahead < 80 * total else "B" if 100 * ahead < 95 * total else "C"

    assert {r.nm_id: (r.revenue, r.revenue_class) for r in found} == {i: (revenue[i], expected(i)) for i in revenue}
    assert len(found) == len(revenue) and {r.revenue_class for r in found} == {"A", "B", "C"}


def test_totals_before_match_a_plain_sum(spark):
    rows = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("k"), (F.col("id") % 5).alias("v"))
    found = {r.k: (r.v, r.t) for r in with_total_before(rows, F.desc("k"), F.col("v"), "t").collect()}
    total = 0
    for k in sorted(found, reverse=True):
        assert found[k][1] == total
        total += found[k][0]


def test_an_absent_card_leaves_a_merge_open(spark):
    cards = [("a-1", "1", "10"), ("a-2", "2", "20"), ("a-3", "3", None), ("b-1", "4", "30"), ("b-2", "5", "40")]
    later = [("a-1", "1", "10"), ("x", "2", "10"), ("b-1", "4", "30"), ("b-2", "5", "30"), ("new", "6", "10")]
    found = catalog.merge_outcome(catalog.split_models(_cards(spark, cards)), _cards(spark, later + later))
    assert sorted(map(tuple, found.collect())) == [("merge:a", 10, 3, 2, 1, False), ("merge:b", 30, 2, 2, 0, True)]
