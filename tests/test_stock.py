from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.plans import stock as st
from shelfwise.plans import stock_sql as sql
from shelfwise.schemas import STORE_BALANCES, WAREHOUSE_STOCK
from shelfwise.sinks.publish import committed_versions, read_current
from tests.support import assert_same_rows, duck_rows

AS_OF = dt.date(2025, 3, 15)

CASES = {
    "store_snapshot_refresh": (st.store_snapshot_refresh_job, {"as_of": AS_OF}, sql.STORE_SNAPSHOT),
    "store_stock_history": (st.store_stock_history_job, {}, sql.STORE_STOCK_HISTORY),
    "store_stock_deltas": (st.store_stock_deltas_job, {}, sql.STORE_STOCK_DELTAS),
    "sku_store_totals": (st.sku_store_totals_job, {"as_of": AS_OF}, sql.SKU_STORE_TOTALS),
    "priced_stock_value": (st.priced_stock_value_job, {"as_of": AS_OF}, sql.PRICED_STOCK_VALUE),
    "late_balance_rows": (st.late_balance_rows_job, {}, sql.LATE_BALANCE_ROWS),
    "warehouse_snapshot_refresh": (
        st.warehouse_snapshot_refresh_job,
        {"as_of": AS_OF},
        sql.WAREHOUSE_SNAPSHOT,
    ),
    "warehouse_brand_totals": (
        st.warehouse_brand_totals_job,
        {"as_of": AS_OF},
        sql.WAREHOUSE_BRAND_TOTALS,
    ),
    "barcode_conflicts": (st.barcode_conflicts_job, {}, sql.BARCODE_CONFLICTS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, kwargs, text = CASES[name]
    path = str(data_root / folder)
    assert_same_rows(job(spark, path, **kwargs), path, text)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _balances(spark, rows):
    return spark.createDataFrame(
        [(m, s, q, _ts(e), _ts(e) + dt.timedelta(hours=3)) for m, s, q, e in rows],
        STORE_BALANCES,
    )


def test_store_snapshot_golden(spark):
    # Made-up balance rows for the test.
    balances = _balances(
        spark,
        [
            ("A", "01", 5, "2025-01-14 00:00:00"),
            ("A", "01", -2, "2025-01-14 23:59:59"),
            ("A", "01", 100, "2025-01-15 00:00:00"),
            ("A", "01", 100, "2025-01-13 23:59:59"),
            ("A", "02", None, "2025-01-14 12:00:00"),
            (None, "02", 7, "2025-01-14 12:00:00"),
        ],
    )
    got = sorted(
        map(tuple, st.store_snapshot(balances, "2025-01-15").collect()),
        key=lambda r: (r[1] or "", r[2]),
    )
    day = dt.date(2025, 1, 15)
    assert got == [(day, None, "02", 7), (day, "A", "01", 3), (day, "A", "02", None)]
    history = {(r.date, r.mdc, r.store_number): r.eop_u for r in st.store_stock_history(balances).collect()}
    assert history[(day, "A", "01")] == 3
    assert history[(dt.date(2025, 1, 16), "A", "01")] == 100


def test_empty_snapshot_keeps_published_version(spark, scratch):
    balances = _balances(spark, [("A", "01", 5, "2025-01-14 10:00:00")])
    folder = f"{scratch}/in"
    balances.write.parquet(f"{folder}/store_balances.parquet")
    target = f"{scratch}/store_snapshot"
    st.publish_store_snapshot(spark, folder, target, as_of="2025-01-15")
    with pytest.raises(ValueError):
        st.publish_store_snapshot(spark, folder, target, as_of="2025-02-01")
    assert len(committed_versions(spark, target)) == 1
    current = read_current(spark, target)
    assert [tuple(r) for r in current.collect()] == [(dt.date(2025, 1, 15), "A", "01", 5)]


def test_warehouse_snapshot_stamps_run_date_and_refuses_empty(spark, scratch):
    # Made-up warehouse rows for the test.
    row = ["x"] * 16
    rows = []
    for d, q in [("2025-01-14", "1"), ("2025-01-15", "1 200"), ("2025-01-16", "6,5")]:
        r = list(row)
        r[0] = dt.date.fromisoformat(d)
        r[14], r[15] = q, " 1 000 "
        rows.append(tuple(r))
    stock = spark.createDataFrame(rows, WAREHOUSE_STOCK)
    out = st.warehouse_snapshot(stock, "2025-01-15").collect()
    assert [(r.date, r.quantity_in_pack, r.total) for r in out] == [
        (dt.date(2025, 1, 15), 1200.0, 1000.0),
        (dt.date(2025, 1, 15), None, 1000.0),
    ]
    folder = f"{scratch}/in"
    stock.write.parquet(f"{folder}/warehouse_stock.parquet")
    with pytest.raises(ValueError):
        st.warehouse_snapshot_refresh_job(spark, folder, as_of="2025-02-01")


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {r.store_number: r.skus for r in st.approx_distinct_skus_per_store_job(spark, folder).collect()}
    _, exact = duck_rows(folder, sql.EXACT_DISTINCT_SKUS_PER_STORE)
    assert set(got) == {r[0] for r in exact}
    for store, n in exact:
        assert abs(got[store] - n) <= 0.05 * n, (store, got[store], n)


def test_stockout_risk_scores(spark):
    rows = []
    # SKU F falls by 10 units a day from 50; SKU S stays at 50.
    for day in range(5):
        end = dt.datetime(2025, 3, 1 + day, 12)
        rows.append(("F", "01", 50 - 10 * day, end.isoformat(sep=" ")))
        rows.append(("S", "01", 50, end.isoformat(sep=" ")))
    history = st.store_stock_history(_balances(spark, rows))
    book = spark.createDataFrame([("F", 100)], "mdc string, price_retail long")
    got = {r.mdc: r for r in st.stockout_risk(history, book).collect()}
    assert got["F"].units == 10 and got["F"].daily_outflow == 10.0
    assert got["F"].stockout_within_horizon and got["F"].risk_score == pytest.approx(1 - 1 / 7)
    assert got["F"].retail_at_risk == pytest.approx(60 * 100)
    assert not got["S"].stockout_within_horizon and got["S"].risk_score == 0.0


def test_stockout_risk_covers_every_pair_and_leaves_unknown_stock_unscored(spark, data_root):
    folder = str(data_root / "sf0.01")
    history = st.store_stock_history_job(spark, folder)
    risk = st.stockout_risk(history, st.read_table(spark, folder, "price_book"))
    pairs = history.select("mdc", "store_number").distinct().count()
    assert risk.count() == pairs
    assert risk.where("units is null").count() > 0
    assert risk.where("(units is null) != (risk_score is null)").count() == 0


def test_stockout_risk_reads_each_pair_from_its_own_days(spark):
    """Against a plain loop over made-up balances with gaps, old pairs and unknown units."""
    import random

    rng = random.Random(5)
    first = dt.date(2025, 1, 1)
    days = {}
    for pair in [(m, s) for m in ("A", "B", "C", None) for s in ("01", "02", None)]:
        start, chance = rng.randrange(40), rng.choice([0.3, 0.9])
        seen = {start} | {d for d in range(start, rng.randrange(start + 1, 60)) if rng.random() < chance}
        days[pair] = {d: rng.choice([None, *range(30)]) for d in seen}
    rows = [(first + dt.timedelta(d), *pair, n) for pair, units in days.items() for d, n in units.items()]
    history = spark.createDataFrame(rows, "date date, mdc string, store_number string, eop_u long")
    book = spark.createDataFrame([("A", 100)], "mdc string, price_retail long")
    latest = max(max(units) for units in days.values())
    expected = {}
    for pair, units in days.items():
        falls = [
            max(units[d - 1] - n, 0)
            for d, n in units.items()
            if d - 1 > latest - 28 and n is not None and units.get(d - 1) is not None
        ]
        outflow = pytest.approx(sum(falls) / len(falls)) if falls else None
        expected[pair] = (first + dt.timedelta(max(units)), units[max(units)], outflow, len(falls))
    got = st.stockout_risk(history, book).collect()
    assert len(got) == len(expected)
    for r in got:
        found = (r.last_date, r.units, r.daily_outflow, r.observed_days)
        assert found == expected[r.mdc, r.store_number], (r.mdc, r.store_number)


def test_stock_cover_by_brand_matches_pandas(spark, data_root):
    folder = str(data_root / "sf0.01")
    book = st.read_table(spark, folder, "price_book")
    risk = st.stockout_risk(st.store_stock_history_job(spark, folder), book)
    got = {(r.brand_name, r.season_code): r for r in st.stock_cover_by_brand(risk, book).collect()}
    pairs = risk.toPandas().merge(
        book.select("mdc", "brand_name", "season_code").toPandas(), on="mdc", how="left"
    )
    for (brand, season), g in pairs.groupby(["brand_name", "season_code"], dropna=False):
        key = (None if brand != brand else brand, None if season != season else season)
        row = got[key]
        assert row.pairs == len(g) and row.skus == g["mdc"].nunique()
        assert row.pairs_at_risk == int(g["stockout_within_horizon"].sum())
        assert row.units == g["units"].sum()
        outflow = g["daily_outflow"].sum()
        if outflow > 0:
            assert row.days_of_cover == pytest.approx(g["units"].sum() / outflow)


def test_scarce_stock_is_shared_out_unit_by_unit(spark):
    """Against sending one unit after another to the emptiest store; stores and stock are made up."""
    import random

    from shelfwise.plans.stock import store_replenishment

    rng = random.Random(2)
    stores = {(f"s{i}", f"{k:03}"): rng.randrange(-3, 14) for i in range(60) for k in range(rng.randrange(1, 9))}
    supply = {f"s{i}": rng.choice([-4.0, 0.0, 0.9, 3.5, 7.0, 20.0, 200.0]) for i in range(55)}
    rows = [(mdc, store, units) for (mdc, store), units in stores.items()]
    rows += [(None, "001", 1), ("s1", None, 1), ("s1", "900", None)]
    found = store_replenishment(
        spark.createDataFrame(rows, "mdc string, store_number string, eop_u long"),
        spark.createDataFrame([(k, v) for k, v in supply.items()] + [("s1", None)], "mdc string, total double"),
    )
    expected = {}
    for mdc in {m for m, _ in stores}:
        start = {s: max(0, units) for (m, s), units in stores.items() if m == mdc and units < 10}
        now, left = dict(start), int(max(0.0, supply.get(mdc, 0.0)))
        while left and now and min(now.values()) < 10:
            now[min(now, key=lambda s: (now[s], s))] += 1
            left -= 1
        expected |= {(mdc, s): (start[s], now[s] - start[s]) for s in start}
    assert {(r.mdc, r.store_number): (r.stock, r.units_to_send) for r in found.collect()} == expected
