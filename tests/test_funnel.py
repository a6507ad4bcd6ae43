from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from shelfwise.plans import funnel as fn
from shelfwise.plans import funnel_sql as sql
from shelfwise.schemas import FUNNEL_EXPORT, JOURNEY
from shelfwise.sinks.publish import read_current
from tests.support import assert_same_rows

CASES = {
    "funnel_views_backfill": (fn.funnel_views_backfill_job, sql.FUNNEL_VIEWS_BACKFILL),
    "funnel_date_quarantine": (fn.funnel_date_quarantine_job, sql.FUNNEL_DATE_QUARANTINE),
    "funnel_export_duplicates": (fn.funnel_export_duplicates_job, sql.FUNNEL_EXPORT_DUPLICATES),
    "funnel_unmatched_rows": (fn.funnel_unmatched_rows_job, sql.FUNNEL_UNMATCHED_ROWS),
    "funnel_changed_facts": (fn.funnel_changed_facts_job, sql.FUNNEL_CHANGED_FACTS),
    "journey_daily_totals": (fn.journey_daily_totals_job, sql.JOURNEY_DAILY_TOTALS),
    "journey_gaps": (fn.journey_gaps_job, sql.JOURNEY_GAPS),
    "card_conversion": (fn.card_conversion_job, sql.CARD_CONVERSION),
    "approx_top_cards_by_views": (fn.approx_top_cards_by_views_job, sql.TOP_CARDS_BY_VIEWS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, text = CASES[name]
    path = str(data_root / folder)
    assert_same_rows(job(spark, path), path, text)


D14, D15 = dt.date(2025, 1, 14), dt.date(2025, 1, 15)


def _golden(spark):
    # Made-up funnel facts and export rows for the test.
    journey = spark.createDataFrame(
        [("11", D14, 1, 5, None), ("11", D15, 2, 6, None), ("12", D14, 3, 7, None)], JOURNEY
    )
    export = spark.createDataFrame(
        [
            ("f1", 1, "11", "2025-01-14", 50, None),
            ("f1", 2, "11", "2025-01-14", 40, None),
            ("f1", 3, "12", "2025-01-14", None, None),
            ("f1", 4, "99", "2025-01-14", 9, None),
            ("f1", 5, "11", "2025-02-31", 7, None),
            ("f1", 6, "11", "15.01.2025", 7, None),
            ("f1", 7, "11", "", 7, None),
            ("f0", 9, "11", "2025-01-15", 70, None),
        ],
        FUNNEL_EXPORT,
    )
    return journey, export


def test_backfill_golden(spark):
    journey, export = _golden(spark)
    got = sorted(tuple(r)[:4] for r in fn.backfill_views(journey, export).collect())
    assert got == [("11", D14, 40, 5), ("11", D15, 70, 6), ("12", D14, None, 7)]
    quarantined = sorted(r.row_no for r in fn.quarantined_rows(export).collect())
    assert quarantined == [5, 6, 7]
    unmatched = [r.row_no for r in fn.unmatched_rows(export, journey).collect()]
    assert unmatched == [4]
    changed = sorted(tuple(r) for r in fn.changed_facts(journey, export).collect())
    assert changed == [("11", D14, 1, 40), ("11", D15, 2, 70), ("12", D14, 3, None)]


def test_publish_backfill_keeps_old_version_on_failure(spark, scratch):
    journey, export = _golden(spark)
    target, quarantine = f"{scratch}/journey", f"{scratch}/quarantine"
    fn.publish_funnel_backfill(spark, journey, export, target, quarantine)
    first = sorted(tuple(r) for r in read_current(spark, target).collect())
    broken = export.selectExpr(
        "source_file", "row_no", "nm_id", "date",
        "CAST(raise_error('export unreadable') AS BIGINT) AS views", "labels",
    )
    with pytest.raises(Exception):
        fn.publish_funnel_backfill(spark, journey, broken, target, quarantine)
    assert sorted(tuple(r) for r in read_current(spark, target).collect()) == first
    assert read_current(spark, quarantine).count() == 3


def _forecast_by_pandas(facts: pd.DataFrame, horizon=7, level_days=14, season_days=28):
    """Brute force of the same forecast rule, one card at a time."""
    last = facts["date"].max()
    out = {}
    for nm, g in facts.groupby("nm_id"):
        ever = g["views"].mean()
        g = g[(g["date"] > last - dt.timedelta(days=season_days)) & g["views"].notna()]
        lvl = g[g["date"] > last - dt.timedelta(days=level_days)]["views"]
        season_mean = g["views"].mean()
        level = next((x for x in (lvl.mean(), season_mean, ever) if x == x), None)
        for k in range(1, horizon + 1):
            day = last + dt.timedelta(days=k)
            same = g[g["date"].map(lambda d: d.weekday()) == day.weekday()]["views"]
            factor = same.mean() / season_mean if season_mean > 0 and not same.empty else 1.0
            out[(nm, day)] = None if level is None else level * factor
    return out


def test_views_forecast_matches_brute_force(spark, data_root):
    facts = fn.funnel_views_backfill_job(spark, str(data_root / "sf0.01"))
    pdf = pd.DataFrame([r.asDict() for r in facts.select("nm_id", "date", "views").collect()])
    pdf["views"] = pdf["views"].astype("float")
    expected = _forecast_by_pandas(pdf)
    got = {(r.nm_id, r.date): r.views_forecast for r in fn.views_forecast(facts).collect()}
    assert set(got) == set(expected)
    assert {card for card, _ in got} == set(pdf["nm_id"])
    for key, value in expected.items():
        assert got[key] == (value if value is None else pytest.approx(value, rel=1e-9, abs=1e-9))


def test_views_forecast_beats_flat_mean_on_held_out_week(spark):
    # Made-up history: views follow a strong weekly cycle around a steady level.
    start = dt.date(2025, 1, 6)
    rows = []
    for day in range(56):
        d = start + dt.timedelta(days=day)
        for card in range(5):
            rows.append((f"{card}", d, 100 + card * 10 + (60 if d.weekday() >= 5 else 0), 1, 1))
    facts = spark.createDataFrame(rows, JOURNEY)
    cutoff = start + dt.timedelta(days=48)
    train = facts.where(facts.date <= cutoff)
    truth = {(r.nm_id, r.date): r.views for r in facts.where(facts.date > cutoff).collect()}
    fc = {(r.nm_id, r.date): r.views_forecast for r in fn.views_forecast(train).collect()}
    flat = {k: sum(v for (c, _), v in truth.items() if c == k[0]) / 7 for k in truth}
    err = sum(abs(fc[k] - truth[k]) for k in truth)
    flat_err = sum(abs(flat[k] - truth[k]) for k in truth)
    assert err < flat_err
