"""The cleaning expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.functions import cleaning as c

NBSP = "\u00a0"  # no-break space
MONEY = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
QUANTITY = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def money(s):
    if s is None:
        return None
    t = s.replace(NBSP, "").replace(",", ".").strip(" ")
    if not MONEY.fullmatch(t):
        return None
    d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(d) >= Decimal(10) ** 16 else d


def quantity(s):
    if s is None:
        return None
    t = s.replace(NBSP, "").replace(" ", "")
    if t == "":
        return 0.0
    return float(t) if QUANTITY.fullmatch(t) else None


def zone_brand(s):
    if s is None or s.count(" ") < 2:
        return None
    return s.split(" ")[1]


def iso_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


def int64_text(s):
    t = s.strip(" \t\n\x0b\f\r") if s is not None else None
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return False
    return -(2**63) <= int(t) < 2**63


numbers = st.text(alphabet="0123456789,.+- eE" + NBSP, max_size=10)
texts = st.one_of(st.none(), numbers)
zones = st.one_of(st.none(), st.text(alphabet="AB П31 ", max_size=9))
dates = st.one_of(
    st.none(),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.text(alphabet="0123456789-.", max_size=11),
    st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
)
ids = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+- \t", max_size=21),
    st.integers(-(2**64), 2**64).map(str),
)

RULES = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@RULES
@given(values=st.lists(texts, min_size=1, max_size=150))
def test_money_and_quantity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select("s", c.parse_money("s").alias("m"), c.parse_quantity("s").alias("q")).collect()
    for row in out:
        assert row.m == money(row.s), row.s
        assert row.q == quantity(row.s), row.s


@RULES
@given(values=st.lists(zones, min_size=1, max_size=150))
def test_zone_brand(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for row in df.select("s", c.zone_brand("s").alias("b")).collect():
        assert row.b == zone_brand(row.s), row.s


@RULES
@given(values=st.lists(dates, min_size=1, max_size=150))
def test_iso_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for row in df.select("s", c.iso_date("s").alias("d")).collect():
        assert row.d == iso_date(row.s), row.s


@RULES
@given(values=st.lists(ids, min_size=1, max_size=150))
def test_int64_ids(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for row in df.select("s", c.is_int64_text("s").alias("ok")).collect():
        assert row.ok == int64_text(row.s), row.s


def test_lookalikes_and_price_types(spark):
    # Made-up codes: Cyrillic capital and small Ha typed for X and x.
    df = spark.createDataFrame(
        [("AB\u0425-0\u0445x",), ("Красный ценник",), ("красный ценник",), (None,)], "s string"
    )
    out = df.select(c.normalize_sku("s").alias("n"), c.price_type_decode("s").alias("t")).collect()
    assert out[0].n == "ABX-0xx"
    assert [r.t for r in out[1:]] == ["Clearance", "красный ценник", None]


NUMBERS = [
    # text, money, quantity
    (f"1{NBSP}299,90", Decimal("1299.90"), None),
    ("1 200", None, 1200.0),
    (f"1{NBSP}200", Decimal("1200.00"), 1200.0),
    ("12,345", Decimal("12.35"), None),
    ("1,299.90", None, None),
    ("-5.5", Decimal("-5.50"), -5.5),
    ("1e3", None, 1000.0),
    ("", None, 0.0),
    ("NaN", None, None),
    ("1d", None, None),
    ("1_000", None, None),
    (None, None, None),
]


def test_number_table(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "s string")
    got = df.select(c.parse_money("s").alias("m"), c.parse_quantity("s").alias("q")).collect()
    assert [(r.m, r.q) for r in got] == [(m, q) for _, m, q in NUMBERS]
