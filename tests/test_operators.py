from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators.batching import with_batches
from shelfwise.operators.merge import (
    conform_to,
    require_rows,
    update_matched,
    upsert_supplied_columns,
    upsert_whole_row,
)

# Made-up book rows and source rows for the test.
TARGET = [("A", 1, "old"), ("B", 2, "old"), ("C", 3, "old")]
SOURCE = [("A", 10), ("B", None), ("D", 40)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def frames(spark):
    target = spark.createDataFrame(TARGET, "mdc string, price_retail long, note string")
    source = spark.createDataFrame(SOURCE, "mdc string, price_retail long")
    return target, source


def test_whole_row_upsert_golden(frames):
    target, source = frames
    assert _rows(upsert_whole_row(target, source, ["mdc"])) == _rows(
        target.sparkSession.createDataFrame(
            [("A", 10, None), ("B", None, None), ("C", 3, "old"), ("D", 40, None)],
            target.schema,
        )
    )


def test_supplied_column_upsert_golden(frames):
    target, source = frames
    assert _rows(upsert_supplied_columns(target, source, ["mdc"])) == sorted(
        [("A", 10, "old"), ("B", None, "old"), ("C", 3, "old"), ("D", 40, None)], key=repr
    )


def test_repeated_source_key_needs_an_order(spark, frames):
    target, _ = frames
    repeated = spark.createDataFrame([("A", 1, 5), ("A", 2, 6)], "mdc string, seq long, price_retail long")
    with pytest.raises(Exception):
        upsert_whole_row(target, repeated.drop("seq"), ["mdc"]).collect()
    got = _rows(upsert_whole_row(target, repeated, ["mdc"], order_by=["seq"]))
    assert ("A", 6, None) in got


def test_empty_source_changes_nothing(spark, frames):
    target, source = frames
    empty = source.limit(0)
    assert _rows(upsert_whole_row(target, empty, ["mdc"])) == _rows(target)
    assert _rows(upsert_supplied_columns(target, empty, ["mdc"])) == _rows(target)
    with pytest.raises(ValueError):
        require_rows(empty, "source")


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, 1)], "k string, v long")
    source = spark.createDataFrame([(None, 2)], "k string, v long")
    assert _rows(upsert_whole_row(target, source, ["k"])) == [(None, 1), (None, 2)]


def test_conform_fills_defaults_and_drops_extras(spark):
    df = spark.createDataFrame([("A", "7", "x")], "mdc string, price_retail string, extra string")
    out = conform_to(df, spark.createDataFrame([], "mdc string, price_retail long, note string").schema, {"note": "n/a"})
    assert [tuple(r) for r in out.collect()] == [("A", 7, "n/a")]


keys = st.sampled_from(["a", "b", "c", "d", "e", None])
values = st.one_of(st.none(), st.integers(-5, 5))
table = st.lists(st.tuples(keys, values), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=table, source=table)
def test_upsert_is_idempotent_and_update_keeps_keys(spark, target, source):
    t = spark.createDataFrame(target, "k string, v long")
    s = spark.createDataFrame(source, "k string, v long").dropDuplicates(["k"]).where("k IS NOT NULL")
    once = upsert_whole_row(t, s, ["k"])
    twice = upsert_whole_row(once, s, ["k"])
    assert _rows(once) == _rows(twice)
    updated = update_matched(t, s, ["k"], ["v"])
    assert sorted(map(repr, (r.k for r in updated.collect()))) == sorted(map(repr, (r[0] for r in target)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(1, 40), min_size=1, max_size=4),
    size=st.integers(1, 7),
    block=st.integers(1, 9),
    parts=st.integers(1, 5),
)
def test_batches_restore_input_whatever_the_partitioning(spark, sizes, size, block, parts):
    rows = [(f"f{i}", r * 3 + 1) for i, n in enumerate(sizes) for r in range(n)]
    df = spark.createDataFrame(rows, "source_file string, row_no long").repartition(parts)
    out = with_batches(df, ["source_file"], "row_no", size, block_rows=block).collect()
    for i, n in enumerate(sizes):
        mine = sorted((r.position, r.row_no, r.batch) for r in out if r.source_file == f"f{i}")
        assert [p for p, _, _ in mine] == list(range(1, n + 1))
        assert [rn for _, rn, _ in mine] == sorted(rn for _, rn, _ in mine)
        assert [b for _, _, b in mine] == [(p - 1) // size + 1 for p, _, _ in mine]
