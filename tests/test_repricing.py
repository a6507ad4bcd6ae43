from __future__ import annotations

import datetime as dt
import json

import pytest

from shelfwise.operators.batching import with_positions
from shelfwise.schemas import API_RESPONSES, DISCOUNT_SHEET

START = dt.date(2025, 3, 15)


def _discount(spark, n, file="f.xlsx"):
    rows = [(file, i + 1, f"A{i}", 100 + i, 999, 30) for i in range(n)]
    return spark.createDataFrame(rows, DISCOUNT_SHEET)


def test_positions_span_blocks_and_restore_order(spark):
    # Sparse row numbers across many small blocks; positions must stay consecutive.
    rows = [("big", r) for r in range(1, 5000, 3)] + [("small", 7), ("small", 2)]
    df = spark.createDataFrame(rows, "source_file string, row_no long")
    got = with_positions(df, ["source_file"], "row_no", block_rows=64).collect()
    for name in ("big", "small"):
        ordered = sorted((r.row_no, r.position) for r in got if r.source_file == name)
        assert [p for _, p in ordered] == list(range(1, len(ordered) + 1))


def _responses(spark, rows):
    return spark.createDataFrame(
        [(k, r, dt.datetime(2025, 3, 1, 10, m), s, b, e) for k, r, m, s, b, e in rows], API_RESPONSES
    )
