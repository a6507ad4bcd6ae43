"""State that a Python worker keeps between tasks, and batch helpers for Arrow tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

_HOLDER = "_shelfwise_worker_state"


def worker_state(key: Any, build: Callable[[], Any]) -> Any:
    """The object kept under ``key`` in this Python process, built on first use.

    Spark reuses Python workers for many tasks, so a loaded vocabulary or a
    cache of encoded words serves all of them. The package may travel inside
    each task as pickled code whose module globals are new every time;
    therefore the objects live in a module of their own that stays loaded.
    """
    holder = sys.modules.setdefault(_HOLDER, types.ModuleType(_HOLDER))
    store = holder.__dict__.setdefault("store", {})
    if key not in store:
        store[key] = build()
    return store[key]


def small_batches(
    batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that column ``text`` holds about ``max_bytes`` in each.

    Keeps a task's memory in proportion to its longest text, however many
    long texts follow each other. Every row is passed on, in order.
    """
    for batch in batches:
        rows = batch.num_rows
        size = batch.column(text).nbytes
        step = max(1, min(rows, rows * max_bytes // max(1, size)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def whole_runs(batches: Iterator[pa.RecordBatch], *keys: str, rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``keys`` into tables that cut no run of equal keys.

    A table has about ``rows`` rows, or more if its last run is longer.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            last = np.logical_and.reduce([(c := table.column(key).to_numpy()) == c[-1] for key in keys])
            start = int(np.argmax(last))
            if start:
                yield table.slice(0, start)
            held, count = table.slice(start).to_batches(), count - start
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys begin, for columns sorted by them."""
    edges = np.logical_or.reduce([np.diff(key) != 0 for key in keys])
    return np.concatenate([[0], np.flatnonzero(edges) + 1])


def run_ends(*keys: np.ndarray) -> np.ndarray:
    """For every row of columns sorted by their values, where its run of equal values ends."""
    sizes = np.diff(np.append(run_starts(*keys), len(keys[0])))
    return np.repeat(np.cumsum(sizes), sizes)
