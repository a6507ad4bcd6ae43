"""An append-only log of micro-batch results that survives restarts and retries.

Each micro-batch of a stream writes its partial result (per-key sums, the
greatest row per key, candidate rows) once, into
``<root>/<section>/batch=<id>/<attempt>``. Spark's commit protocol writes ``_SUCCESS``
only after the whole attempt is committed. When a micro-batch is run again
after a failure, its new attempt holds the same rows, and readers take one
committed attempt per batch id, so no input row is ever counted twice.

The current state is a fold (an aggregation) over the log: writes cost the
size of a batch, not the size of the state, and the fold is an ordinary
distributed aggregation. Every so often a stream folds the log into one
compacted entry, ``<root>/after=<id>/state/<attempt>``, which opens a new
section of the log. Readers take the newest section only: its compacted entry
and the batches after it. So neither what they read nor the folders they list
grow with the number of past batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sinks.publish import committed_versions, folders

_BATCH = "batch="
_AFTER = "after="
_FIRST = "start"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _attempt(self, entry: str) -> str | None:
        """A committed attempt at writing ``entry``."""
        attempts = committed_versions(self.spark, entry, "")
        return f"{entry}/{attempts[-1]}" if attempts else None

    def _section(self) -> tuple[str, str | None, int]:
        """The newest section, its compacted entry and the last batch folded into that."""
        for name in reversed(folders(self.spark, self.root, _AFTER)):
            if state := self._attempt(f"{self.root}/{name}/state"):
                return f"{self.root}/{name}", state, int(name[len(_AFTER) :])
        return f"{self.root}/{_FIRST}", None, -1

    def _write(self, df: DataFrame, entry: str) -> str:
        path = f"{entry}/{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.mode("errorifexists").parquet(path)
        return path

    def append(self, df: DataFrame, batch_id: int) -> str:
        """Write one micro-batch's result as a new attempt of ``batch_id``."""
        return self._write(df, f"{self._section()[0]}/{_BATCH}{batch_id:020d}")

    def _entries(self) -> tuple[str | None, dict[int, str]]:
        section, state, upto = self._section()
        batches = {int(name[len(_BATCH) :]): name for name in folders(self.spark, section, _BATCH)}
        attempts = {batch: self._attempt(f"{section}/{name}") for batch, name in batches.items() if batch > upto}
        return state, {batch: path for batch, path in attempts.items() if path}

    def committed_batches(self) -> list[int]:
        """Ids of the micro-batches with a committed entry since the log was last compacted."""
        return sorted(self._entries()[1])

    def paths(self) -> list[str]:
        """The newest compacted entry and every committed batch after it."""
        state, batches = self._entries()
        return ([state] if state else []) + [batches[batch] for batch in sorted(batches)]

    def read(self) -> DataFrame:
        """The log's entries, one committed attempt per batch id."""
        paths = self.paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def compact(self, fold: Callable[[DataFrame], DataFrame], upto_batch: int) -> str:
        """Fold every entry up to ``upto_batch`` into one compacted entry.

        ``fold`` must map log rows to log rows of the same schema (an
        associative aggregation), so a fold of folds equals the fold of all.
        """
        return self._write(fold(self.read()), f"{self.root}/{_AFTER}{upto_batch:020d}/state")
