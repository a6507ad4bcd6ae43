"""The daily jobs kept current as input files arrive, with Structured Streaming.

Every stream reads a folder of Parquet files with the file source; each
micro-batch reduces its rows to a partial result and appends it to a
``BatchLog`` from ``foreachBatch``. The stream's checkpoint records which
files were read, and the log records which batches were written, so after a
stop the stream restarts where it left off and a replayed batch is not
counted twice. Each job's current answer is a fold over its log, which
equals the batch job run over every file seen so far, whatever the order in
which the files arrived.

No watermark is set: late rows are never dropped, as the jobs require.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfwise.functions.cleaning import parse_money
from shelfwise.operators.merge import update_matched
from shelfwise.plans import funnel, pricing, stock
from shelfwise.plans.responses import OK_STATUS
from shelfwise.schemas import PRICE_BOOK, TABLES
from shelfwise.session import checkpoint_root, work_dir
from shelfwise.sources.tables import read_table, stream_path, table_path
from shelfwise.streaming.log import BatchLog

COMPACT_EVERY = 20


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


@dataclass
class StreamJob:
    """A stream from a folder of files into a batch log, and its current answer.

    ``reduce_batch`` turns a micro-batch of input rows into log rows;
    ``fold`` combines log rows into log rows and must be associative, so the
    fold of folds is the fold of everything. ``after_batch`` is called with the
    job and a micro-batch's log rows once they are stored, for example to publish the answer.
    """

    spark: SparkSession
    state_root: str
    log_schema: StructType
    reduce_batch: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]
    side: Callable[[DataFrame], DataFrame] | None = None
    side_schema: StructType | None = None
    after_batch: Callable[[StreamJob, DataFrame], None] | None = None

    @property
    def log(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.state_root}/log", self.log_schema)

    @property
    def side_log(self) -> BatchLog | None:
        if self.side is None:
            return None
        return BatchLog(self.spark, f"{self.state_root}/side", self.side_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch: append its reduction, then compact now and then."""
        added = self.log.append(self.reduce_batch(batch), batch_id)
        if self.side is not None:
            self.side_log.append(self.side(batch), batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            self.log.compact(self.fold, batch_id)
            if self.side is not None:
                self.side_log.compact(lambda rows: rows, batch_id)
        if self.after_batch is not None:
            self.after_batch(self, self.spark.read.schema(self.log_schema).parquet(added))

    def start(
        self,
        source: DataFrame,
        checkpoint: str,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start the stream; without ``processing_time`` it reads what is there and stops."""
        writer = source.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def state(self) -> DataFrame:
        return self.fold(self.log.read())

    def side_rows(self) -> DataFrame:
        return self.side_log.read()


def run_to_end(job: StreamJob, source: DataFrame, checkpoint: str) -> None:
    """Process every file now in the source folder, then stop."""
    query = job.start(source, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- newest top cost

COST_LOG = _schema(("DateUP", DateType()), ("MDK", StringType()), ("CostRUB", StringType()))


def _newest_top_costs(rows: DataFrame) -> DataFrame:
    newest = rows.agg(F.max("DateUP")).scalar()
    return (
        rows.where(F.col("DateUP") == newest)
        .groupBy("DateUP", "MDK")
        .agg(F.max("CostRUB").alias("CostRUB"))
    )


def cost_stream(spark: SparkSession, state_root: str) -> StreamJob:
    """Each SKU's top cost text of the newest load, kept as cost files arrive.

    A batch keeps only its own newest load, and the fold keeps only the
    newest of those, so the log holds no older load once a newer one is
    seen; a late older file changes nothing.
    """
    return StreamJob(spark, state_root, COST_LOG, _newest_top_costs, _newest_top_costs)


def cost_stream_answer(job: StreamJob) -> DataFrame:
    return job.state().select("MDK", "CostRUB", parse_money("CostRUB").alias("cost"))


# ---------------------------------------------------------------- store stock

STOCK_LOG = _schema(
    ("date", DateType()),
    ("mdc", StringType()),
    ("store_number", StringType()),
    ("eop_u", LongType()),
)


def _sum_stock(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "mdc", "store_number").agg(F.sum("eop_u").alias("eop_u"))


def store_balances_stream(spark: SparkSession, state_root: str) -> StreamJob:
    """Daily store snapshots kept current as balance rows arrive, late rows included."""
    return StreamJob(spark, state_root, STOCK_LOG, stock.store_stock_history, _sum_stock)


# ---------------------------------------------------------------- funnel backfill

FUNNEL_LOG = _schema(
    ("nm_id", StringType()),
    ("date", DateType()),
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("views", LongType()),
)
QUARANTINE_LOG = _schema(
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("nm_id", StringType()),
    ("date", StringType()),
    ("views", LongType()),
)


def _latest_per_key(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("source_file", "row_no", "views")).alias("__best")
    return rows.groupBy("nm_id", "date").agg(best).select(
        "nm_id", "date", "__best.source_file", "__best.row_no", "__best.views"
    )


def _usable_export(rows: DataFrame) -> DataFrame:
    usable = funnel.with_usable_date(rows).where(F.col("day").isNotNull())
    return _latest_per_key(usable.drop("date").withColumnRenamed("day", "date"))


def funnel_stream(spark: SparkSession, state_root: str) -> StreamJob:
    """Winning export rows per (card, day) kept as export files arrive, any order.

    Rows with unusable dates go to the side log, as the batch job
    quarantines them.
    """
    return StreamJob(
        spark,
        state_root,
        FUNNEL_LOG,
        _usable_export,
        _latest_per_key,
        side=funnel.quarantined_rows,
        side_schema=QUARANTINE_LOG,
    )


def funnel_stream_answer(job: StreamJob, journey: DataFrame) -> DataFrame:
    winners = job.state().select("nm_id", "date", "views")
    return update_matched(journey, winners, funnel.KEYS, ["views"])


# ---------------------------------------------------------------- request status

STATUS_LOG = _schema(
    ("request_id", StringType()),
    ("sent_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("kind", StringType()),
    ("attempts", LongType()),
    ("ok", BooleanType()),
)


def _status_of_replies(rows: DataFrame) -> DataFrame:
    return _status_partials(
        rows.select(
            "request_id",
            "sent_at",
            "status",
            "kind",
            F.lit(1).cast("long").alias("attempts"),
            (F.col("status") == OK_STATUS).alias("ok"),
        )
    )


def _status_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request_id").agg(
        F.max(F.struct("sent_at", "status", "kind")).alias("__last"),
        F.sum("attempts").alias("attempts"),
        F.max("ok").alias("ok"),
    ).select(
        "request_id", "__last.sent_at", "__last.status", "__last.kind", "attempts", "ok"
    )


def request_status_stream(spark: SparkSession, state_root: str) -> StreamJob:
    """Per request delivery state, kept as replies arrive; retries never double count."""
    return StreamJob(spark, state_root, STATUS_LOG, _status_of_replies, _status_partials)


def request_status_answer(job: StreamJob) -> DataFrame:
    return job.state().select(
        "request_id",
        "kind",
        "attempts",
        F.col("sent_at").alias("last_sent_at"),
        F.col("status").alias("last_status"),
        F.coalesce(F.col("ok"), F.lit(False)).alias("succeeded"),
    )


# ---------------------------------------------------------------- price book


def price_book_stream(spark: SparkSession, state_root: str) -> StreamJob:
    """The distinct price rows that can feed the price book, kept as they arrive.

    Costs and the run date are applied when the book is asked for, so a newer
    cost load or a later day gives the same book as a daily run over all rows.
    """

    def distinct_rows(rows: DataFrame) -> DataFrame:
        return pricing.own_zone_rows(rows).distinct()

    return StreamJob(spark, state_root, TABLES["price_list"], distinct_rows, lambda rows: rows.distinct())


def price_book_stream_answer(
    job: StreamJob, cost_files: DataFrame, book: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    return pricing.price_book_refresh(job.state(), cost_files, book, as_of)


def price_book_stream_quarantine(
    job: StreamJob, cost_files: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    return pricing.quarantined_candidates(pricing.price_book_rows(job.state(), cost_files, as_of))


# ---------------------------------------------------------------- registered runs


def _run_table(
    spark: SparkSession, folder: str, table: str, purpose: str, make: Callable[[str], StreamJob]
) -> StreamJob:
    root = work_dir(spark, purpose)
    job = make(f"{root}/state")
    source = stream_path(spark, table_path(folder, table), TABLES[table])
    run_to_end(job, source, f"{root}/checkpoint")
    return job


def cost_stream_top_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_table(spark, folder, "cost_files", "cost_stream", lambda r: cost_stream(spark, r))
    return cost_stream_answer(job)


def store_balances_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_table(
        spark, folder, "store_balances", "store_stream", lambda r: store_balances_stream(spark, r)
    )
    return job.state()


def funnel_backfill_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_table(spark, folder, "funnel_export", "funnel_stream", lambda r: funnel_stream(spark, r))
    return funnel_stream_answer(job, read_table(spark, folder, "journey"))


def request_status_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_table(
        spark, folder, "api_responses", "status_stream", lambda r: request_status_stream(spark, r)
    )
    return request_status_answer(job)


def price_book_stream_refresh_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    job = _run_table(
        spark, folder, "price_list", "price_stream", lambda r: price_book_stream(spark, r)
    )
    costs, book = read_table(spark, folder, "cost_files"), read_table(spark, folder, "price_book")
    return price_book_stream_answer(job, costs, book, as_of)
