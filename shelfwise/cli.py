"""Command line: each daily job as its own command, publishing a new table version.

    spark-submit shelfwise/cli.py price-book --input DIR --target ROOT --as-of 2025-03-15
    python -m shelfwise.cli store-snapshot --input DIR --target ROOT --as-of 2025-03-15

``--input`` is the folder of extracts (``<name>.parquet``); ``--target`` is
the root of the published table. ``deliver`` sends a published request
table through ``--sender module:function``; ``stream --stream NAME`` keeps
one of the streaming jobs running. Jobs that update a table read its current
version (or the extract of the same name when none is published yet) and
publish the next one, so a failed run leaves the current version in place.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import catalog, daily, funnel, ingest, pricing, repricing, responses, stock
from shelfwise.schemas import (
    JOURNEY,
    PRICE_BOOK,
    REQUESTS,
    RESPONSES,
    TABLES,
)
from shelfwise.session import build_session
from shelfwise.sinks.market import market_sender
from shelfwise.sinks.publish import publish, publish_days, read_current
from shelfwise.sources.tables import read_table, stream_path, table_path
from shelfwise.streaming import jobs as streams


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def _current_or_extract(spark: SparkSession, target: str, folder: str, name: str, schema):
    current = read_current(spark, target, schema)
    return current if current is not None else read_table(spark, folder, name)


def price_book(spark: SparkSession, args) -> str:
    prices, costs = read_table(spark, args.input, "price_list"), read_table(spark, args.input, "cost_files")
    book = _current_or_extract(spark, args.target, args.input, "price_book", PRICE_BOOK)
    candidates = pricing.price_book_rows(prices, costs, _date(args.as_of))
    publish(pricing.quarantined_candidates(candidates), f"{args.target.rstrip('/')}_quarantine")
    return publish(pricing.apply_candidates(book, candidates), args.target)


def price_patch(spark: SparkSession, args) -> str:
    """Publish the book with the retail prices of the discount workbooks."""
    book = _current_or_extract(spark, args.target, args.input, "price_book", PRICE_BOOK)
    if args.workbooks:
        sheet = ingest.checked_discount_rows(spark, args.workbooks)
    else:
        sheet = read_table(spark, args.input, "discount_sheet")
    return publish(pricing.price_book_price_patch(book, sheet), args.target)


def warehouse_snapshot(spark: SparkSession, args) -> str:
    return stock.publish_warehouse_snapshot(spark, args.input, args.target, _date(args.as_of))


def store_snapshot(spark: SparkSession, args) -> str:
    return stock.publish_store_snapshot(spark, args.input, args.target, _date(args.as_of))


def store_history(spark: SparkSession, args) -> str:
    return stock.publish_store_history(spark, args.input, args.target)


def funnel_backfill(spark: SparkSession, args) -> str:
    journey = _current_or_extract(spark, args.target, args.input, "journey", JOURNEY)
    if args.workbooks:
        export = ingest.checked_funnel_rows(spark, args.workbooks)
    else:
        export = read_table(spark, args.input, "funnel_export")
    facts, _ = funnel.publish_funnel_backfill(
        spark, journey, export, args.target, f"{args.target.rstrip('/')}_quarantine"
    )
    return facts


def card_requests(spark: SparkSession, args) -> str:
    return publish(catalog.card_merge_requests_job(spark, args.input), args.target)


def discount_requests(spark: SparkSession, args) -> str:
    if args.workbooks:
        sheet = ingest.checked_discount_rows(spark, args.workbooks)
        return publish(repricing.discount_requests(sheet, args.size), args.target)
    return publish(repricing.discount_requests_job(spark, args.input, args.size), args.target)


def sale_requests(spark: SparkSession, args) -> str:
    if args.workbooks:
        sheet = ingest.checked_sale_rows(spark, args.workbooks)
        start = _date(args.start_date)
        if args.size:
            df = repricing.sale_requests_sized(sheet, args.partner_id, start, args.size)
        else:
            df = repricing.sale_requests(sheet, args.partner_id, start)
        return publish(df, args.target)
    if args.size:
        df = repricing.sale_requests_sized_job(
            spark, args.input, args.partner_id, _date(args.start_date), args.size
        )
    else:
        df = repricing.sale_requests_job(spark, args.input, args.partner_id, _date(args.start_date))
    return publish(df, args.target)


def daily_update(spark: SparkSession, args) -> str:
    """Run the day's four loads; fails at the end, naming each load that failed."""
    report = daily.daily_update(spark, args.input, args.target, _date(args.as_of) or dt.date.today())
    publish(report, f"{args.target.rstrip('/')}/report")
    failed = [f"{row.load}: {row.error}" for row in report.where("not succeeded").collect()]
    if failed:
        raise RuntimeError("\n".join(failed))
    return args.target


def _load(spec: str):
    module_name, _, attr = spec.partition(":")
    module = __import__(module_name, fromlist=[attr])
    return getattr(module, attr)


def _sender(args) -> responses.Send:
    """The sender that ``--sender`` names, or one for the addresses of ``--address``.

    The token for a kind of requests is read from the environment variable
    ``MARKET_TOKEN_<KIND>``, so that it appears in no command line.
    """
    if args.sender:
        return _load(args.sender)
    addresses = dict(address.split("=", 1) for address in args.address or [])
    if not addresses:
        raise ValueError("deliver needs --sender, or --address for every kind of requests")
    return market_sender(addresses, {kind: os.environ[f"MARKET_TOKEN_{kind.upper()}"] for kind in addresses})


def deliver(spark: SparkSession, args) -> str:
    """Send the pending requests of ``--input`` (a published request table) once.

    Replies already published under ``--target`` mark requests as done; the
    new replies are published as the next version of ``--target``.
    """
    requests = read_current(spark, args.input, REQUESTS)
    if requests is None:
        raise ValueError(f"no published request table under {args.input}")
    done = read_current(spark, args.target, RESPONSES)
    todo = requests if done is None else responses.pending(requests, done)
    sent = responses.deliver(todo, _sender(args), args.senders)
    merged = sent if done is None else done.unionByName(sent)
    return publish(merged, args.target)


def _publish_stock(spark: SparkSession, args, job: streams.StreamJob, added: DataFrame, root: str) -> None:
    publish_days(job.state(), f"{root}/table", added)


def _publish_costs(spark: SparkSession, args, job: streams.StreamJob, added: DataFrame, root: str) -> None:
    publish(streams.cost_stream_answer(job), f"{root}/table")


def _publish_facts(spark: SparkSession, args, job: streams.StreamJob, added: DataFrame, root: str) -> None:
    journey = read_table(spark, args.input, "journey")
    publish_days(streams.funnel_stream_answer(job, journey), f"{root}/table", added)
    publish(job.side_rows(), f"{root}/quarantine")


def _publish_status(spark: SparkSession, args, job: streams.StreamJob, added: DataFrame, root: str) -> None:
    publish(streams.request_status_answer(job), f"{root}/table")


def _publish_book(spark: SparkSession, args, job: streams.StreamJob, added: DataFrame, root: str) -> None:
    costs, book = read_table(spark, args.input, "cost_files"), read_table(spark, args.input, "price_book")
    as_of = _date(args.as_of)
    publish(streams.price_book_stream_answer(job, costs, book, as_of), f"{root}/table")
    publish(streams.price_book_stream_quarantine(job, costs, as_of), f"{root}/quarantine")


_STREAMS = {
    "cost": ("cost_files", streams.cost_stream, _publish_costs),
    "store-balances": ("store_balances", streams.store_balances_stream, _publish_stock),
    "funnel": ("funnel_export", streams.funnel_stream, _publish_facts),
    "request-status": ("api_responses", streams.request_status_stream, _publish_status),
    "price-book": ("price_list", streams.price_book_stream, _publish_book),
}


def stream(spark: SparkSession, args) -> str:
    """Keep one stream running: ``--stream`` names it, ``--every`` sets the trigger.

    New files of the stream's table under ``--input`` are its input; state
    and checkpoint live under ``--target``, so a restarted command resumes.
    After every micro-batch the current answer becomes the newest version of
    ``<target>/table``; rows put aside go to ``<target>/quarantine``. Of store
    stock and funnel facts, only the days that the micro-batch touched are written.
    """
    table, make, publish_answer = _STREAMS[args.stream]
    root = args.target.rstrip("/")
    job = make(spark, f"{root}/state")
    job.after_batch = lambda done, added: publish_answer(spark, args, done, added, root)
    source = stream_path(spark, table_path(args.input, table), TABLES[table])
    query = job.start(source, f"{root}/checkpoint", processing_time=args.every)
    query.awaitTermination()
    return root


COMMANDS = {
    "price-book": price_book,
    "price-patch": price_patch,
    "daily-update": daily_update,
    "warehouse-snapshot": warehouse_snapshot,
    "store-snapshot": store_snapshot,
    "store-history": store_history,
    "funnel-backfill": funnel_backfill,
    "card-requests": card_requests,
    "discount-requests": discount_requests,
    "sale-requests": sale_requests,
    "deliver": deliver,
    "stream": stream,
}


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--input", required=True, help="folder of <name>.parquet extracts")
    parser.add_argument("--workbooks", help="read sheets from this folder of .xlsx workbooks instead")
    parser.add_argument("--target", required=True, help="root of the published table")
    parser.add_argument("--as-of", help="run date, yyyy-MM-dd (default: today)")
    parser.add_argument("--start-date", help="sale start, yyyy-MM-dd (default: today at UTC+3)")
    parser.add_argument("--partner-id", help="marketplace-B partner id")
    parser.add_argument("--size", type=int, default=None, help="items per request")
    parser.add_argument("--sender", help="deliver: module:function called as send(kind, request_id, body)")
    parser.add_argument("--address", action="append", help="deliver: kind=URL that requests of a kind are posted to")
    parser.add_argument("--senders", type=int, default=32, help="deliver: tasks that send at the same time")
    parser.add_argument("--stream", choices=sorted(_STREAMS), help="stream: which stream to run")
    parser.add_argument("--every", help="stream: trigger interval such as '5 minutes' (default: run once)")
    args = parser.parse_args(argv)
    if args.command == "discount-requests" and args.size is None:
        args.size = repricing.DISCOUNT_BATCH
    return args


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    args = parse(sys.argv[1:] if argv is None else argv)
    session = spark or build_session()
    path = COMMANDS[args.command](session, args)
    print(path)
    return path


if __name__ == "__main__":
    main()
