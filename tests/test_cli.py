from __future__ import annotations

import contextlib
import datetime as dt
import io
from pathlib import Path

import pytest

from shelfwise import cli
from shelfwise.plans import pricing
from shelfwise.schemas import PRICE_BOOK
from shelfwise.sinks.jdbc import replace_statements, upsert_statements
from shelfwise.sinks.publish import committed_versions, read_current
from shelfwise.sources.tables import read_table
from tests.support import write_xlsx


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_price_book_command_publishes_and_is_idempotent(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    target = f"{scratch}/price_book"
    args = ["price-book", "--input", folder, "--target", target, "--as-of", "2025-03-15"]
    cli.main(args, spark)
    first = _rows(read_current(spark, target, PRICE_BOOK))
    expected = pricing.price_book_refresh_job(spark, folder, dt.date(2025, 3, 15))
    assert first == _rows(expected)
    cli.main(args, spark)
    assert len(committed_versions(spark, target)) == 2
    assert _rows(read_current(spark, target, PRICE_BOOK)) == first
    assert read_current(spark, f"{target}_quarantine") is not None


def test_snapshot_and_request_commands(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    for command, extra in [
        ("store-snapshot", ["--as-of", "2025-03-15"]),
        ("store-history", []),
        ("warehouse-snapshot", ["--as-of", "2025-03-15"]),
        ("funnel-backfill", []),
        ("card-requests", []),
        ("discount-requests", []),
        ("sale-requests", ["--partner-id", "p1", "--start-date", "2025-03-15", "--size", "50"]),
    ]:
        target = f"{scratch}/{command}"
        cli.main([command, "--input", folder, "--target", target, *extra], spark)
        assert read_current(spark, target).count() > 0
    journey = read_table(spark, folder, "journey")
    assert read_current(spark, f"{scratch}/funnel-backfill").count() == journey.count()


def test_jdbc_read_options():
    from shelfwise.sources.jdbc import read_options

    base = {"user": "u", "driver": "org.example.Driver"}
    split = read_options("jdbc:x", "t", base, "EndPeriod", ("2025-01-01", "2025-03-31"), 16)
    assert split["partitionColumn"] == "EndPeriod" and split["numPartitions"] == "16"
    assert (split["lowerBound"], split["upperBound"]) == ("2025-01-01", "2025-03-31")
    assert split["user"] == "u" and split["dbtable"] == "t"
    whole = read_options("jdbc:x", "t", base, "EndPeriod", (None, None))
    assert "partitionColumn" not in whole


def test_jdbc_statements():
    assert replace_statements("t", "s", ["a", "b"]) == ["DELETE FROM t", "INSERT INTO t (a, b) SELECT a, b FROM s"]
    pg = upsert_statements("book", "stage", ["mdc", "price"], ["mdc"], "postgresql")
    assert pg == [
        "INSERT INTO book (mdc, price) SELECT mdc, price FROM stage "
        "ON CONFLICT (mdc) DO UPDATE SET price = EXCLUDED.price"
    ]
    merge = upsert_statements("book", "stage", ["mdc", "price"], ["mdc"], "ansi")[0]
    assert merge.startswith("MERGE INTO book t USING stage s ON t.mdc = s.mdc")


def accept_all(kind, request_id, body):
    """A sender for the test: every request succeeds."""
    return 200, '{"successCount":1,"errorCount":0}'


def test_deliver_command_sends_only_pending(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    requests = f"{scratch}/requests"
    cli.main(["discount-requests", "--input", folder, "--target", requests], spark)
    replies = f"{scratch}/replies"
    args = ["deliver", "--input", requests, "--target", replies, "--sender", "tests.test_cli:accept_all"]
    cli.main(args, spark)
    first = read_current(spark, replies).count()
    assert first == read_current(spark, requests).count() > 0
    cli.main(args, spark)
    assert read_current(spark, replies).count() == first


def test_stream_command_runs_once_without_trigger(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    target = f"{scratch}/stream"
    cli.main(["stream", "--stream", "store-balances", "--input", folder, "--target", target], spark)
    published = read_current(spark, f"{target}/table").select("date", "mdc", "store_number", "eop_u")
    expected = cli.stock.store_stock_history_job(spark, folder).select(*published.columns)
    assert published.count() == expected.count() and published.exceptAll(expected).isEmpty()


def test_price_book_stream_publishes_the_book_and_its_quarantine(spark, data_root, scratch):
    folder, day = str(data_root / "sf0.001"), dt.date(2025, 3, 15)
    target = f"{scratch}/stream"
    cli.main(["stream", "--stream", "price-book", "--input", folder, "--target", target, "--as-of", str(day)], spark)
    book = read_current(spark, f"{target}/table")
    expected = cli.pricing.price_book_refresh_job(spark, folder, as_of=day)
    assert book.count() == expected.count() and book.exceptAll(expected).isEmpty()
    quarantine = cli.pricing.price_book_quarantine_job(spark, folder, as_of=day)
    assert read_current(spark, f"{target}/quarantine").count() == quarantine.count()


@pytest.mark.parametrize("name", ["cost", "funnel", "request-status"])
def test_other_streams_publish_their_answer(spark, data_root, scratch, name):
    folder, target = str(data_root / "sf0.001"), f"{scratch}/{name}"
    cli.main(["stream", "--stream", name, "--input", folder, "--target", target], spark)
    job = {
        "cost": cli.pricing.top_cost_per_sku_job,
        "funnel": cli.funnel.funnel_views_backfill_job,
        "request-status": cli.responses.request_status_job,
    }[name]
    assert read_current(spark, f"{target}/table").count() == job(spark, folder).count()


def test_price_patch_keeps_the_old_book_readable(spark, data_root, scratch):
    folder, target = str(data_root / "sf0.001"), f"{scratch}/book"
    cli.main(["price-patch", "--input", folder, "--target", target], spark)
    before = read_current(spark, target).count()
    # A made-up workbook without two of its required columns.
    write_xlsx(f"{scratch}/patch/a.xlsx", "main", [["nm_id", "price"], [3, 300]])
    with pytest.raises(ValueError, match="a.xlsx: mdc, discount"):
        cli.main(["price-patch", "--input", folder, "--workbooks", f"{scratch}/patch", "--target", target], spark)
    assert read_current(spark, target).count() == before > 0


def test_store_history_is_partitioned_by_day(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    path = cli.main(["store-history", "--input", folder, "--target", f"{scratch}/h"], spark)
    day = read_current(spark, f"{scratch}/h").where("date = DATE'2025-03-15'")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        day.explain("formatted")
    assert "PartitionFilters: [isnotnull(date" in buf.getvalue()
    assert day.count() == cli.stock.store_snapshot_refresh_job(spark, folder, dt.date(2025, 3, 15)).count()
    assert path.startswith(f"{scratch}/h/v")
    days = [folder for folder in Path(path).iterdir() if folder.is_dir()]
    assert days and all(len(list(folder.glob("*.parquet"))) <= 2 for folder in days)


def test_funnel_backfill_refuses_workbooks_without_views(spark, data_root, scratch):
    folder, target = str(data_root / "sf0.001"), f"{scratch}/facts"
    cli.main(["funnel-backfill", "--input", folder, "--target", target], spark)
    before = read_current(spark, target)
    # A made-up export that lacks the column of views.
    write_xlsx(f"{scratch}/w/a.xlsx", "Товары", [["title"], ["Артикул WB", "Дата"], ["11", "2025-01-14"]])
    with pytest.raises(ValueError, match="a.xlsx: Показы"):
        cli.main(["funnel-backfill", "--input", folder, "--workbooks", f"{scratch}/w", "--target", target], spark)
    after = read_current(spark, target)
    assert after.inputFiles() == before.inputFiles()


def test_commands_read_workbooks(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    # Made-up discount and sale workbooks, one of them without a required column.
    write_xlsx(f"{scratch}/disc/a.xlsx", "main", [["mdc", "nm_id", "price", "discount"], ["A", 1, 100, 5], ["B", 2, 200, 10]])
    out = cli.main(["discount-requests", "--input", folder, "--workbooks", f"{scratch}/disc", "--target", f"{scratch}/dr"], spark)
    body = read_current(spark, f"{scratch}/dr").collect()[0].body
    assert body == '{"data":[{"nmID":1,"price":100,"discount":5},{"nmID":2,"price":200,"discount":10}]}'
    assert out.startswith(f"{scratch}/dr/v")
    write_xlsx(f"{scratch}/disc/b.xlsx", "main", [["nm_id", "price"], [3, 300]])
    with pytest.raises(ValueError, match="b.xlsx: mdc, discount"):
        cli.main(["discount-requests", "--input", folder, "--workbooks", f"{scratch}/disc", "--target", f"{scratch}/dr"], spark)
    write_xlsx(f"{scratch}/sale/s.xlsx", "main", [["mdc", "nm_id", "price", "sale_price"], ["A", "007", 10.5, "8"]])
    cli.main(["sale-requests", "--input", folder, "--workbooks", f"{scratch}/sale", "--target", f"{scratch}/sr",
              "--partner-id", "p1", "--start-date", "2025-03-15"], spark)
    req = read_current(spark, f"{scratch}/sr").collect()[0]
    assert req.request_id == "sale:s.xlsx#1" and '"parent_sku":"007"' in req.body


def test_a_failed_load_stops_no_other(spark, data_root, scratch):
    """After the last day of the balances only the store snapshot has nothing to publish."""
    folder = str(data_root / "sf0.001")
    args = ["daily-update", "--input", folder, "--target", f"{scratch}/all", "--as-of"]
    cli.main([*args, "2025-03-15"], spark)
    before = read_current(spark, f"{scratch}/all/store_snapshot_refresh").count()
    with pytest.raises(RuntimeError, match=r"^store_snapshot_refresh: [^\n]*$"):
        cli.main([*args, "2025-04-05"], spark)
    assert read_current(spark, f"{scratch}/all/store_snapshot_refresh").count() == before
    report = {r.load: r for r in read_current(spark, f"{scratch}/all/report").collect()}
    assert [name for name, r in report.items() if not r.succeeded] == ["store_snapshot_refresh"]
    assert report["funnel_views_backfill"].rows_out == read_table(spark, folder, "journey").count()
    assert report["store_snapshot_refresh"].rows_out is None and len(report) == 4
