"""Tests for streaming jobs: incremental batches, duplicate records and crash recovery."""

import shutil
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.shop import make_staged_line
from tests.support import assert_same_rows, rows, fetch_sql_rows
from tillstar.errors import InputError
from tillstar.operators.keys import foreign_key_violations
from tillstar.queries.common_sql import FEED
from tillstar.queries.streams import stream_load_warehouse
from tillstar.sources.store import Draft, TableStore
from tillstar.sources.warehouse import star_from_snapshot
from tillstar.streaming import totals
from tillstar.streaming.exports import ExportCleaner
from tillstar.streaming.loading import FirstSeenCustomers, WarehouseLoader


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    def run_batch(job, *lines):
        filename = f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(
            shop.make_arrow_table("staged_order_lines", lines), inbox / filename
        )
        job.catch_up(str(inbox))
        return job.result()

    return run_batch


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [(totals.DailySales, "line_count", 3), (FirstSeenCustomers, "first_line_id", 1)],
)
def test_lines_are_processed_exactly_once_after_crash(
    store, deliver, monkeypatch, published, kind, column, expected
):
    deliver(kind(store), make_staged_line(2))
    original_publish = Draft.publish

    def simulate_crash(txn):
        if published:
            original_publish(txn)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", simulate_crash)
        deliver(kind(store), make_staged_line(1), make_staged_line(2))
    assert rows(deliver(kind(store), make_staged_line(3)), column) == [(expected,)]


def test_job_does_not_resume_without_checkpoint(spark, store, deliver, tmp_path):
    deliver(totals.DailySales(store), make_staged_line(1))
    shutil.copytree(
        store.location, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(InputError, match="checkpoint"):
        deliver(
            totals.DailySales(TableStore(spark, tmp_path / "copy")), make_staged_line(2)
        )


def test_deduplication_state_survives_compaction(spark, store, deliver, monkeypatch):
    monkeypatch.setattr("tillstar.sources.store.MAX_FOLDERS", 1)
    job = totals.RegionKpis(store, shop.star(spark, []).customers)
    for n in (1, 2, 3):
        result = deliver(
            job, *[make_staged_line(i, order_id=f"O-{i % 2}") for i in range(n)]
        )
    assert rows(result) == [("West", Decimal("31.5"), 2, 1, 1)]
    assert len(store.snapshot().tables["seen_lines"].folders) == 1


def test_late_arriving_line_upserts_only_affected_date(spark, store, deliver):
    job = totals.DailySales(store)
    deliver(job, make_staged_line(1, order_date="2019-01-01"), make_staged_line(2))
    result = deliver(job, make_staged_line(3, order_date="2019-01-01"))
    expected = [(date(2019, 1, 1), 2), (date(2025, 2, 3), 1)]
    assert rows(result, "order_date", "line_count") == expected
    [upsert_folder] = store.snapshot().tables["daily_sales"].upserts
    assert spark.read.parquet(f"{store.location}/{upsert_folder}").count() == 1


def test_refund_changes_top_product(store, deliver):
    job = totals.TopProductPerCity(store)
    initial_df = deliver(
        job,
        make_staged_line(1),
        make_staged_line(2, product_name="Pad", sales=Decimal(4)),
    )
    assert rows(initial_df, "product_name") == [("Pen",)]
    assert rows(deliver(job, make_staged_line(3, sales=Decimal(-9)))) == [
        ("Peveness", "Pad", 4)
    ]


def test_running_job_processes_new_files(store, inbox):
    job = totals.IngestionMonitor(store)
    query = job.start(str(inbox), max_files=1)
    try:
        for n in (1, 2):
            pq.write_table(
                shop.make_arrow_table("staged_order_lines", [make_staged_line(n)]),
                inbox / ".part",
            )
            (inbox / ".part").rename(inbox / f"{n}.parquet")
            query.processAllAvailable()
            assert rows(job.result(), "recorded_hour", "line_count") == [(9, n)]
    finally:
        query.stop()


def test_loader_quarantines_invalid_lines_and_preserves_referential_integrity(
    warehouse, deliver
):
    job = WarehouseLoader(warehouse)
    invalid_line = make_staged_line(6, order_date="3/2/2025")
    deliver(job, make_staged_line(5), invalid_line)
    out_of_order_line = make_staged_line(1, product_name="Earlier", customer_id="C-2")
    result = deliver(job, make_staged_line(5), invalid_line, out_of_order_line)
    assert rows(result, "line_id", "sales_id", "time_id") == [(1, 2, 1), (5, 1, 1)]
    assert rows(warehouse.star().products, "product_name") == [("Pen",)]
    quarantined = rows(
        warehouse.read("unloadable_lines"), "line_id", "order_date", "fault"
    )
    assert quarantined == [(6, "3/2/2025", "bad_order_date")]
    for version in range(1, warehouse.latest_version() + 1):
        star = star_from_snapshot(warehouse.snapshot(version))
        assert foreign_key_violations(star, facts=star.facts).isEmpty()


def test_streamed_facts_match_loadable_lines(spark, awkward):
    loaded_df = stream_load_warehouse(spark, awkward)
    columns = "line_id, order_id, product_id, customer_id, ship_mode, sales::DOUBLE"
    sql = f"SELECT {columns}, order_date, ship_date FROM {FEED} WHERE loadable"
    expected = fetch_sql_rows(awkward, sql)
    assert_same_rows(rows(loaded_df.drop("sales_id", "time_id")), expected)
    assert rows(loaded_df, "sales_id") == [(n + 1,) for n in range(len(expected))]
    keys = set(rows(loaded_df, "time_id", "order_date", "ship_date"))
    assert len(keys) == len({key[0] for key in keys}) == len({key[1:] for key in keys})


def test_incoming_exports_are_cleaned_quarantined_and_reconciled(store, inbox):
    # The invalid and malformed records are synthetic test data.
    valid, invalid = (
        shop.csv_line(shop.make_raw_line(0, sales=text)) for text in ("2.5", "$2")
    )
    for filename, records in {
        "a.csv": [valid, "", invalid, '"open'],
        "b.csv": [valid],
    }.items():
        (inbox / filename).write_text("\n".join([shop.HEADER, *records]))
        ExportCleaner(store).catch_up(str(inbox))
    file_stats = [
        ("a.csv", 3, 1, 1, 1, Decimal("2.5")),
        ("b.csv", 1, 0, 0, 1, Decimal("2.5")),
    ]
    assert rows(store.read("file_accounts")) == file_stats
    assert (
        rows(store.read("clean_lines"), "line_no", "order_month_year")
        == [(2, "2021-01")] * 2
    )
    quarantined = [
        ("a.csv", 4, invalid, "bad_sales"),
        ("a.csv", 5, '"open', "malformed"),
    ]
    assert rows(store.read("quarantine")) == quarantined
