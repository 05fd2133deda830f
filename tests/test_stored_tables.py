"""Tests that stored tables stay consistent after duplicate, late and interrupted deliveries."""

from datetime import date

import pytest

from sizerun.jobs.current_catalog import CurrentCatalog
from sizerun.jobs.ingest import ingest_feed, validate_listings
from sizerun.jobs.size_row_tables import AppendOnlySizeRows, DailySizeRows
from tests.builders import (
    feed_lines,
    make_dataframe,
    hours_after_start,
    listing,
    update,
    values,
)


def test_ingest_overwrites_records_and_quarantine(spark, tmp_path):
    # The malformed JSON lines are synthetic test data.
    initial_lines = feed_lines(['{"mrp":1}', "oops", "oops"])
    ingest_feed(make_dataframe(spark, "feed_lines", initial_lines), str(tmp_path))
    ingest_feed(
        make_dataframe(spark, "feed_lines", feed_lines(['{"mrp":2}', "{"])),
        str(tmp_path),
    )
    assert values(spark.read.parquet(f"{tmp_path}/records"), "mrp") == [("2",)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert values(quarantine_df, "file_name", "line_id", "corrupt_record") == [
        ("week-1.json", 1, "{")
    ]


def test_every_listing_is_accepted_unchanged_or_quarantined(spark, tmp_path):
    valid_listing = listing(1, brand_name=" Acme ", rating="4.50")
    raw_df = make_dataframe(spark, "listings", [valid_listing, listing(2, mrp="")])
    result = validate_listings(raw_df, str(tmp_path))
    assert values(result.accepted) == values(
        make_dataframe(spark, "listings", [valid_listing])
    )
    assert values(result.quarantined, "listing_id", "reasons") == [(2, "bad_price")]


def test_append_continues_id_sequence_and_is_idempotent(spark, tmp_path):
    table = AppendOnlySizeRows(spark, str(tmp_path))
    table.load(make_dataframe(spark, "listings", [listing(1, total_sizes="34B")]))
    updates_df = make_dataframe(
        spark,
        "listing_updates",
        [
            update(1, total_sizes="34B"),
            update(9, total_sizes="XL, 42D"),
            update(4, total_sizes="XL, 42D"),
            update(4, total_sizes="XL, 42D"),
            update(
                5, total_sizes="34B", scraped_at=hours_after_start(1 / 3_600_000_000)
            ),
            update(2, total_sizes="44D", is_removed=True),
        ],
    )
    table.apply(updates_df)
    # Delete the _SUCCESS marker to simulate a job failing partway through the write.
    (tmp_path / "delivery-0000000001" / "_SUCCESS").unlink()
    assert table.read().count() == 1
    for _ in range(2):
        table.apply(updates_df)
        assert values(
            table.read(), "sales_id", "origin", "source_id", "size_pos", "size"
        ) == [
            (1, "listings", 1, 0, "34B"),
            (2, "updates", 4, 1, "42D"),
            (3, "updates", 5, 0, "34B"),
        ]


def test_backfill_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    def get_partition_files(day):
        return {
            (path, path.stat().st_mtime_ns)
            for path in tmp_path.glob(f"crawl_day={day}/*")
        }

    table = DailySizeRows(spark, str(tmp_path))
    crawl_times = [hours_after_start(0), hours_after_start(24), None]
    listings = [
        listing(i, scraped_at=crawl_time) for i, crawl_time in enumerate(crawl_times)
    ]
    table.load(make_dataframe(spark, "listings", listings))
    unchanged_files = get_partition_files("2025-03-03")
    replaced_files = get_partition_files("2025-03-04")
    late_updates_df = make_dataframe(
        spark,
        "listing_updates",
        [
            update(1, scraped_at=hours_after_start(47.9)),
            update(2, scraped_at=hours_after_start(48)),
            update(3, scraped_at=None, color="Red"),
            update(4, scraped_at=hours_after_start(0)),
            update(5, scraped_at=hours_after_start(1), total_sizes="XL"),
        ],
    )
    assert set(table.apply(late_updates_df)) == {None, "2025-03-04", "2025-03-05"}
    assert table.apply(late_updates_df) == []
    assert get_partition_files("2025-03-03") == unchanged_files and get_partition_files(
        "2025-03-04"
    ).isdisjoint(replaced_files)
    assert values(table.read().groupBy("crawl_day").count()) == [
        (None, 8),
        (date(2025, 3, 3), 4),
        (date(2025, 3, 4), 8),
        (date(2025, 3, 5), 4),
    ]
    assert values(table.read(), "sales_id") == [
        (sales_id,) for sales_id in range(1, 25)
    ]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_current_catalog_is_independent_of_delivery_order(spark, tmp_path, order):
    deliveries = [
        [
            update(10, offer_id=1, scraped_at=hours_after_start(0)),
            update(11, offer_id=2, scraped_at=hours_after_start(9), is_removed=True),
            update(12, offer_id=3, scraped_at=hours_after_start(5), is_removed=True),
            update(19, offer_id=4, scraped_at=hours_after_start(1)),
        ],
        [
            update(13, offer_id=2, scraped_at=hours_after_start(8)),
            update(14, offer_id=3, scraped_at=hours_after_start(6), mrp=None),
            update(15, offer_id=4, scraped_at=hours_after_start(1)),
            update(16, offer_id=None),
            update(17, scraped_at=None),
        ],
    ]
    catalog = CurrentCatalog(spark, str(tmp_path))
    catalog.load(
        make_dataframe(spark, "listings", [listing(i, offer_id=i) for i in (1, 2, 3)])
    )
    for index in order:
        catalog.apply(make_dataframe(spark, "listing_updates", deliveries[index]))
    assert values(catalog.read(), "offer_id", "origin", "source_id", "mrp") == [
        (1, "listings", 1, "40"),
        (3, "updates", 14, None),
        (4, "updates", 15, "40"),
    ]
    assert values(catalog.rejected.read(), "update_id") == [(16,), (17,)]


def test_backfill_retry_restores_partition_after_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    table = DailySizeRows(spark, str(tmp_path / "rows"))
    table.load(
        make_dataframe(
            spark,
            "listings",
            [listing(1), listing(2, scraped_at=hours_after_start(30))],
        )
    )
    late_updates_df = make_dataframe(
        spark, "listing_updates", [update(1, scraped_at=hours_after_start(2))]
    )

    def clear_partition_and_fail(df, overwrite_mode):
        for file in (
            tmp_path / "rows" / f"crawl_day={hours_after_start(0).date()}"
        ).iterdir():
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_write", clear_partition_and_fail)
        table.apply(late_updates_df)
    table.apply(late_updates_df)
    assert values(table.read(), "sales_id") == [
        (sales_id,) for sales_id in range(1, 13)
    ]
