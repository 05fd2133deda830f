"""Tests that streaming jobs keep state across batches and recover from pre-commit failures."""

from pathlib import Path

import pytest

from sizerun.sources.json_feed import read_lines
from sizerun.sources.replay import land_updates
from sizerun.sources.tables import stream_updates
from sizerun.streaming import offer_state
from sizerun.streaming.feed import FeedSizeRows
from sizerun.streaming.updates import DailySanctions, UpdateDedup
from tests.builders import make_dataframe, hours_after_start, listing, update, values

SOLD_OUT = {"available_size": "34B"}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_with_batch_replay(job, source_df):
    """Process available input, then delete the new checkpoint commits and rerun to replay it."""
    commit_glob = "checkpoints/*/commits/*"
    existing_commits = set(Path(job.folder).glob(commit_glob))
    job.catch_up(source_df)
    new_commits = set(Path(job.folder).glob(commit_glob)) - existing_commits
    assert new_commits
    for commit in new_commits:
        commit.unlink()
    job.catch_up(source_df)


def process_batches(job, *batches):
    landing_dir = f"{job.folder}-landing"
    for batch in batches:
        land_updates(make_dataframe(job.spark, "listing_updates", batch), landing_dir)
        run_with_batch_replay(job, stream_updates(job.spark, landing_dir))
    return job.read()


def test_feed_records_are_deduplicated_across_batches(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = FeedSizeRows(spark, folder)
    # The truncated line is synthetic test data.
    files = {
        "a.json": '{"total_sizes":"42D, 42D","offer_id":1}\n{"total_si',
        "b.json": '{"offer_id":"1","total_sizes":"42D, 42D","badge":1}\n{"total_sizes":"34B"}',
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
        run_with_batch_replay(job, read_lines(spark.readStream, str(landing_dir)))
    assert values(job.read(), "size") == [("34B",), ("42D",), ("42D",)]
    assert values(spark.read.parquet(f"{folder}/quarantine")) == [
        ("a.json", '{"total_si')
    ]


def test_dedup_removes_duplicates_and_quarantines_late_updates(spark, folder):
    first_batch = [
        update(1, scraped_at=hours_after_start(52)),
        update(2, scraped_at=hours_after_start(100)),
    ]
    second_batch = [
        update(3, scraped_at=hours_after_start(52), received_at=hours_after_start(100)),
        update(
            4,
            scraped_at=hours_after_start(52),
            received_at=hours_after_start(100),
            is_removed=False,
        ),
        update(
            5, scraped_at=hours_after_start(51.999), received_at=hours_after_start(100)
        ),
        update(
            6, scraped_at=hours_after_start(900), received_at=hours_after_start(100)
        ),
        update(7, scraped_at=None, received_at=hours_after_start(100)),
    ]
    deduplicated_df = process_batches(
        UpdateDedup(spark, folder), first_batch, first_batch[1:], second_batch
    )
    assert values(deduplicated_df, "scraped_at", "is_removed") == [
        (hours_after_start(52), None),
        (hours_after_start(52), False),
        (hours_after_start(100), None),
    ]
    assert values(spark.read.parquet(f"{folder}/set_aside"), "update_id") == [
        (5,),
        (6,),
        (7,),
    ]


def test_dedup_accepts_pre_epoch_timestamps(spark, folder):
    crawl_times = [
        hours_after_start(-600_000),
        hours_after_start(-500_000),
        hours_after_start(0),
    ]
    batches = [
        [update(i, scraped_at=crawl_time)] for i, crawl_time in enumerate(crawl_times)
    ]
    deduplicated_df = process_batches(UpdateDedup(spark, folder), *batches)
    assert values(deduplicated_df, "scraped_at") == [
        (crawl_time,) for crawl_time in crawl_times
    ]


def test_out_of_order_files_cause_no_data_loss(spark, folder):
    batches = [
        [
            update(hour, scraped_at=hours_after_start(hour), **SOLD_OUT)
            for hour in batch_hours
        ]
        for batch_hours in ([900, 0], [500], [0, 100], [1, 900], [100, 300])
    ]
    crawl_hours = [0, 1, 100, 300, 500, 900]
    dedup_job = UpdateDedup(spark, folder)
    assert values(process_batches(dedup_job, *batches), "scraped_at") == [
        (hours_after_start(hour),) for hour in crawl_hours
    ]
    assert dedup_job.seen.history().count() == len(crawl_hours)
    daily_job = DailySanctions(spark, f"{folder}-daily")
    daily_job.catch_up(stream_updates(spark, f"{folder}-landing", maxFilesPerTrigger=2))
    assert values(daily_job.read(), "crawl_day", "sanctions") == [
        (hours_after_start(hour).date(), 2 if hour == 1 else 1)
        for hour in crawl_hours[1:]
    ]


def test_daily_counts_accumulate_across_batches(spark, folder):
    first_batch = [update(1, **SOLD_OUT)]
    second_batch = [
        update(2, **SOLD_OUT),
        update(3, scraped_at=hours_after_start(23)),
        update(4, scraped_at=hours_after_start(24)),
    ]
    assert values(
        process_batches(DailySanctions(spark, folder), first_batch, second_batch)
    ) == [
        (hours_after_start(0).date(), "Shop A", 2, 0, 1),
        (hours_after_start(24).date(), "Shop A", 1, 0, 0),
    ]


def test_alerts_ignore_stale_and_unchanged_updates(spark, folder):
    first_batch = [update(1), update(2, scraped_at=hours_after_start(5))]
    second_batch = [
        update(
            3,
            scraped_at=hours_after_start(4),
            received_at=hours_after_start(6),
            **SOLD_OUT,
        ),
        update(4, scraped_at=hours_after_start(7), **SOLD_OUT),
        update(4, scraped_at=hours_after_start(7), **SOLD_OUT),
        update(5, scraped_at=hours_after_start(8), total_sizes=None, is_removed=True),
    ]
    alerts_df = process_batches(
        offer_state.StatusAlerts(spark, folder), first_batch, second_batch
    )
    assert values(alerts_df, "update_id", "old_status", "new_status") == [
        (1, None, "OK"),
        (4, "OK", "Sanction"),
        (5, "Sanction", "Removed"),
    ]


def test_scoreboard_retracts_superseded_versions(spark, folder):
    job = offer_state.RetailerScoreboard(spark, folder)
    job.load(make_dataframe(spark, "listings", [listing(1), listing(2, offer_id=2)]))
    first_batch = [
        update(1, scraped_at=hours_after_start(2), retailer=None, **SOLD_OUT),
        update(2, scraped_at=hours_after_start(2), offer_id=2, is_removed=True),
    ]
    second_batch = [
        update(3, scraped_at=hours_after_start(1), offer_id=2),
        update(4, offer_id=3, retailer=None, total_sizes=None),
    ]
    assert values(process_batches(job, first_batch, second_batch)) == [
        (None, 2, 0, 0, 1, 1)
    ]


def test_batch_retry_recovers_from_failure_between_writes(spark, folder, monkeypatch):
    job = offer_state.RetailerScoreboard(spark, folder)
    job.load(make_dataframe(spark, "listings", [listing(1)]))
    batch_df = make_dataframe(
        spark,
        "listing_updates",
        [update(1, scraped_at=hours_after_start(1), **SOLD_OUT)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(job.boards, "write", lambda df, number: None)
        job.process(batch_df, 0)
    job.process(batch_df, 0)
    assert values(job.read()) == [("Shop A", 1, 0, 0, 1, 0)]


def test_price_change_is_flagged_once_per_update(spark, folder):
    job = offer_state.PriceChanges(spark, folder)
    job.load(make_dataframe(spark, "listings", [listing(1)]))
    price_drop = update(1, scraped_at=hours_after_start(1), mrp="30")
    first_batch = [
        price_drop,
        update(2, scraped_at=hours_after_start(1), mrp="40.00"),
        update(3, mrp="10"),
    ]
    flagged_df = process_batches(
        job, first_batch, [price_drop, {**price_drop, "update_id": 4}]
    )
    assert values(flagged_df, "update_id", "brand_name", "price_ratio") == [
        (1, "acme", 0.75),
        (4, "acme", 0.75),
    ]


def test_recovery_matches_sanction_regardless_of_arrival_order(spark, folder):
    first_batch = [
        update(1, offer_id=1, **SOLD_OUT),
        update(2, offer_id=2, **SOLD_OUT),
        update(3, offer_id=3, scraped_at=hours_after_start(30)),
    ]
    second_batch = [
        update(
            4,
            offer_id=3,
            scraped_at=hours_after_start(10),
            received_at=hours_after_start(40),
            **SOLD_OUT,
        ),
        update(5, offer_id=1, scraped_at=hours_after_start(72)),
        update(6, offer_id=2, scraped_at=hours_after_start(72.001)),
    ]
    assert values(
        process_batches(
            offer_state.SanctionRecoveries(spark, folder), first_batch, second_batch
        )
    ) == [
        (1, hours_after_start(0), hours_after_start(72)),
        (2, hours_after_start(0), None),
        (3, hours_after_start(10), hours_after_start(30)),
    ]


def test_running_job_processes_new_files(spark, tmp_path, folder):
    landing_dir = str(tmp_path / "landing")
    job = offer_state.StatusAlerts(spark, folder)
    land_updates(make_dataframe(spark, "listing_updates", [update(1)]), landing_dir)
    (query,) = job.start(stream_updates(spark, landing_dir))
    try:
        query.processAllAvailable()
        next_update = update(2, scraped_at=hours_after_start(1), **SOLD_OUT)
        land_updates(
            make_dataframe(spark, "listing_updates", [next_update]), landing_dir
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "new_status") == [("OK",), ("Sanction",)]


@pytest.mark.parametrize(
    "job", [offer_state.RetailerScoreboard, offer_state.PriceChanges]
)
def test_job_raises_if_required_listings_are_not_loaded(spark, folder, job):
    with pytest.raises(RuntimeError, match="load the listings"):
        job(spark, folder).process(
            make_dataframe(spark, "listing_updates", [update(1)]), 0
        )
