"""Queries that rebuild a streaming job's output by replaying the archived feed through it.

The archive is split into several deliveries, and the job resumes from its checkpoint for each one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.plans import inputs
from sizerun.sources import replay
from sizerun.sources.json_feed import read_lines
from sizerun.sources.tables import stream_updates
from sizerun.sources.workspace import new_folder
from sizerun.streaming import offer_state
from sizerun.streaming.feed import FeedSizeRows
from sizerun.streaming.job import StreamJob
from sizerun.streaming.updates import DailySanctions, UpdateDedup

_DELIVERIES = 3


def stream_feed_size_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored size rows for each distinct record in the JSON feed."""
    job = FeedSizeRows(
        spark, new_folder(spark, "feed-rows"), inputs.aliases(spark, data_dir)
    )
    landing_dir = new_folder(spark, "landing")
    archive = inputs.feed_lines(spark, data_dir)
    for delivery in replay.split_into_deliveries(
        archive, F.col("line_id"), _DELIVERIES
    ):
        replay.land_feed_lines(delivery, landing_dir)
        job.catch_up(read_lines(spark.readStream, landing_dir))
    return job.read()


def stream_update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated updates, excluding late arrivals."""
    return _replay_updates(
        UpdateDedup(spark, new_folder(spark, "update-dedup")), data_dir
    )


def stream_daily_sanctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Extra Large bra warnings and sanctions in the updates by retailer and day."""
    return _replay_updates(
        DailySanctions(spark, new_folder(spark, "daily-sanctions")), data_dir
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each update that changes its offer's status."""
    return _replay_updates(
        offer_state.StatusAlerts(spark, new_folder(spark, "alerts")), data_dir
    )


def stream_retailer_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each retailer's active offers by status after applying all updates."""
    job = offer_state.RetailerScoreboard(spark, new_folder(spark, "scoreboard"))
    job.load(inputs.listings(spark, data_dir))
    return _replay_updates(job, data_dir)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates whose list price differs from the price in the offer's latest listing."""
    aliases = inputs.aliases(spark, data_dir)
    job = offer_state.PriceChanges(spark, new_folder(spark, "price-changes"), aliases)
    job.load(inputs.listings(spark, data_dir))
    return _replay_updates(job, data_dir)


def stream_sanction_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sanction in the updates, with the offer's recovery time if within three days."""
    job = offer_state.SanctionRecoveries(spark, new_folder(spark, "recoveries"))
    return _replay_updates(job, data_dir)


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    landing_dir = new_folder(job.spark, "landing")
    for delivery in replay.split_updates_into_deliveries(
        inputs.updates(job.spark, data_dir), _DELIVERIES
    ):
        replay.land_updates(delivery, landing_dir)
        job.catch_up(stream_updates(job.spark, landing_dir))
    return job.read()
