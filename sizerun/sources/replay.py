"""Replay archived feeds to rebuild a job's output.

Rows are replayed unchanged, in consecutive deliveries that preserve arrival order.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_deliveries(
    archive: DataFrame, arrival: Column, count: int
) -> Iterator[DataFrame]:
    """Split an archive into `count` equal-width ranges of `arrival`, a non-null integer column."""
    first, last = archive.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        yield archive
        return
    span = last - first + 1
    for index in range(count):
        start = first + span * index // count
        end = first + span * (index + 1) // count
        if start < end:
            yield archive.filter(arrival.between(start, end - 1))


def split_updates_into_deliveries(
    updates: DataFrame, count: int
) -> Iterator[DataFrame]:
    """Split archived updates into deliveries by `received_at`."""
    return split_into_deliveries(updates, F.unix_micros("received_at"), count)


def land_updates(updates: DataFrame, folder: str) -> None:
    """Append updates to a landing folder as Parquet files."""
    updates.write.mode("append").parquet(folder)


def land_feed_lines(feed_lines: DataFrame, folder: str) -> None:
    """Append archived lines to a landing folder as line-delimited JSON files."""
    feed_lines.select("raw_line").write.mode("append").text(folder, lineSep="\n")
