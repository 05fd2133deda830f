"""Test schema evolution (new fields, type changes) in the archive. Malformed lines are synthetic."""

import pytest

from sizerun.jobs.feed_archive import FeedArchive
from sizerun.plans import stored
from tests.builders import (
    feed_lines,
    make_dataframe,
    sort_rows,
    records,
    values,
    write_tables,
)
from tests.feed_model import expected_archived_rows

WELL_TYPED_RECORD = (
    '{"offer_id":1,"weight_g":80,"badges":["a","a"],"shipping":{"days":2}}'
)
MIXED_TYPE_RECORDS = (
    '{"offer_id":"2","weight_g":80.5,"on_promo":"true","badges":"a","shipping":[{"days":1}]}',
    '{"offer_id":3.0,"weight_g":"9","on_promo":true,"badges":[1,"2",null,["x"],{},"true","[",""]}',
    '{"offer_id":9223372036854775808,"badges":[],"shipping":{"days":1,"days":"2","free":false}}',
    '[{"offer_id":9007199254740993,"shipping":{"days":1e1,"Days":4,"free":1}},{"shipping":{}}]',
    '{"line_id":-1,"Offer_ID":7,"on promo":true,"":1,"a`b":2,"delivery":3,"weight_g":1e2}',
)


def test_mixed_type_values_are_stored_separately(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_lines=feed_lines(
            [WELL_TYPED_RECORD] * len(MIXED_TYPE_RECORDS) + list(MIXED_TYPE_RECORDS)
        ),
    )
    assert values(stored.feed_typed_archive(spark, data_dir)) == sort_rows(
        expected_archived_rows(data_dir)
    )


def test_new_fields_are_null_in_earlier_rows_and_load_is_idempotent(spark, tmp_path):
    new_fields_record = '{"shipping":{"free":true},"on_promo":true}'
    lines_df = make_dataframe(
        spark, "feed_lines", feed_lines([WELL_TYPED_RECORD, "{", new_fields_record])
    )
    FeedArchive(spark, str(tmp_path)).load(lines_df.filter("line_id < 2"))
    # Remove the _SUCCESS marker to simulate a job interrupted during the quarantine write.
    (tmp_path / "quarantine" / "delivery-0000000000" / "_SUCCESS").unlink()
    for _ in range(2):
        FeedArchive(spark, str(tmp_path)).load(lines_df)

    archive = FeedArchive(spark, str(tmp_path))
    assert values(archive.read(), "line_id", "badges", "shipping.*", "on_promo") == [
        (0, ["a", "a"], 2, None, None),
        (2, None, None, True, True),
    ]
    assert values(archive.quarantine.read(), "line_id", "corrupt_record") == [(1, "{")]


def test_explicit_schema_overrides_inference(spark, tmp_path):
    archive = FeedArchive(
        spark, str(tmp_path), "weight_g double, shipping struct<days bigint>"
    )
    archive.load(
        make_dataframe(
            spark, "feed_lines", feed_lines([WELL_TYPED_RECORD, MIXED_TYPE_RECORDS[0]])
        )
    )
    archived_df = (
        archive.read()
        .orderBy("line_id")
        .drop("line_id", "file_name", "line_digest", "item_pos")
    )
    assert records(archived_df) == [
        {"shipping": {"days": 2}, "weight_g": 80.0},
        {"shipping": None, "weight_g": 80.5},
    ]
    with pytest.raises(ValueError, match="JSON has no date"):
        FeedArchive(spark, str(tmp_path), "day date")
