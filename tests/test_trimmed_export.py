"""Tests for the trimmed CSV dialect using synthetic edge-case strings."""

from sizerun.plans import publishing, build_sql
from tests.builders import listing, write_tables
from tests.comparison import run_sql
from tests.trimmed_csv_model import assert_records_match

TEXTS = (
    None,
    "",
    " ",
    "\n",
    "#1",
    " #1",
    "a\n",
    "\na",
    "a\r",
    "a\\",
    'a\\"',
    "\\,\\",
    '"',
    '""',
    "a,1\nb,2",
    '",7\n"',
    "\x01a\x1f",
    "\xa0é🌸 ",
    "a\\b c",
    "retailer,retailer_id",
    "long, " * 20_000,
)


def test_export_handles_quotes_backslashes_and_line_breaks(spark, tmp_path):
    listings = [listing(i, retailer=text, color=text) for i, text in enumerate(TEXTS)]
    data_dir = write_tables(tmp_path, listings=listings)
    records = publishing.star_legacy_csv_export(spark, data_dir).toArrow()
    assert_records_match(records, run_sql(build_sql("star_csv_join"), data_dir))
