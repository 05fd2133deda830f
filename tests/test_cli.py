"""End-to-end tests for each CLI command."""

import json

import pytest

from sizerun.cli import main
from sizerun.plans import QUERIES
from sizerun.sources.replay import land_updates
from tests.builders import (
    make_dataframe,
    hours_after_start,
    listing,
    update,
    values,
    write_tables,
)
from tests.test_export import write_feed


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        listings=[listing(1), listing(2, offer_id=2, mrp="free")],
        listing_updates=[update(1, offer_id=3)],
    )


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)


def test_export_with_custom_rules_then_findings_and_audit(run, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"sanction_below": 45, "style_keywords": {"Strappy": ["straps"]}})
    )
    assert "fact_product_sales" in run(
        "export", write_feed(tmp_path), tmp_path, "--rules", rules_path
    )
    output = run("findings", tmp_path).replace(" ", "")
    assert "|ShopB|1|0|1|1|" in output and "|Strappy|4|66.67|" in output

    assert "orphan_facts" in run("audit", tmp_path)
    (tmp_path / "dim_retailer" / "stray.csv").write_text(
        "retailer,retailer_id\nShop C,1\n"
    )
    with pytest.raises(SystemExit, match="don't agree"):
        run("audit", tmp_path)


def test_ingest_and_validate_report_quarantine_counts(run, tmp_path, data_dir):
    assert (
        run("ingest", write_feed(tmp_path), tmp_path / "a")
        == "5 accepted, 1 quarantined\n"
    )
    listings_path = f"{data_dir}/listings.parquet"
    assert (
        run("validate", listings_path, tmp_path / "b") == "1 accepted, 1 quarantined\n"
    )


@pytest.mark.parametrize(
    ("kind", "rows"), [("current-catalog", 3), ("daily-size-rows", 12)]
)
def test_store_loads_listings_and_applies_updates(run, tmp_path, data_dir, kind, rows):
    run("store", kind, tmp_path / "table", "--listings", f"{data_dir}/listings.parquet")
    updates_path = f"{data_dir}/listing_updates.parquet"
    output = run("store", kind, tmp_path / "table", "--updates", updates_path)
    assert output.startswith(f"{rows} rows")


def test_stream_processes_landing_folder_backlog(run, spark, tmp_path, data_dir):
    price_drop_df = make_dataframe(
        spark, "listing_updates", [update(7, scraped_at=hours_after_start(1), mrp="20")]
    )
    land_updates(price_drop_df, f"{tmp_path}/landing")
    listings_path = f"{data_dir}/listings.parquet"
    run(
        "stream",
        "price-changes",
        tmp_path / "landing",
        tmp_path / "job",
        "--listings",
        listings_path,
    )
    price_changes_df = spark.read.parquet(f"{tmp_path}/job/price_changes/*")
    assert values(price_changes_df, "update_id", "price_ratio") == [(7, 0.5)]


def test_query_writes_full_result(run, spark, tmp_path, data_dir):
    assert "Shop A" in run(
        "query", "retailer_sanctions", data_dir, "--output", tmp_path / "out"
    )
    assert values(spark.read.parquet(f"{tmp_path}/out")) == [("Shop A", 2, 0, 0, 1)]


def test_ingest_quarantines_malformed_line_with_line_number(run, spark, tmp_path):
    # The third line is intentionally truncated.
    (tmp_path / "feed.json").write_text('{"mrp":1}\n\n{"mrp":\n')
    run("ingest", tmp_path / "feed.json", tmp_path / "out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert values(quarantine_df, "file_name", "line_id") == [("feed.json", 3)]


def test_archive_is_idempotent(run, tmp_path):
    feed_path = write_feed(tmp_path)
    for _ in range(2):
        assert (
            run("archive", feed_path, tmp_path / "table")
            == "5 accepted, 1 quarantined\n"
        )


def test_reclassify_reports_outcome_counts(run, tmp_path, data_dir):
    table_paths = (f"{data_dir}/{name}.parquet" for name in ("listings", "draft_rules"))
    assert "|unchanged|8|" in run(
        "reclassify", *table_paths, tmp_path / "table"
    ).replace(" ", "")
