"""Test shuffle and I/O volume for exports and stored tables. All listings and text are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from sizerun.catalog import star
from sizerun.catalog.size_rows import explode_size_rows, assign_sales_ids_in_load_order
from sizerun.jobs.export import read_star_records, write_star
from sizerun.jobs.reclassify import ReclassifiedSizeRows
from sizerun.jobs.size_row_tables import AppendOnlySizeRows, DailySizeRows
from sizerun.plans import inputs, publishing
from sizerun.sources.csv_folders import TRIMMED_DIALECT
from sizerun.sources.delivery_log import GroupedUpsertLog
from sizerun.sources.workspace import materialize
from tests.builders import (
    make_dataframe,
    hours_after_start,
    listing,
    update,
    values,
    write_tables,
)
from tests.traffic import traffic

SIZES = [f"{band}{cup}" for band in (34, 36, 38, 42) for cup in ("B", "C", "D", "DD")]
LISTINGS = [
    listing(i, color=f"Shade {i}", total_sizes=", ".join(SIZES)) for i in range(100)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), listings=LISTINGS)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    numbered_df = assign_sales_ids_in_load_order(inputs.listings(spark, data_dir))
    return star.build_row_keyed_star(materialize(explode_size_rows(numbered_df)))


@pytest.fixture(scope="module")
def n_rows(tables):
    return tables[star.FACT_TABLE].count()


@pytest.fixture
def exports(tmp_path, monkeypatch):
    """Redirect named query exports to a temporary directory and return its path."""
    monkeypatch.setattr(publishing, "new_folder", lambda spark, purpose: str(tmp_path))
    return tmp_path


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_joining_compressed_export_shuffles_each_table_once(
    spark, data_dir, tables, n_rows, exports, no_broadcasts
):
    joined_df = publishing.star_csv_join(spark, data_dir)
    with traffic(spark) as metrics:
        rows = values(joined_df)
    assert metrics["shuffled_rows"] == 4 * n_rows
    assert rows == values(star.join_star(tables))
    assert {path.parent.name for path in exports.glob("*/*.csv.gz")} == set(
        star.STAR_COLUMNS
    )


@pytest.mark.parametrize("size_id", ["nullif(size_id, 7)", "size_id * 3"])
def test_row_key_join_handles_duplicate_missing_and_mismatched_keys(tables, size_id):
    invalid_tables = dict(tables)
    invalid_tables["dim_product"] = tables["dim_product"].filter("product_id % 5 > 0")
    invalid_tables["dim_retailer"] = tables["dim_retailer"].union(
        tables["dim_retailer"]
    )
    invalid_tables[star.FACT_TABLE] = tables[star.FACT_TABLE].withColumns(
        {
            "size_id": F.expr(size_id),
            "sales_id": F.expr("nullif(-sales_id, -3)"),
        }
    )
    assert values(star.join_star(invalid_tables, row_keys=True)) == values(
        star.join_star(invalid_tables)
    )


def test_reading_records_shuffles_a_fraction_of_written_bytes(
    spark, tables, n_rows, tmp_path
):
    sorted_tables = {
        name: df.coalesce(1).sort(star.TABLE_KEYS[name]) for name, df in tables.items()
    }
    write_star(sorted_tables, str(tmp_path), **TRIMMED_DIALECT)
    with traffic(spark) as metrics:
        assert len(values(read_star_records(spark, str(tmp_path)))) == n_rows
    written_bytes = sum(path.stat().st_size for path in tmp_path.glob("*/*.csv"))
    assert metrics["shuffled_bytes"] < written_bytes / 3


def test_records_preserve_control_characters_and_key_digits(spark, tables, tmp_path):
    retailers_df = make_dataframe(
        spark, "retailer string, retailer_id bigint", [("1\x011", 1), ("22 2", 2)]
    )
    write_star(
        {**tables, "dim_retailer": retailers_df}, str(tmp_path), **TRIMMED_DIALECT
    )
    records_df = read_star_records(spark, str(tmp_path))
    assert values(records_df, "sales_id", "retailer_record") == [
        (1, "1\x011,1"),
        (2, "22 2,2"),
    ]


def test_reclassify_does_not_shuffle_unaffected_rows(
    spark, n_rows, tmp_path, no_broadcasts
):
    listings_df = make_dataframe(
        spark, "listings", [*LISTINGS, listing(100, brand_name="Acmee")]
    )
    aliases_df = make_dataframe(spark, "brand_aliases", [("acmee", "Acme", "")])
    table = ReclassifiedSizeRows(spark, str(tmp_path))
    with traffic(spark) as metrics:
        table.load(listings_df, aliases_df.limit(0))
        table.apply(listings_df, aliases_df, make_dataframe(spark, "draft_rules", []))
        outcomes = values(table.revisions(), "outcome")
    assert outcomes == [("unchanged",)] * n_rows + [("updated",)] * 4
    assert metrics["shuffled_rows"] < n_rows


def test_upsert_keeps_latest_rows_when_groups_collide_in_bitmap(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sizerun.operators.joins._SCREEN_BITS", 3)
    schema = "id bigint, owner bigint, value string"
    log = GroupedUpsertLog(spark, str(tmp_path), schema, "id", "owner")
    owners = [1, 1, 4, -2, None, 2]
    log.append(
        make_dataframe(
            spark, schema, [(i, owner, "a") for i, owner in enumerate(owners)]
        )
    )
    log.append(
        make_dataframe(spark, schema, [(0, 1, "b"), (3, -2, "b"), (4, None, "b")])
    )
    log.append(make_dataframe(spark, schema, [(0, 1, "c")]))
    assert values(log.read(), "id", "value") == list(enumerate("caabba"))


def test_daily_partitions_are_published_without_sorting(spark, tmp_path):
    table = DailySizeRows(spark, str(tmp_path))
    table.load(
        make_dataframe(
            spark,
            "listings",
            [listing(i, scraped_at=hours_after_start(i)) for i in range(72)],
        )
    )
    loaded_rows = values(table.read())
    table.backfills.append(table.read().coalesce(1))
    with traffic(spark) as metrics:
        table.finish_backfill()
    assert metrics["written_bytes"] > 0 == metrics["buffered_by_writers"]
    assert values(table.read()) == loaded_rows


def test_audit_of_valid_star_schema_does_not_shuffle_individual_keys(spark):
    keys_df = star.with_row_keys(spark.range(50_000).toDF("sales_id"))
    with traffic(spark) as metrics:
        audit_rows = values(star.audit_star(dict.fromkeys(star.STAR_COLUMNS, keys_df)))
    assert audit_rows == [
        (table, 50_000, 50_000, 0, 0, 0) for table in star.DIMENSION_KEYS
    ]
    assert metrics["shuffled_rows"] < 10_000


def test_audit_counts_are_exact_for_mixed_valid_and_invalid_keys(spark):
    def make_keyed_table(*keys):
        return star.with_row_keys(
            make_dataframe(spark, "sales_id bigint", [(key,) for key in keys])
        )

    tables = dict.fromkeys(
        star.DIMENSION_KEYS,
        make_keyed_table(-1, -2, 0, 63, 64, 64, 65, 200, None, None),
    )
    tables[star.FACT_TABLE] = make_keyed_table(
        -1, 63, 63, 64, 200, 201, 201, 2**63 - 1, None
    )
    assert values(star.audit_star(tables)) == [
        (table, 10, 9, 2, 3, 4) for table in star.DIMENSION_KEYS
    ]


def make_large_listings():
    """Return 100 listings with random, hard-to-compress descriptions totalling 1 MB."""
    rng = random.Random(0)
    return [{**row, "description": rng.randbytes(5_000).hex()} for row in LISTINGS]


def test_export_does_not_shuffle_descriptions(spark, n_rows, tmp_path):
    data_dir = write_tables(tmp_path)
    (tmp_path / "listings.parquet").unlink()
    n_files = spark.sparkContext.defaultParallelism
    listings_df = make_dataframe(spark, "listings", make_large_listings())
    listings_df.repartition(n_files).write.parquet(f"{data_dir}/listings.parquet")
    with traffic(spark) as metrics:
        assert publishing.csv_export(spark, data_dir).count() == n_rows
    assert metrics["shuffled_bytes"] < 200_000


def test_sales_id_assignment_distinguishes_duplicates_from_listing_id_collisions(spark):
    listings_df = make_dataframe(
        spark,
        "listings",
        [
            listing(
                listing_id, total_sizes="34B", description=description, page_url=url
            )
            for listing_id, description, url in [
                (5_000, "a", None),
                (7, "a", None),
                (7, "a", None),
                (7, None, "a"),
                (5_000, "a", ""),
                (None, "b", None),
                (-3, "c", None),
                (None, "c", None),
            ]
        ],
    )
    assert values(
        assign_sales_ids_in_load_order(listings_df), "first_sales_id", "listing_id"
    ) == [
        (1, None),
        (2, -3),
        (3, 7),
        (4, 7),
        (5, 5_000),
    ]


def test_exported_entity_facts_are_compressed_and_not_recomputed(
    spark, data_dir, n_rows, exports, no_broadcasts
):
    facts_df = publishing.entity_star_export(spark, data_dir)
    with traffic(spark) as metrics:
        assert [row[0] for row in values(facts_df)] == list(range(1, n_rows + 1))
    assert metrics["shuffled_rows"] == 0
    assert {path.parent.name for path in exports.glob("*/*.csv.gz")} == set(
        star.STAR_COLUMNS
    )


def test_fact_shuffle_excludes_broadcast_dimension_text(spark, tables, no_broadcasts):
    def measure_shuffled_bytes(retailer_expr):
        retailers_df = tables["dim_retailer"].withColumn(
            "retailer", F.expr(retailer_expr)
        )
        small_dims = {"dim_retailer": retailers_df, "dim_size": tables["dim_size"]}
        with traffic(spark) as metrics:
            values(
                star.join_star(
                    tables | {name: F.broadcast(df) for name, df in small_dims.items()}
                )
            )
        return metrics["shuffled_bytes"]

    assert measure_shuffled_bytes(
        "sha2(string(retailer_id), 512)"
    ) == measure_shuffled_bytes("retailer")


def test_append_does_not_shuffle_descriptions_or_existing_rows(
    spark, n_rows, tmp_path, no_broadcasts
):
    table = AppendOnlySizeRows(spark, str(tmp_path))
    with traffic(spark) as load_metrics:
        table.load(make_dataframe(spark, "listings", make_large_listings()))
    with traffic(spark) as append_metrics:
        table.apply(make_dataframe(spark, "listing_updates", [update(1)]))
    assert values(table.read(), "sales_id") == [(key,) for key in range(1, n_rows + 5)]
    assert load_metrics["shuffled_bytes"] < 200_000
    assert append_metrics["shuffled_rows"] < n_rows / 2
