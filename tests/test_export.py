"""Test the JSON-to-CSV catalog export job against hand-computed results."""

import csv
import json

import pytest

from sizerun.catalog import star
from sizerun.jobs import export
from sizerun.reports.inventory import bra_subcategory_share, size_group_share
from sizerun.reports.sanctions import retailer_sanctions
from sizerun.schemas import LISTING_FIELDS
from tests.builders import values

# Synthetic listings. The feed intentionally duplicates the first and ends with a truncated line.
RECORDS = [
    (
        "Lace Demi Bra",
        " Calvin-Klein ",
        "Shop A",
        "adjustable straps",
        "Navy",
        "32A, 34B, 38C, 42D",
        "34B",
        40.5,
        4.5,
        12,
    ),
    (
        "Plunge Bra",
        "AERIE",
        "Shop B",
        "padded, adjustable",
        "Heathered Grey",
        "36 C, 44DD, 12, XL, 33B",
        "36 C, 44DD",
        30,
        None,
        2.5e20,
    ),
    (
        "Cotton Thong",
        "Acme",
        "Shop A",
        None,
        None,
        "4, 8, 12",
        "4, 12",
        9.5,
        4,
        1000000,
    ),
    ("Robe", "Wacoal", "Shop B", "satin", "Ivory", None, None, 60, 5, 3),
]
FEED = [
    json.dumps(dict(zip(LISTING_FIELDS, row))) for row in (RECORDS[0], *RECORDS)
] + ['{"mrp']


def write_feed(folder, lines=FEED):
    path = folder / "products.json"
    path.write_text("\n".join(lines))
    return str(path)


def read_joined_export(spark, folder, entity_keys=False):
    return star.join_star(export.read_star(spark, str(folder), entity_keys))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("export")


@pytest.fixture(scope="module")
def report(spark, folder):
    return export.export_catalog(spark, write_feed(folder), str(folder))


@pytest.fixture(scope="module")
def rejoined(spark, folder, report):
    return read_joined_export(spark, folder)


def test_size_rows(rejoined):
    columns = (
        "product_name",
        "size",
        "size_group",
        "is_available",
        "status",
        "warning_sanction",
    )
    assert values(rejoined, *columns) == [
        ("Cotton Thong", "12", "Medium", 1, "OK", ""),
        ("Cotton Thong", "4", "Small", 1, "OK", ""),
        ("Lace Demi Bra", "32A", "Small", 0, "Sanction", ""),
        ("Lace Demi Bra", "34B", "Medium", 1, "Sanction", ""),
        ("Lace Demi Bra", "38C", "Large", 0, "Sanction", ""),
        ("Lace Demi Bra", "42D", "Extra Large", 0, "Sanction", "Sanction"),
        ("Plunge Bra", "36C", "Medium", 0, "Warning", ""),
        ("Plunge Bra", "44DD", "Extra Large", 1, "Warning", "Warning"),
    ]


def test_product_attributes(rejoined):
    columns = (
        "brand_name",
        "sub_brand_name",
        "category",
        "subcategory",
        "review_count",
    )
    assert values(rejoined.select(*columns).distinct()) == [
        ("American Eagle", "Aerie", "Bras", "Adjustable", None),
        ("Calvin Klein", "", "Bras", "Lace", 12),
        ("acme", "", "Panties", "Cotton", 1_000_000),
    ]


def test_findings(rejoined):
    assert values(size_group_share(rejoined)) == [
        ("Extra Large", 2, 25.0),
        ("Large", 1, 12.5),
        ("Medium", 3, 37.5),
        ("Small", 2, 25.0),
    ]
    assert values(retailer_sanctions(rejoined)) == [
        ("Shop A", 1, 0, 1, 1),
        ("Shop B", 1, 1, 0, 2),
    ]
    assert values(bra_subcategory_share(rejoined)) == [
        ("Adjustable", 2, 33.33),
        ("Lace", 4, 66.67),
    ]


def test_report_profiles_raw_input(report, capsys):
    null_counts = dict(values(report.raw_columns, "field_name", "nulls"))
    assert (
        null_counts["product_name"],
        null_counts["rating"],
        null_counts["_corrupt_record"],
    ) == (1, 2, 5)
    assert values(report.row_counts) == [(6, 5, 1)]
    report.show()
    output = capsys.readouterr().out
    assert all(
        text in output for text in (*star.STAR_COLUMNS, "Plunge Bra", "sales_id: long")
    )


def test_standard_csv_reader_reads_exported_columns(folder, report):
    for table, columns in star.STAR_COLUMNS.items():
        keys = []
        for path in (folder / table).glob("*.csv"):
            reader = csv.DictReader(path.read_text().splitlines())
            assert reader.fieldnames == list(columns)
            keys += [int(row[star.TABLE_KEYS[table]]) for row in reader]
        assert sorted(keys) == list(range(1, 9))


def test_rerun_after_interrupted_export_produces_same_tables(
    spark, tmp_path, rejoined, monkeypatch
):
    original_write_csv = export.write_csv

    def fail_on_dim_size(df, path, compression):
        if path.endswith("dim_size"):
            raise InterruptedError
        original_write_csv(df, path, compression)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "write_csv", fail_on_dim_size)
        export.export_catalog(spark, write_feed(tmp_path, FEED[2:]), str(tmp_path))
    export.export_catalog(spark, write_feed(tmp_path, FEED[::-1]), str(tmp_path))
    assert values(read_joined_export(spark, tmp_path)) == values(rejoined)


def test_audit_detects_duplicate_unused_and_missing_keys(report):
    tables = dict(report.tables)
    tables["dim_size"] = tables["dim_size"].filter("size_id > 2")
    tables["dim_retailer"] = tables["dim_retailer"].union(tables["dim_retailer"])
    tables[star.FACT_TABLE] = tables[star.FACT_TABLE].filter("sales_id < 8")
    assert values(star.audit_star(tables)) == [
        ("dim_product", 8, 7, 0, 1, 0),
        ("dim_retailer", 16, 7, 8, 1, 0),
        ("dim_size", 6, 7, 0, 1, 2),
    ]


def test_entity_keys_deduplicate_dimensions_without_data_loss(
    spark, tmp_path, rejoined
):
    feed_path = write_feed(tmp_path)
    export.export_catalog(
        spark, feed_path, str(tmp_path), entity_keys=True, compression="gzip"
    )
    assert list(tmp_path.glob("dim_size/*.csv.gz"))
    tables = export.read_star(spark, str(tmp_path), entity_keys=True)
    for table, n_rows in {"dim_product": 3, "dim_retailer": 2, "dim_size": 8}.items():
        assert values(tables[table], star.TABLE_KEYS[table]) == [
            (key + 1,) for key in range(n_rows)
        ]
    keys = star.DIMENSION_KEYS.values()
    assert values(star.join_star(tables).drop(*keys)) == values(rejoined.drop(*keys))
