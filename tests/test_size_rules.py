"""Tests with hand-computed results for size cleaning, size groups and availability."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sizerun.catalog.attributes import with_availability, with_corrected_availability
from sizerun.catalog.size_rows import (
    explode_size_rows,
    assign_sales_ids_in_load_order,
    size_rows,
    explode_size_tokens,
)
from sizerun.functions import sizes
from sizerun.rules import DEFAULT_RULES, NOT_BRA, SIZE_GROUPS, CatalogRules
from tests.builders import make_dataframe, listing, records, values

TOKENS = [
    ("30A", "30A", 30, "A", "Small"),
    ("32DD (E)", "32DD", 32, "DD", "Small"),
    ("36 C", "36C", 36, "C", "Medium"),
    ("38D/DD", "38DDD", 38, "DDD", "Large"),
    ("46H", "46H", 46, "H", "Extra Large"),
    ("48H", "48H", 48, "H", "Extra Large"),
    ("48h", "48h", 48, "h", "Unknown"),
    ("33B", "33B", 33, "B", "Unknown"),
    ("34/36", "3436", 3436, "", "Unknown"),
    ("5", "5", 5, "", "Small"),
    ("7", "7", 7, "", "Not Bra"),
    ("14", "14", 14, "", "Medium"),
    ("15", "15", 15, "", "Unknown"),
    ("2X Plus", "2XPlus", 2, "XPlus", "Extra Large"),
    ("4X", "4X", 4, "X", "Unknown"),
    ("22 Plus", "22Plus", 22, "Plus", "Extra Large"),
    ("32 Plus", "32Plus", 32, "Plus", "Small"),
    ("Womens X-Large 16", "WomensXLarge16", 16, "", "Extra Large"),
    ("Womens X-Large", "WomensXLarge", None, "WomensXLarge", "Not Bra"),
    ("S (4-6)", "S", None, "S", "Not Bra"),
    ("(new\nin) 34B (wide", "34Bwide", 34, "Bwide", "Medium"),
    ("x) 40\xa0C", "x40C", 40, "C", "Large"),
    ("2147483648", "2147483648", None, "", "Unknown"),
    ("", "", None, "", "Unknown"),
]


def make_size_list(count):
    return ", ".join(["42D"] * count)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_tokens_are_cleaned_parsed_and_grouped(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    raw_df = make_dataframe(
        spark,
        "listings",
        [listing(1, total_sizes=", ".join(case[0] for case in TOKENS))],
    )
    columns = (
        "size_pos",
        "raw_token",
        "size",
        "size_number",
        "size_letter",
        "size_group",
    )
    assert values(explode_size_tokens(raw_df), *columns) == [
        (i, *case) for i, case in enumerate(TOKENS)
    ]


def test_size_list_filtering_matches_per_size_classification(spark):
    rng = random.Random(0)
    parts = [
        *map(str, range(50)),
        "",
        "0",
        "A",
        "H",
        "h",
        "X",
        "Plus",
        "WomensX",
        "Apparel",
    ]
    random_sizes = {
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(20_000)
    }
    size = F.col("size")
    groups = (NOT_BRA, *SIZE_GROUPS)
    result_df = make_dataframe(
        spark, "size string", [(text,) for text in random_sizes]
    ).select(
        size,
        sizes.size_group(size, sizes.size_number(size)).alias("group"),
        *(sizes.sizes_in_groups(size, [group]).alias(group) for group in groups),
        sizes.blank_sizes_outside_groups(size, SIZE_GROUPS).alias("kept"),
    )
    for row in records(result_df):
        for group in groups:
            assert row[group] == ([row["size"]] if group == row["group"] else [])
        assert row["kept"] == (row["size"] if row["group"] in SIZE_GROUPS else "")


def test_size_is_available_only_if_raw_stock_list_contains_cleaned_size(spark):
    raw_df = make_dataframe(
        spark,
        "listings",
        [
            listing(1, total_sizes="34B, 36 C, 38D", available_size="34B,\n36 C, 38d"),
            listing(2, total_sizes="34B", available_size=None),
        ],
    )
    assert values(
        explode_size_tokens(raw_df), "listing_id", "size", "is_available"
    ) == [
        (1, "34B", 1),
        (1, "36C", 0),
        (1, "38D", 0),
        (2, "34B", 0),
    ]


def test_availability_is_rounded_before_applying_thresholds(spark):
    cases = [
        (4, make_size_list(1), 1, 0.25, "Sanction"),
        (10, make_size_list(3), 3, 0.30, "Warning"),
        (27, make_size_list(8), 8, 0.30, "Warning"),
        (101, make_size_list(50), 50, 0.50, "OK"),
        (40, make_size_list(23), 23, 0.58, "OK"),
        (2, make_size_list(3), 3, 1.50, "OK"),
        (2, "", 1, 0.50, "OK"),
        (8, None, -1, -0.13, "Sanction"),
    ]
    raw_df = make_dataframe(
        spark,
        "listings",
        [
            listing(i, total_sizes=make_size_list(offered_count), available_size=stock)
            for i, (offered_count, stock, *_) in enumerate(cases)
        ],
    )
    columns = ("listing_id", "available_items", "availability_percentage", "status")
    assert values(with_availability(raw_df), *columns) == [
        (i, count, pytest.approx(ratio), status)
        for i, (*_, count, ratio, status) in enumerate(cases)
    ]


def test_sanction_label_applies_only_to_extra_large_rows_even_when_in_stock(spark):
    raw_df = make_dataframe(spark, "listings", [listing(1, available_size="42D")])
    assert values(size_rows(raw_df), "size", "is_available", "warning_sanction") == [
        ("34B", 0, ""),
        ("36B", 0, ""),
        ("38B", 0, ""),
        ("42D", 1, "Sanction"),
    ]


def test_dress_sizes_are_dropped_for_bras_and_unknown_categories(spark):
    cases = [
        {},
        {"category": "Bralette"},
        {"product_name": None},
        {"product_name": "Thong"},
    ]
    raw_df = make_dataframe(
        spark,
        "listings",
        [
            listing(i, total_sizes="12, 12, 13, 4", **overrides)
            for i, overrides in enumerate(cases)
        ],
    )
    expected = [
        (0, "13"),
        (1, "13"),
        (2, "13"),
        (3, "12"),
        (3, "12"),
        (3, "13"),
        (3, "4"),
    ]
    assert values(size_rows(raw_df), "listing_id", "size") == expected


def test_sales_ids_are_contiguous_regardless_of_partitioning(spark):
    offered_sizes = "XL, 34B, 7, 42D"
    rows = [
        listing(i * 7, total_sizes=offered_sizes[: i % 16], mrp=str(i))
        for i in range(300)
    ]
    shuffled_df = make_dataframe(spark, "listings", rows[::-1]).repartition(5)
    results = [
        values(
            explode_size_rows(
                assign_sales_ids_in_load_order(raw_df), keep=["listing_id"]
            ),
            "listing_id",
            "size_pos",
            "sales_id",
        )
        for raw_df in (make_dataframe(spark, "listings", rows), shuffled_df)
    ]
    assert results[0] == results[1]
    assert [sales_id for *_, sales_id in results[0]] == list(
        range(1, len(results[0]) + 1)
    )


def test_corrected_availability_normalizes_both_size_lists(spark):
    raw_df = make_dataframe(
        spark,
        "listings",
        [
            listing(1, total_sizes="42d, 36 C, 36C, XL,", available_size="36 c, 50J"),
            listing(2, total_sizes=" , ", available_size=None),
        ],
    )
    columns = (
        "offered_sizes",
        "in_stock_sizes",
        "stray_sizes",
        "sold_out",
        "corrected_status",
    )
    assert values(with_corrected_availability(raw_df), *columns) == [
        (0, 0, 0, "", None),
        (3, 1, 1, "42D,XL", "Warning"),
    ]


def test_clean_lists_option_applies_the_correction_to_size_rows(spark):
    size_lists = {"total_sizes": "42d, 36 C, 36C, XL,", "available_size": "36 c"}
    raw_df = make_dataframe(spark, "listings", [listing(1, **size_lists)])
    result_df = size_rows(raw_df, replace(DEFAULT_RULES, clean_lists=True))
    assert values(
        result_df, "size", "is_available", "total_offered_items", "status"
    ) == [
        ("36C", 1, 3, "Warning"),
        ("42D", 0, 3, "Warning"),
    ]


def test_bands_and_thresholds_are_configurable(spark):
    rules = CatalogRules(
        size_bands={"Extra Large": (38, 52)}, sanction_below=70, warning_below=90
    )
    size_lists = {"total_sizes": "34B, 39B, 50J", "available_size": "34B, 39B"}
    raw_df = make_dataframe(spark, "listings", [listing(1, **size_lists)])
    assert values(size_rows(raw_df, rules), "size", "warning_sanction") == [
        ("39B", "Sanction"),
        ("50J", "Sanction"),
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        {"sanction_below": 60},
        {"size_bands": {"Small": (30, 34), "Medium": (34, 36)}},
        {"style_keywords": {"Lace": "lace"}},
        {"color_shades": {"red": [""]}},
    ],
)
def test_invalid_rules_raise_value_error(mistake):
    with pytest.raises(ValueError):
        CatalogRules(**mistake)
