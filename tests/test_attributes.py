"""Example-based tests for brands, categories, styles, colours, measures and validation."""

import pytest

from sizerun.catalog import attributes
from sizerun.catalog.size_rows import deduplicate_listings
from sizerun.catalog.validation import with_validation_results
from sizerun.rules import CatalogRules
from tests.builders import make_dataframe, sort_rows, listing, values

TEXTS = [
    ("Triangle Bralette", None, "Bras", None),
    ("Cotton Sports Bra", "lace trim", "Bras", "Lace"),
    ("Push-Up Bikini Top", None, "Bras", "Push-Up"),
    ("Push Up Bikini Top", None, "Bikinis", "Push-Up"),
    ("Mesh Bandeau", "SEAMLESS", "Tops", "Seamless"),
    ("High Waist Brief", "nylon", "Panties", "High-Waist"),
    ("Satin Camisole", None, "Sleepwear and Lingerie", "Satin"),
    ("Tank", "necklace", "Tops Sport", None),
    ("Two Bras", None, "Other", None),
    ("Zébra, ébra, bra_1, 𝐀bra", "lacé", "Other", None),
    ("Sky High", "waist tie", "Other", None),
    ("", "soft " * 20_000 + "embroidery", "Other", "Embroidered"),
    (None, "padded", None, "Padded"),
]


@pytest.fixture
def texts(spark):
    """Return an input DataFrame without the optional category and subcategory columns."""
    return make_dataframe(
        spark, "product_name string, description string", [case[:2] for case in TEXTS]
    )


def test_assigns_labels_from_first_rule_matching_whole_word(texts):
    assert values(
        attributes.with_subcategory(attributes.with_category(texts))
    ) == sort_rows(TEXTS)


@pytest.mark.parametrize("label", ["Bras", "Bikinis", "Tops Sport", "Other", "Hats"])
def test_category_filter_matches_category_assignment(texts, label):
    expected = sorted(
        (name, label) for name, _, category, _ in TEXTS if category == label
    )
    assert (
        values(attributes.filter_by_category(texts, label), "product_name", "category")
        == expected
    )


def test_preserves_supplied_labels_even_if_empty(spark):
    raw_df = make_dataframe(
        spark, "listings", [listing(1, category="", subcategory="Silk")]
    )
    labelled_df = attributes.with_subcategory(attributes.with_category(raw_df))
    assert values(labelled_df, "category", "subcategory") == [("", "Silk")]


def test_custom_keywords_are_literal(spark):
    rules = CatalogRules(
        category_keywords={"Full cup": ["d+ (cup)"], "Dotted": ["g.string"]}
    )
    names_df = make_dataframe(
        spark, "product_name string", [("D+ (Cup) bra",), ("gxstring",)]
    )
    assert values(attributes.with_category(names_df, rules), "category") == [
        ("Full cup",),
        ("Other",),
    ]


@pytest.mark.parametrize(
    ("whole_words", "inside_words"),
    [
        (False, {"Heathered Grey": "red", "Multicolored": "red"}),
        (True, {"Heathered Grey": "grey", "Multicolored": "unknown"}),
    ],
)
def test_assigns_first_matching_color_group(spark, whole_words, inside_words):
    expected = {
        "Black/Blue": "blue",
        "Rose Gold": "yellow",
        "Gray": "unknown",
        None: "unknown",
    }
    expected |= inside_words
    colors_df = make_dataframe(spark, "color string", [(color,) for color in expected])
    rules = CatalogRules(whole_word_colors=whole_words)
    assert dict(values(attributes.with_color_group(colors_df, rules))) == expected


def test_built_in_dictionary_standardises_brands(spark):
    spellings = [
        "AERIE",
        " Calvin-Klein ",
        "S",
        "b.tempt'd",
        "Lucky Brand",
        "\taerie",
        None,
    ]
    raw_df = make_dataframe(spark, "at int, brand_name string", enumerate(spellings))
    columns = ("at", "brand_name", "sub_brand_name", "is_mapped")
    assert values(attributes.with_brand(raw_df), *columns) == [
        (0, "American Eagle", "Aerie", True),
        (1, "Calvin Klein", "", True),
        (2, "Wacoal", "", True),
        (3, "Wacoal", "b.tempt'd", True),
        (4, "lucky brand", "", False),
        (5, "\taerie", "", False),
        (6, None, "", False),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_plain_decimal_numbers(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        " 40.5\n": (40.5, 40.5),
        "-1": (-1, -1),
        "+.5e1": (5, 5),
        "1000000": (1e6, 1e6),
        "1000000.01": (1e6, None),
        "1e999": (float("inf"), None),
        **dict.fromkeys(
            ["", "$30", "4,5", "NaN", "Infinity", "12d", "0x1p3", "４"], (None, None)
        ),
    }
    raw_df = make_dataframe(
        spark, "mrp string, review_count string", [(text, text) for text in expected]
    )
    rows = values(
        attributes.with_measures(raw_df), "mrp", "sales_amount", "review_count"
    )
    assert {text: (price, reviews) for text, price, reviews in rows} == expected


def test_measures_accept_numeric_columns(spark):
    raw_df = make_dataframe(
        spark, "mrp bigint, rating double, review_count double", [(30, 4.5, 2.5e20)]
    )
    assert values(
        attributes.with_measures(raw_df), *attributes.MEASURE_SOURCE_COLUMNS
    ) == [(30, 4.5, None)]


def test_deduplication_compares_raw_values_of_all_non_id_columns(spark):
    raw_df = make_dataframe(
        spark,
        "listings",
        [
            listing(5),
            listing(1),
            listing(2, brand_name="ACME"),
            listing(3, page_url=""),
        ],
    )
    assert values(deduplicate_listings(raw_df), "listing_id", "copies") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_validation_reports_failure_reasons_in_order(spark):
    raw_df = make_dataframe(
        spark,
        "listings",
        [
            listing(1, available_size=""),
            listing(2, product_name="  ", available_size=None, review_count="2e6"),
            listing(3, total_sizes="34B", mrp="$30"),
        ],
    )
    assert values(
        with_validation_results(raw_df), "listing_id", "is_valid", "reasons"
    ) == [
        (1, True, ""),
        (2, False, "no_name,no_stock_list,bad_review_count"),
        (3, False, "overstocked,bad_price"),
    ]
