"""Star schema of three dimensions and a fact table, built from size rows with sales IDs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.size_rows import SIZE_ROW_TYPES, explode_size_rows, with_size_parts
from sizerun.functions.numbers import bitmap_index_and_mask
from sizerun.operators.joins import deal_in_runs, join_runs, lookup_join
from sizerun.operators.ordering import number_rows
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.sources.workspace import materialize

StarTables = Mapping[str, DataFrame]

FACT_TABLE = "fact_product_sales"
DIMENSION_KEYS = {
    "dim_product": "product_id",
    "dim_retailer": "retailer_id",
    "dim_size": "size_id",
}
TABLE_KEYS = {**DIMENSION_KEYS, FACT_TABLE: "sales_id"}

PREVIEW_ROWS = 20

# Attributes that form the natural key of each dimension.
DIMENSION_ATTRIBUTES = {
    "dim_product": (
        "brand_name",
        "sub_brand_name",
        "color",
        "product_name",
        "category",
        "subcategory",
    ),
    "dim_retailer": ("retailer",),
    "dim_size": ("size", "size_number", "size_letter", "size_group"),
}

# Output columns of each table, in order.
STAR_COLUMNS = {
    "dim_product": (*DIMENSION_ATTRIBUTES["dim_product"], "product_id", "is_available"),
    "dim_retailer": ("retailer", "retailer_id"),
    "dim_size": (
        "size",
        "size_number",
        "size_letter",
        "is_available",
        "size_id",
        "size_group",
    ),
    FACT_TABLE: (
        "sales_id",
        "product_id",
        "retailer_id",
        "size_id",
        "rating",
        "review_count",
        "is_available",
        "sales_amount",
        "total_offered_items",
        "available_items",
        "availability_percentage",
        "status",
        "Warning_Sanction",
    ),
}


def table_schema(table: str, entity_keys: bool = False) -> str:
    """Return a star table's DDL schema: row-keyed by default, entity-keyed with `entity_keys`."""
    columns = STAR_COLUMNS[table]
    if entity_keys and table != FACT_TABLE:
        columns = (*DIMENSION_ATTRIBUTES[table], DIMENSION_KEYS[table])
    column_types = {
        **SIZE_ROW_TYPES,
        **dict.fromkeys(DIMENSION_KEYS.values(), "bigint"),
    }
    return ", ".join(f"{name} {column_types[name.lower()]}" for name in columns)


def with_row_keys(size_rows: DataFrame) -> DataFrame:
    """Add the three dimension keys, each equal to `sales_id`."""
    return size_rows.withColumns(
        dict.fromkeys(DIMENSION_KEYS.values(), F.col("sales_id"))
    )


def build_row_keyed_star(size_rows: DataFrame) -> StarTables:
    """Build a star schema whose four tables each have one row per size row, keyed by `sales_id`."""
    keyed_rows = with_row_keys(size_rows)
    return {table: _select_output_columns(keyed_rows, table) for table in STAR_COLUMNS}


def build_entity_keyed_star(
    numbered_listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> StarTables:
    """Build a star schema whose dimensions have one row per distinct product, retailer and size.

    Surrogate keys start at 1 in order of first appearance. `numbered_listings` is a materialized
    result of `assign_sales_ids`. Product and retailer keys are assigned before it is exploded.
    """
    listings = numbered_listings.filter(F.col("n_kept") > 0)
    star, keyed_listings = {}, listings
    for table in ("dim_product", "dim_retailer"):
        entities = listings.groupBy(*DIMENSION_ATTRIBUTES[table])
        star[table] = _build_dimension(
            entities.agg(F.min("first_sales_id").alias("first")), table
        )
        keyed_listings = lookup_join(
            keyed_listings, star[table], DIMENSION_ATTRIBUTES[table]
        )
    sizes = (
        explode_size_rows(listings, rules)
        .groupBy("size")
        .agg(F.min("sales_id").alias("first"))
    )
    star["dim_size"] = _build_dimension(with_size_parts(sizes, rules), "dim_size")
    size_rows = explode_size_rows(
        keyed_listings, rules, keep=["product_id", "retailer_id"]
    )
    star[FACT_TABLE] = _select_output_columns(
        size_rows.join(star["dim_size"].select("size", "size_id"), "size"), FACT_TABLE
    )
    return star


def join_star(star: StarTables, row_keys: bool = False) -> DataFrame:
    """Denormalize the star schema by joining the fact table to its three dimensions.

    Set `row_keys` for tables from `build_row_keyed_star`. If the three foreign keys are equal in
    every fact row, each table is then shuffled only once. The result is the same either way.
    """
    joined = star[FACT_TABLE]
    if row_keys:
        foreign_keys = DIMENSION_KEYS.values()
        mismatch_count_expr = F.count_if(
            F.least(*foreign_keys) != F.greatest(*foreign_keys)
        )
        n_facts, n_mismatches = joined.agg(F.count("*"), mismatch_count_expr).first()
        if not n_mismatches:
            return build_wide_table(_join_equal_keys(star, n_facts))
    # With entity keys only `dim_product` is large, so join it first while fact rows are narrow.
    # With row keys every join shuffles, so join the widest dimension last.
    for table, key in (
        reversed(DIMENSION_KEYS.items()) if row_keys else DIMENSION_KEYS.items()
    ):
        joined = joined.join(star[table].select(key, *DIMENSION_ATTRIBUTES[table]), key)
    return build_wide_table(joined)


def build_wide_table(keyed_rows: DataFrame) -> DataFrame:
    """Select the fact columns, followed by all dimension attributes, from keyed size rows."""
    fact_columns = [name.lower() for name in STAR_COLUMNS[FACT_TABLE]]
    attribute_columns = [
        name for columns in DIMENSION_ATTRIBUTES.values() for name in columns
    ]
    renamed = keyed_rows.withColumnRenamed("Warning_Sanction", "warning_sanction")
    return renamed.select(*fact_columns, *attribute_columns)


def audit_star(star: StarTables) -> DataFrame:
    """Report, per dimension, the key violations that would make a join drop or duplicate facts.

    Keys are compared as bitmaps, 64 keys per word. Only words with a duplicate, missing or null
    key are then aggregated per key.
    """
    foreign_keys = star[FACT_TABLE].select(
        *(F.col(key).alias(table) for table, key in DIMENSION_KEYS.items())
    )
    key_occurrences = foreign_keys.unpivot(
        [], list(DIMENSION_KEYS), "table_name", "key"
    )
    key_occurrences = key_occurrences.withColumn("is_fact", F.lit(True))
    for table, key in DIMENSION_KEYS.items():
        key_occurrences = key_occurrences.union(
            star[table].select(F.lit(table), key, F.lit(False))
        )
    word_index, bit_mask = bitmap_index_and_mask(F.col("key"))
    key_occurrences = key_occurrences.withColumn("word", word_index)
    is_fact, n_rows, n_facts, dim_bitmap, fact_bitmap = map(
        F.col, ("is_fact", "n_rows", "n_facts", "held", "used")
    )
    count_exprs = (
        F.count_if(~is_fact).alias("n_rows"),
        F.count_if(is_fact).alias("n_facts"),
    )
    word_stats = materialize(
        key_occurrences.groupBy("table_name", "word").agg(
            *count_exprs,
            F.bit_or(F.when(~is_fact, bit_mask).otherwise(0)).alias("held"),
            F.bit_or(F.when(is_fact, bit_mask).otherwise(0)).alias("used"),
        )
    )
    is_valid = (
        F.isnotnull("word")
        & (n_rows == F.bit_count(dim_bitmap))
        & (dim_bitmap.bitwiseOR(fact_bitmap) == dim_bitmap)
    )
    audit_counts = word_stats.filter(is_valid).select(
        "table_name",
        n_rows,
        n_facts,
        *_key_violation_counts(
            F.lit(0), F.bit_count(dim_bitmap) - F.bit_count(fact_bitmap), F.lit(0)
        ),
    )
    invalid_words = word_stats.filter(~is_valid).select("table_name", "word")
    if not invalid_words.isEmpty():
        candidate_keys = lookup_join(
            key_occurrences,
            materialize(invalid_words),
            invalid_words.columns,
            "left_semi",
        )
        key_counts = candidate_keys.groupBy("table_name", "key").agg(*count_exprs)
        audit_counts = audit_counts.union(
            key_counts.select(
                "table_name",
                n_rows,
                n_facts,
                *_key_violation_counts(
                    n_rows > 1,
                    n_facts == 0,
                    F.when((n_rows == 0) | F.isnull("key"), n_facts).otherwise(0),
                ),
            )
        )
    return audit_counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in audit_counts.columns[1:])
    )


def get_preview_size_rows(
    numbered_listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the size rows for a preview, exploding only the listings it needs."""
    return explode_size_rows(
        numbered_listings.filter(F.col("first_sales_id") <= PREVIEW_ROWS), rules
    )


def preview(df: DataFrame, key: str) -> DataFrame:
    """Return the first `PREVIEW_ROWS` rows, ordered by `key`."""
    return df.orderBy(key).limit(PREVIEW_ROWS)


def _join_equal_keys(star: StarTables, n_facts: int) -> DataFrame:
    # XOR the other keys with `product_id` so they compress well in the shuffle.
    # Applying the same XOR again restores them.
    xor_columns = {
        key: F.col(key).bitwiseXOR(F.col("product_id"))
        for key in TABLE_KEYS.values()
        if key != "product_id"
    }
    partitioned_facts = deal_in_runs(
        star[FACT_TABLE].withColumns(xor_columns), "product_id", n_facts
    )
    joined = partitioned_facts.withColumns(xor_columns)
    for table, key in reversed(DIMENSION_KEYS.items()):
        dimension = star[table].select(key, *DIMENSION_ATTRIBUTES[table])
        joined = join_runs(
            joined, deal_in_runs(dimension, key, n_facts), key, "product_id"
        )
    return joined


def _key_violation_counts(
    duplicate_keys: Column, unused_keys: Column, orphan_facts: Column
) -> list[Column]:
    counts_by_name = {
        "repeated_keys": duplicate_keys,
        "unused_keys": unused_keys,
        "orphan_facts": orphan_facts,
    }
    return [count.cast("bigint").alias(name) for name, count in counts_by_name.items()]


def _select_output_columns(keyed_rows: DataFrame, table: str) -> DataFrame:
    columns = STAR_COLUMNS[table]
    return keyed_rows.select(*(name.lower() for name in columns)).toDF(*columns)


def _build_dimension(entities: DataFrame, table: str) -> DataFrame:
    """Assign surrogate keys in order of `first` (each entity's lowest `sales_id`), then drop it."""
    dimension = number_rows(materialize(entities), "first", DIMENSION_KEYS[table])
    return materialize(dimension.drop("first"))
