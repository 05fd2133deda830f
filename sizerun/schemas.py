"""Columns and declared schemas of the input tables."""

# Fields scraped from a product page, all as raw strings.
LISTING_FIELDS = (
    "product_name",
    "brand_name",
    "retailer",
    "description",
    "color",
    "total_sizes",
    "available_size",
    "mrp",
    "rating",
    "review_count",
    "category",
    "subcategory",
)

# All columns of a crawled record. Rows that match on these columns are duplicate listings.
RECORD_COLUMNS = (*LISTING_FIELDS, "page_url", "offer_id", "scraped_at")

RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in LISTING_FIELDS)
    + ", page_url string, offer_id bigint, scraped_at timestamp"
)

TABLE_SCHEMAS = {
    "listings": f"listing_id bigint, {RECORD_SCHEMA}",
    "listing_updates": (
        f"update_id bigint, {RECORD_SCHEMA}, is_removed boolean, received_at timestamp"
    ),
    "feed_lines": "line_id bigint, file_name string, raw_line string",
    "brand_aliases": "brand_key string, brand_name string, sub_brand_name string",
    "draft_rules": "rule_id bigint, rule_set string, phrase string, rule_label string",
}
