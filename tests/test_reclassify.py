"""Test that new rules apply to stored size rows exactly once across retries and partial runs."""

from sizerun.jobs.reclassify import ReclassifiedSizeRows
from tests.builders import make_dataframe, listing, values


def test_rules_update_and_remove_rows_exactly_once_after_interruption(spark, tmp_path):
    listings_df = make_dataframe(
        spark,
        "listings",
        [
            listing(1, product_name="Zephyr", total_sizes="12, 42D"),
            listing(2, brand_name="Acmee", total_sizes="34B"),
            listing(3, total_sizes="36B"),
        ],
    )
    aliases_df = make_dataframe(
        spark, "brand_aliases", [("acme", "Acme", ""), ("acmee", "Acme", "")]
    )
    draft_rules_df = make_dataframe(
        spark, "draft_rules", [(1, "category", "zephyr", "Bras")]
    )
    table = ReclassifiedSizeRows(spark, str(tmp_path))
    table.load(listings_df, aliases_df.filter("brand_key = 'acme'"))
    table.apply(listings_df, aliases_df, draft_rules_df)
    # Remove the _SUCCESS markers to simulate a job interrupted right after writing the change log.
    for folder in ("rows", "aliases"):
        (tmp_path / folder / "delivery-0000000001" / "_SUCCESS").unlink()
    assert table.read().count() == 4
    table.apply(listings_df, aliases_df, draft_rules_df)

    assert values(table.read(), "sales_id", "brand_name", "category") == [
        (2, "Acme", "Bras"),
        (3, "Acme", "Bras"),
        (4, "Acme", "Bras"),
    ]
    change_log_columns = (
        "sales_id",
        "old_brand_name",
        "old_category",
        "changed_columns",
        "outcome",
    )
    assert values(table.changes.read(), *change_log_columns) == [
        (1, "Acme", "Other", "category", "removed"),
        (2, "Acme", "Other", "category", "updated"),
        (3, "acmee", "Bras", "brand_name", "updated"),
    ]
    assert values(table.dictionary.read()) == values(aliases_df)
