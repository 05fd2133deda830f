"""Test each named query against a SQL or brute-force reference on four contrasting datasets."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from sizerun.operators.ordering import MAX_GROUP_ROWS_SETTING
from sizerun.plans import QUERIES, has_sql, build_sql
from sizerun.schemas import RECORD_COLUMNS
from tests.awkward_data import write_awkward_tables
from tests.builders import sort_rows, write_tables
from tests.comparison import assert_same_table, run_sql
from tests.feed_model import (
    expected_archived_rows,
    write_feed_as_listings,
    expected_ingested_rows,
)
from tests.trimmed_csv_model import assert_records_match

# Results must not depend on the session time zone or on group splitting, even for small groups.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    MAX_GROUP_ROWS_SETTING: "7",
}
KEYS = ["sales_id", "product_id", "retailer_id", "size_id"]


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["supplied", "odd", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "supplied":
        return str(data_root / "sf0.001")
    if request.param == "odd":
        if not (data_root / "odd").is_dir():
            pytest.skip(
                "There is no folder of tables with nulls and repeats beside the others"
            )
        return str(data_root / "odd")
    write_dataset = write_awkward_tables if request.param == "awkward" else write_tables
    return write_dataset(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def outcome(request, spark, data_root, data_dir):
    """Yield a result lookup by query name. Small queries mostly wait, so they run concurrently."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    if not data_dir.startswith(str(data_root)):
        for key, value in ADVERSARIAL_SETTINGS.items():
            session.conf.set(key, value)

    def run_query(name):
        result_df = QUERIES[name](session, data_dir)
        return QueryResult(
            result_df.toArrow(), result_df._jdf.queryExecution().sparkPlan().toString()
        )

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_queries = (
        spec.params["query"] for spec in callspecs if spec and "query" in spec.params
    )
    query_names = dict.fromkeys(selected_queries)
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {name: pool.submit(run_query, name) for name in query_names}
    yield lambda name: futures[name].result() if name in futures else run_query(name)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(outcome, data_dir, query):
    assert_same_table(outcome(query).rows, run_sql(build_sql(query), data_dir))


@pytest.mark.parametrize("query", QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(outcome, query):
    for operator in (
        "EvalPython",
        "InPandas",
        "InArrow",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert operator not in outcome(query).plan


def test_feed_ingest_matches_python_parser(outcome, data_dir):
    rows = outcome("feed_ingest").rows.to_pylist()
    assert sort_rows(tuple(row.values()) for row in rows) == sort_rows(
        expected_ingested_rows(data_dir)
    )


def test_feed_typed_archive_matches_python_parser(outcome, data_dir):
    rows = outcome("feed_typed_archive").rows.to_pylist()
    assert sort_rows(tuple(row.values()) for row in rows) == sort_rows(
        expected_archived_rows(data_dir)
    )


def test_star_legacy_csv_export_serializes_every_size_row(outcome, data_dir):
    size_rows = run_sql(build_sql("star_csv_join"), data_dir)
    assert_records_match(outcome("star_legacy_csv_export").rows, size_rows)


def test_feed_readers_agree_on_record_count(outcome, data_dir):
    expected_count = len(list(expected_ingested_rows(data_dir)))
    assert outcome("json_scan").rows.num_rows == expected_count
    assert sum(outcome("dedup_rows").rows["copies"].to_pylist()) == expected_count


def test_adds_missing_subcategory_column_to_feed(outcome, data_dir):
    actual = outcome("optional_columns").rows
    ingested = outcome("feed_ingest").rows
    assert_same_table(
        *(table.select(["category", "subcategory"]) for table in (actual, ingested))
    )


def test_exported_feed_matches_size_rows_of_deduplicated_records(
    outcome, data_dir, tmp_path
):
    exported = outcome("catalog_star_export").rows.sort_by("sales_id")
    expected = run_sql(
        build_sql("star_csv_join"), write_feed_as_listings(data_dir, tmp_path)
    )
    assert_same_table(exported.drop_columns(KEYS), expected.drop_columns(KEYS))
    for key in KEYS:
        assert exported[key].to_pylist() == list(range(1, expected.num_rows + 1))


def test_streamed_feed_matches_size_rows_of_deduplicated_records(
    outcome, data_dir, tmp_path
):
    streamed = outcome("stream_feed_size_rows").rows.drop_columns("page_url")
    listings_dir = write_feed_as_listings(data_dir, tmp_path, RECORD_COLUMNS)
    expected = run_sql(build_sql("catalog_size_rows"), listings_dir).select(
        streamed.column_names
    )
    assert_same_table(streamed, expected)
