"""Catalog cleansing and size-availability analytics on Spark."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sizerun.catalog.brands import find_transitive_aliases
from sizerun.catalog.star import audit_star, join_star
from sizerun.jobs.current_catalog import CurrentCatalog
from sizerun.jobs.export import export_catalog, read_star
from sizerun.jobs.feed_archive import FeedArchive
from sizerun.jobs.ingest import Sorted, ingest_feed, validate_listings
from sizerun.jobs.reclassify import ReclassifiedSizeRows
from sizerun.jobs.size_row_tables import AppendOnlySizeRows, DailySizeRows
from sizerun.plans import QUERIES
from sizerun.reports.inventory import bra_subcategory_share, size_group_share
from sizerun.reports.sanctions import retailer_sanctions
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.session import build_session
from sizerun.sources.csv_folders import DIALECTS
from sizerun.sources.json_feed import read_lines, read_numbered_lines
from sizerun.sources.tables import built_in_aliases, read_parquet, stream_updates
from sizerun.sources.workspace import materialize, write_table
from sizerun.streaming import offer_state
from sizerun.streaming.feed import FeedSizeRows
from sizerun.streaming.updates import DailySanctions, UpdateDedup

_STORES = {
    "size-rows": AppendOnlySizeRows,
    "daily-size-rows": DailySizeRows,
    "current-catalog": CurrentCatalog,
}
_STREAMS = {
    "feed-size-rows": FeedSizeRows,
    "update-dedup": UpdateDedup,
    "daily-sanctions": DailySanctions,
    "status-alerts": offer_state.StatusAlerts,
    "scoreboard": offer_state.RetailerScoreboard,
    "price-changes": offer_state.PriceChanges,
    "sanction-recoveries": offer_state.SanctionRecoveries,
}


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw JSON listings into a star schema of four CSV folders."""
    aliases = _read_aliases(spark, args)
    report = export_catalog(
        spark,
        args.input,
        args.output,
        aliases,
        args.rules,
        args.entity_keys,
        args.compression,
        **(DIALECTS[args.csv_dialect] | dict(args.csv_option)),
    )
    report.show()


def findings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the size mix, the retailer ranking and the bra styles of an exported star."""
    joined = join_star(
        read_star(spark, args.star, args.entity_keys), row_keys=not args.entity_keys
    )
    rows = materialize(
        joined.select(
            "retailer", "category", "subcategory", "size_group", "warning_sanction"
        )
    )
    for report in (
        size_group_share(rows).orderBy("n_rows", ascending=False),
        retailer_sanctions(rows).orderBy("sanction_rank", "retailer"),
        bra_subcategory_share(rows).orderBy("n_rows", ascending=False),
    ):
        report.show(args.rows, truncate=False)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that every fact of an exported star finds exactly one row in each dimension."""
    faults = materialize(audit_star(read_star(spark, args.star, args.entity_keys)))
    faults.show()
    if not faults.filter("repeated_keys > 0 OR orphan_facts > 0").isEmpty():
        raise SystemExit("The keys of the four tables don't agree; export them again")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store raw JSON listings as a Parquet table, and quarantine malformed lines."""
    _print_counts(ingest_feed(read_numbered_lines(spark, args.input), args.output))


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add raw JSON files to a typed table that has a column for every key."""
    table = FeedArchive(spark, args.table, args.schema)
    table.load(read_numbered_lines(spark, args.input))
    _print_counts(Sorted(table.read(), table.quarantine.read()))


def reclassify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply aliases, their misspellings and draft rules to the stored size rows of listings."""
    listings = read_parquet(spark, args.listings, "listings")
    aliases = _read_aliases(spark, args) or built_in_aliases(spark)
    grown = aliases.unionByName(
        find_transitive_aliases(listings, aliases).select(aliases.columns)
    )
    table = ReclassifiedSizeRows(spark, args.table, args.rules)
    table.load(listings, aliases)
    table.apply(listings, grown, read_parquet(spark, args.draft_rules, "draft_rules"))
    table.revisions().groupBy("outcome").count().orderBy("outcome").show()


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort a Parquet table of listings into accepted and quarantined ones."""
    listings = read_parquet(spark, args.listings, "listings")
    _print_counts(validate_listings(listings, args.output, args.rules))


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load listings into a stored table, apply a delivery of updates to it, or both."""
    if _STORES[args.kind] is CurrentCatalog:
        table = CurrentCatalog(spark, args.table)
    else:
        table = _STORES[args.kind](
            spark, args.table, _read_aliases(spark, args), args.rules
        )
    if args.listings:
        table.load(read_parquet(spark, args.listings, "listings"))
    if args.updates:
        table.apply(read_parquet(spark, args.updates, "listing_updates"))
    print(f"{table.read().count()} rows in {args.table}")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    kind = _STREAMS[args.job]
    needs_brands = kind in (FeedSizeRows, offer_state.PriceChanges)
    brands = {"aliases": _read_aliases(spark, args)} if needs_brands else {}
    job = kind(spark, args.folder, rules=args.rules, **brands)
    if args.listings:
        if kind not in (offer_state.RetailerScoreboard, offer_state.PriceChanges):
            raise SystemExit(f"{args.job} doesn't start from listings")
        job.load(read_parquet(spark, args.listings, "listings"))

    limit = {"maxFilesPerTrigger": args.max_files}
    if kind is FeedSizeRows:
        source = read_lines(spark.readStream.options(**limit), args.landing)
    else:
        source = stream_updates(spark, args.landing, **limit)
    if args.every:
        job.start(source, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(source)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result = write_table(result, args.output)
    result.show(args.rows, truncate=False)


def list_queries() -> None:
    """Name and describe every query."""
    width = max(map(len, QUERIES))
    for name, function in QUERIES.items():
        print(f"{name:{width}}  {function.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        list_queries()
    else:
        args.run(build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sizerun", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    arguments = {
        "input": {"help": "file, folder or glob of line-delimited JSON"},
        "output": {"help": "folder for the results, which replace earlier ones"},
        "star": {"help": "folder that `export` wrote"},
        "listings": {"help": "Parquet table of listings"},
        "draft_rules": {"help": "Parquet table of draft keyword rules"},
        "kind": {"choices": _STORES},
        "table": {"help": "folder of the stored table"},
        "job": {"choices": _STREAMS},
        "landing": {"help": "folder in which files arrive"},
        "folder": {"help": "folder for the job's output, state and checkpoints"},
        "name": {"choices": QUERIES, "metavar": "name", "help": "see `list`"},
        "data_dir": {"help": "folder that holds <table>.parquet for each input table"},
        "--aliases": {"help": "Parquet brand dictionary; by default the built-in one"},
        "--rules": {
            "type": CatalogRules.from_file,
            "default": DEFAULT_RULES,
            "help": "JSON file of rules that replace the defaults",
        },
        "--entity-keys": {
            "action": "store_true",
            "help": "one dimension row per entity",
        },
        "--compression": {
            "default": "none",
            "help": "codec of the CSV files, such as gzip",
        },
        "--schema": {
            "help": "keys and types to store, as DDL; by default all, inferred"
        },
        "--csv-dialect": {
            "choices": DIALECTS,
            "default": "lossless",
            "help": "'trimmed' trims text and escapes quotes by a backslash, for older consumers",
        },
        "--csv-option": {
            "action": "append",
            "nargs": 2,
            "default": [],
            "metavar": ("NAME", "VALUE"),
            "help": "an option of Spark's CSV writer; may be repeated",
        },
        "--listings": {"help": "Parquet table of listings to start from"},
        "--updates": {"help": "Parquet delivery of updates"},
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
        "--max-files": {
            "type": int,
            "default": 1000,
            "help": "most files in one batch",
        },
        "--output": {"help": "Parquet table to replace by the whole result"},
        "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    }

    def add(run: Callable, *names: str) -> None:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in names:
            command.add_argument(name, **arguments[name])

    add(
        export,
        "input",
        "output",
        "--aliases",
        "--rules",
        "--entity-keys",
        "--compression",
        "--csv-dialect",
        "--csv-option",
    )
    add(findings, "star", "--entity-keys", "--rows")
    add(audit, "star", "--entity-keys")
    add(ingest, "input", "output")
    add(archive, "input", "table", "--schema")
    add(reclassify, "listings", "draft_rules", "table", "--aliases", "--rules")
    add(validate, "listings", "output", "--rules")
    add(store, "kind", "table", "--listings", "--updates", "--aliases", "--rules")
    add(
        stream,
        "job",
        "landing",
        "folder",
        "--listings",
        "--aliases",
        "--rules",
        "--every",
        "--max-files",
    )
    add(query, "name", "data_dir", "--output", "--rows")
    commands.add_parser("list", help=list_queries.__doc__)
    return parser


def _read_aliases(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return read_parquet(spark, args.aliases, "brand_aliases") if args.aliases else None


def _print_counts(written: Sorted) -> None:
    print(
        f"{written.accepted.count()} accepted, {written.quarantined.count()} quarantined"
    )
