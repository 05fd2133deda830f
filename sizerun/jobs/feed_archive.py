"""Archive of the raw JSON feed as a typed table whose schema evolves as new keys appear."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sizerun.functions.text import row_digest
from sizerun.operators.joins import filter_new_keys
from sizerun.sources.delivery_log import DELIVERY_COLUMN, DeliveryLog
from sizerun.sources.json_feed import ParsedValue, parse_text_records
from sizerun.sources.json_shapes import (
    TypedPath,
    Shape,
    StoredValue,
    iter_declared_paths,
    collect_observed_paths,
)
from sizerun.sources.tables import literal_table
from sizerun.sources.workspace import materialize, scratch_scope

_LINE_SCHEMA = "line_id bigint, file_name string, line_digest binary"
_LINEAGE_COLUMNS = ("line_id", "file_name", "line_digest", "item_pos")
_JSON_PATHS_SCHEMA = "version bigint, path array<string>, kind string"


class FeedArchive:
    """Every record of the feed, including duplicates, with a typed column per top-level key.

    Arrays are stored as arrays and objects as structs; see `json_shapes` for mixed types.
    A delivery with new keys or types creates a new schema version. Existing files are not
    rewritten; they are widened on read, with nulls for the keys added later.

    Args:
        spark: The Spark session.
        path: The root folder for `records`, `quarantine` and `schema`.
        schema: Keys and types to store instead of the inferred ones. Incompatible values become
            null. A key that mixes integers and fractional numbers may be declared as a double.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._declared = (
            None if declared is None else set(iter_declared_paths(declared))
        )
        self._places = DeliveryLog(spark, f"{path}/schema", _JSON_PATHS_SCHEMA)
        self.quarantine = DeliveryLog(
            spark, f"{path}/quarantine", f"{_LINE_SCHEMA}, corrupt_record string"
        )
        self._additions = self._read_additions()

    def load(self, lines: DataFrame) -> None:
        """Append a delivery with the columns `line_id`, `file_name` and `raw_line`.

        The load is idempotent: lines already stored are skipped, so a delivery can be replayed
        in whole or in part, including after a failure at any point.
        """
        key_cols = ["line_id", "file_name", "raw_line"]
        hashed = lines.select(
            *key_cols, row_digest(lines, key_cols).alias("line_digest")
        )
        with scratch_scope():
            parsed = materialize(parse_text_records(hashed))
            records = parsed.filter(F.isnotnull("record"))
            self._widen(
                collect_observed_paths(records)
                if self._declared is None
                else self._declared
            )
            shape = self._shape(self._version)
            typed_cols = (
                shape.children[key]
                .convert(ParsedValue(F.col("record")[key]))
                .alias(name)
                for key, name in shape.names.items()
            )
            new_records = filter_new_keys(records, self.read(), "line_digest")
            self._records(self._version).append(
                new_records.select(*_LINEAGE_COLUMNS, *typed_cols)
            )
            malformed = parsed.filter(F.isnull("record"))
            self.quarantine.append(
                filter_new_keys(malformed, self.quarantine.read(), "line_digest")
            )

    def read(self) -> DataFrame:
        """Return all records in the latest schema, with the lineage columns first."""
        latest_shape = self._shape(self._version)
        table = self._records(self._version).read()
        for version in range(self._version):
            old_shape = self._shape(version)
            widened_cols = (
                latest_shape.children[key]
                .convert(StoredValue.under(key, old_shape, F.col))
                .alias(name)
                for key, name in latest_shape.names.items()
            )
            table = table.union(
                self._records(version).read().select(*_LINEAGE_COLUMNS, *widened_cols)
            )
        return table

    def value(self, key: str) -> StoredValue:
        """Return an accessor for a top-level key in `read` output that tolerates type changes."""
        return StoredValue.under(key, self._shape(self._version), F.col)

    @property
    def _version(self) -> int:
        return len(self._additions)

    def _read_additions(self) -> list[list[TypedPath]]:
        """Read the typed paths added by each version, sorted so field names are deterministic."""
        additions: list[list[TypedPath]] = [
            [] for _ in range(self._places.next_number())
        ]
        for version, path, kind in self._places.read(before=len(additions)).collect():
            additions[version].append((tuple(path), kind))
        return [sorted(typed_paths, key=repr) for typed_paths in additions]

    def _widen(self, typed_paths: set[TypedPath]) -> None:
        self._additions = self._read_additions()
        if new_paths := sorted(typed_paths.difference(*self._additions), key=repr):
            rows = ((self._version, *typed_path) for typed_path in new_paths)
            self._places.append(literal_table(self.spark, rows, _JSON_PATHS_SCHEMA))
            self._additions.append(new_paths)

    def _shape(self, version: int) -> Shape:
        shape = Shape(reserved=[*_LINEAGE_COLUMNS, DELIVERY_COLUMN])
        for typed_paths in self._additions[:version]:
            for typed_path in typed_paths:
                shape.add(*typed_path)
        return shape

    def _records(self, version: int) -> DeliveryLog:
        schema = ", ".join(
            [_LINE_SCHEMA, "item_pos int", *self._shape(version).fields()]
        )
        return DeliveryLog(
            self.spark, f"{self.path}/records/version-{version:06d}", schema
        )
