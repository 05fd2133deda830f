"""Readers for the crawler feed: line-delimited JSON, one record or array of records per line.

Values keep their original text, so a price of 39.50 equals "39.50" and differs from 39.5. Spark's
parser would reformat numbers, so they are quoted and prefixed with a type marker before parsing.
Strings that could be mistaken for another type get a different marker. A single parse then yields
both the text and the JSON type of every value, and all record readers here build on that parse.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamReader

from sizerun.operators.profiling import deduplicate_with_counts
from sizerun.schemas import LISTING_FIELDS
from sizerun.sources.workspace import materialize

# The field under which malformed lines appear in an inferred schema.
CORRUPT_FIELD = "_corrupt_record"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The type markers are Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARK = chr(0xFDD0)
_STRING_MARK = chr(0xFDD1)

_REST_OF_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING = f'"{_REST_OF_STRING}'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-])*+)({_NUMBER})(?!\s*:)'
_AMBIGUOUS_PREFIX = (
    rf'(?:[{{\[{_NUMBER_MARK}{_STRING_MARK}]|[a-z]{{0,4}}+\\u|true"|false")'
)
_NULL_MEMBERS = rf"(?:{_STRING}:null,?)++"
_UP_TO_NEXT_NULL_MEMBERS = (
    rf'\G((?:[^",]++|{_STRING}(?!:null)|,(?!{_NULL_MEMBERS}\}}))*+),?{_NULL_MEMBERS}'
)


@dataclass(frozen=True)
class ParsedValue:
    """Typed accessor for a top-level or nested value in a `record` from `parse_text_records`."""

    text: Column

    def kind(self) -> Column:
        """Return the type: long, double, boolean, string, array or struct; null for JSON null."""
        return _value_type(self.text)

    def of_kind(self, kind: str) -> Column:
        """Return the value as the scalar type `kind`, or null if it has a different type."""
        return F.when(
            self.kind() == kind, _strip_type_marker(self.text, self.text).try_cast(kind)
        )

    def number(self) -> Column:
        """Return any numeric value as a double, or null for other types."""
        number_text = F.substr(self.text, F.lit(2))
        return F.when(
            self.text.startswith(_NUMBER_MARK), number_text.try_cast("double")
        )

    def map_members(self, func: Callable[[Callable], Column]) -> Column:
        """Call `func` with a getter for the object's members. Non-objects yield null."""
        result = self._with_members(
            lambda members: func(lambda key: ParsedValue(members[key]))
        )
        return F.when(self.text.startswith("{"), result)

    def map_elements(self, func: Callable[["ParsedValue"], Column]) -> Column:
        """Apply `func` to each array element. Non-arrays yield null."""
        elements = F.when(
            self.text.startswith("["), F.from_json(self.text, "array<string>")
        )
        return F.transform(elements, lambda text: func(ParsedValue(text)))

    def contents(self) -> Column:
        """Return `key`/`value` entries for an object or array. Array elements have a null key."""
        null_key = F.lit(None).cast("string").alias("key")
        elements = self.map_elements(
            lambda element: F.struct(null_key, element.text.alias("value"))
        )
        members = self._with_members(F.map_entries)
        return F.when(self.text.startswith("{"), members).otherwise(elements)

    def _with_members(self, func: Callable[[Column], Column]) -> Column:
        # Wrap the object in a one-element array so it is parsed once, however often it is read.
        parsed = F.array(F.from_json(self.text, "map<string, string>"))
        return F.get(F.transform(F.transform(parsed, _deduplicate_map_keys), func), 0)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line as `file_name` and `raw_line`, using `spark.read` or `spark.readStream`."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding the 1-based line number within each file as `line_id`.

    Large files are still read in parallel: only the per-split line counts are sorted.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    running_count = F.sum("n_lines").over(
        Window.partitionBy(split_keys[0]).orderBy(split_keys[1])
    )
    offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last"))
        .select(*split_keys, (running_count - F.col("last")).alias("shift"))
    )
    line_id = (F.col("serial") + F.col("shift")).alias("line_id")
    return lines.join(offsets, split_keys).select(line_id, "file_name", "raw_line")


def read_feed(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read the feed into one typed column per key, inferring the schema if none is given.

    Inferred columns are sorted alphabetically, with JSON arrays and objects as arrays and structs.
    Malformed lines go to `_corrupt_record`. Values that don't fit a declared type become null.
    """
    lines = read_lines(spark.read, path)
    if schema is None:
        schema = infer_struct_type(lines)

    def cast_field(field: StructField) -> Column:
        text = F.col("texts")[field.name]
        if field.name == CORRUPT_FIELD:
            text = F.coalesce("corrupt_record", text)
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return F.from_json(text, field.dataType).alias(field.name)
        return text.try_cast(field.dataType).alias(field.name)

    texts = F.transform_values("record", lambda _, text: _original_text(text))
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        parse_text_records(lines)
        .withColumn("texts", texts)
        .select(*map(cast_field, fields))
    )


def infer_struct_type(lines: DataFrame) -> StructType:
    """Infer a schema that fits all records. Conflicting types fall back to string."""
    text, kind = F.col("text"), F.col("kind")
    placeholders = F.create_map(
        *map(F.lit, ("long", "0", "double", "0e0", "boolean", "true"))
    )
    sample = F.when(_is_nested(text), _original_text(text)).otherwise(
        placeholders[kind]
    )
    string_fallback = F.lit("").cast("variant")
    value = F.when(
        kind.isNotNull(), F.coalesce(F.try_parse_json(sample), string_fallback)
    )
    types_df = (
        _entries(lines)
        .groupBy("field_name")
        .agg(F.schema_of_variant_agg(value).alias("type"))
    )

    def parse_ddl(ddl: str) -> DataType:
        return DataType.fromDDL(
            re.sub(r"(`[^`]*`)|OBJECT<", lambda m: m[1] or "STRUCT<", ddl)
        )

    fields = sorted(types_df.dropna().collect())
    types = {
        ddl: _to_json_reader_type(parse_ddl(ddl)) for ddl in {ddl for _, ddl in fields}
    }
    return StructType([StructField(name, types[ddl]) for name, ddl in fields])


def parse_records(
    lines: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Parse lines into one row per record, with `item_pos`, `fields` as text and `corrupt_record`.

    A malformed line yields one row with null fields and the raw line in `corrupt_record`. Blank
    lines and empty arrays yield no rows. Columns other than `raw_line` are passed through.
    """
    return parse_text_records(lines).select(
        *lines.drop("raw_line").columns,
        "item_pos",
        *map(_extract_field, fields),
        "corrupt_record",
    )


def parse_distinct_records(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate records, counting occurrences in `copies`.

    Unlike `parse_records`, this keeps non-listing keys, in `other_fields`. Records are duplicates
    if they differ only in key order, null-valued keys, or quotes around numbers, at any depth.
    """
    extras = F.map_filter(
        "record", lambda key, text: text.isNotNull() & ~key.isin(*LISTING_FIELDS)
    )
    extras = F.transform_values(extras, lambda _, text: _canonical_text(text))
    listing_values = F.array(*(F.col("record")[name] for name in LISTING_FIELDS))
    deduped_df = materialize(
        deduplicate_with_counts(
            parse_text_records(lines).select(
                *map(_extract_field, LISTING_FIELDS),
                F.to_json(
                    F.map_from_entries(F.sort_array(F.map_entries(extras)))
                ).alias("other_fields"),
                "corrupt_record",
                F.when(
                    F.exists(listing_values, _is_nested),
                    F.transform(listing_values, _canonical_text),
                ).alias("canonical"),
            )
        )
    )
    # Listing fields aren't normalized, so deduplicate the few records with nested ones separately.
    nested_df = (
        deduped_df.filter(F.isnotnull("canonical"))
        .groupBy("canonical", "other_fields", "corrupt_record")
        .agg(
            F.min(F.struct(*LISTING_FIELDS)).alias("listed"),
            F.sum("copies").alias("copies"),
        )
        .select("listed.*", "other_fields", "corrupt_record", "copies")
    )
    return (
        deduped_df.filter(F.isnull("canonical"))
        .drop("canonical")
        .unionByName(nested_df)
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return one row per top-level key, with its inferred type and presence and null counts.

    Mixed types fall back to string, except that a mix of long and double widens to double.
    """
    return _count_keys(lines).filter(F.isnotnull("field_name"))


def null_counts(lines: DataFrame) -> DataFrame:
    """Return each key's inferred type and the number of records where it is null or missing."""
    counts = materialize(_count_keys(lines))
    n_records = counts.agg(F.max("n_present")).scalar()
    nulls = (n_records - F.col("n_present") + F.col("n_null")).alias("nulls")
    return counts.filter(F.isnotnull("field_name")).select(
        "field_name", "inferred_type", nulls
    )


def _entries(lines: DataFrame) -> DataFrame:
    """Explode each record into a row per key, with `text` and `kind`, plus a null sentinel row."""
    record = F.coalesce("record", F.create_map(F.lit(CORRUPT_FIELD), F.lit("")))
    sentinel = F.lit(None).cast("struct<key string, value string>")
    entry = F.inline(F.array_append(F.map_entries(record), sentinel)).alias(
        "field_name", "text"
    )
    return (
        parse_text_records(lines)
        .select("file_name", entry)
        .withColumn("kind", _value_type(F.col("text")))
    )


def _count_keys(lines: DataFrame) -> DataFrame:
    """Aggregate types and counts per key. An extra row with null `field_name` counts records."""
    types = F.sort_array(F.collect_set("kind"))
    return (
        _entries(lines)
        .groupBy("field_name", "file_name", "kind")
        .count()
        .groupBy("field_name")
        .agg(
            F.when(F.size(types) == 1, F.get(types, 0))
            .when(types == F.lit(["double", "long"]), "double")
            .otherwise("string")
            .alias("inferred_type"),
            F.sum("count").alias("n_present"),
            F.sum(F.when(F.isnull("kind"), F.col("count")).otherwise(0)).alias(
                "n_null"
            ),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def parse_text_records(lines: DataFrame) -> DataFrame:
    """Replace `raw_line` with `item_pos`, `record` (a map of marked text) and `corrupt_record`."""
    # Parsing into a struct would skip a malformed value and accept the rest of the record.
    record_type = "map<string, string>"
    line = F.col("raw_line")
    is_array = line.rlike(r"\A\s*\[")
    # The parser ignores trailing content after the first value. Wrapping the line as the first
    # of two array elements forces it to parse the whole line.
    prefix = F.when(is_array, "[").otherwise("[[")
    suffix = F.when(is_array, "").otherwise("]")
    wrapped = F.concat(prefix, _add_type_markers(line), suffix, F.lit(",[]]"))
    records = F.get("parsed", 0)
    is_well_formed = (
        (F.array_size("parsed") == 2)
        & (F.array_size(F.get("parsed", 1)) == 0)
        & (is_array | (F.array_size(records) == 1))
        & ~F.exists(records, F.isnull)
    )
    items = F.when(is_well_formed, records).otherwise(
        F.array(F.lit(None).cast(record_type))
    )
    return (
        lines.filter(line.rlike(r"\S"))
        .withColumn(
            "parsed",
            F.from_json(wrapped, f"array<array<{record_type}>>", _STRICT_JSON_OPTIONS),
        )
        .select(*lines.columns, F.posexplode(items).alias("item_pos", "record"))
        .withColumn("corrupt_record", F.when(F.isnull("record"), line))
        .withColumn("record", _deduplicate_map_keys(F.col("record")))
        .drop("raw_line")
    )


def _deduplicate_map_keys(record: Column) -> Column:
    keys = F.map_keys(record)
    last_entries = F.filter(
        F.map_entries(record),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(record)


def _next_value_pattern(prefix: str) -> str:
    """Build a regex capturing up to the opening quote of the next string value with `prefix`."""
    return rf'\G((?:[^"]++|"(?!{prefix}){_REST_OF_STRING}|{_STRING}(?=\s*:))*+)"'


def _add_type_markers(line: Column) -> Column:
    def build_prefix(marker: str) -> str:
        return json.dumps(marker)[:-1].replace("\\", "\\\\")

    ambiguous_pattern = f"{_next_value_pattern(_AMBIGUOUS_PREFIX)}({_REST_OF_STRING})"
    marked_line = F.when(
        line.rlike(f'"{_AMBIGUOUS_PREFIX}'),
        F.regexp_replace(line, ambiguous_pattern, f"$1{build_prefix(_STRING_MARK)}$2"),
    ).otherwise(line)
    return F.regexp_replace(
        marked_line, _UP_TO_NEXT_NUMBER, f'$1{build_prefix(_NUMBER_MARK)}$2"'
    )


def _is_nested(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[")


def _value_type(text: Column) -> Column:
    """Return the type of a marked value, or null for JSON null."""
    is_long = (
        ~text.rlike("[.eE]") & F.substr(text, F.lit(2)).try_cast("long").isNotNull()
    )
    return (
        F.when(
            text.startswith(_NUMBER_MARK), F.when(is_long, "long").otherwise("double")
        )
        .when(text.startswith("{"), "struct")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.isNotNull(), "string")
    )


def _strip_type_marker(text: Column, if_nested: Column) -> Column:
    is_marked = text.startswith(_NUMBER_MARK) | text.startswith(_STRING_MARK)
    content = F.substr(text, F.lit(2))
    return F.when(is_marked, content).when(_is_nested(text), if_nested).otherwise(text)


def _strip_nested_type_markers(nested: Column) -> Column:
    any_marker = f"[{_NUMBER_MARK}{_STRING_MARK}]"
    pattern = f"{_next_value_pattern(any_marker)}{any_marker}({_REST_OF_STRING})"
    return F.regexp_replace(nested, pattern, '$1"$2')


def _original_text(text: Column) -> Column:
    """Restore a marked value's original text: the content of a string, otherwise compact JSON."""
    number_pattern = f'{_next_value_pattern(_NUMBER_MARK)}{_NUMBER_MARK}([^"]*)"'
    return _strip_type_marker(
        text, _strip_nested_type_markers(F.regexp_replace(text, number_pattern, "$1$2"))
    )


def _canonical_text(text: Column) -> Column:
    """Like `_original_text`, but sort keys, drop null members and quote numbers in nested JSON."""
    quoted = _strip_nested_type_markers(text)
    sorted_json = F.coalesce(F.to_json(F.try_parse_json(quoted)), quoted)
    return _strip_type_marker(
        text, F.regexp_replace(sorted_json, _UP_TO_NEXT_NULL_MEMBERS, "$1")
    )


def _extract_field(name: str) -> Column:
    return _original_text(F.col("record")[name]).alias(name)


def _to_json_reader_type(inferred: DataType) -> DataType:
    """Convert a variant schema to JSON reader types, using string for mixed or unknown types."""
    match inferred:
        case ArrayType():
            return ArrayType(_to_json_reader_type(inferred.elementType))
        case StructType() if inferred.fields:
            fields = [
                StructField(field.name, _to_json_reader_type(field.dataType))
                for field in inferred
            ]
            return StructType(fields)
        case DecimalType() | DoubleType():
            return DoubleType()
        case LongType() | BooleanType():
            return inferred
    return StringType()
