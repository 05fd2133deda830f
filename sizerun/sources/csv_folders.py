"""Read and write CSV folders with lossless round-tripping of strings.

Files follow RFC 4180 quoting. Nulls are written as empty fields and empty strings as `""`, which
avoids a null sentinel in the files that could collide with a real value.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Values may contain newlines, so files aren't splittable. Cap their size to keep read tasks small.
MAX_RECORDS_PER_FILE = 2_000_000

_LOSSLESS_DIALECT = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's CSV writer defaults: trim whitespace and escape quotes with a backslash.
TRIMMED_DIALECT = {
    "escape": "\\",
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}

# Writer option overrides, keyed by dialect name.
DIALECTS = {"lossless": {}, "trimmed": TRIMMED_DIALECT}

_TRIMMED_FIELD_PATTERN = r'(?>"(?:[^"\\]++|\\.)*+"|[^,\n]*+)'


def write_csv(
    rows: DataFrame, path: str, compression: str = "none", **options: str | bool
) -> None:
    """Overwrite the CSV folder at `path`. Spark CSV writer `options` override the dialect."""
    writer = rows.write.mode("overwrite").options(
        **_LOSSLESS_DIALECT, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.option("compression", compression).options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by `write_csv`, failing on a header mismatch or malformed row."""
    # Spark reads nullValue ('' by default) as null even when quoted, so use a unique sentinel.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(
            **_DIALECT,
            multiLine=True,
            nullValue=null_sentinel,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path)
    )


def read_trimmed_records(
    spark: SparkSession, path: str, key_position: int
) -> DataFrame:
    """Read each raw `record` from a `TRIMMED_DIALECT` folder, dropping headers and line endings.

    `key` is the integer in the field at zero-based `key_position`. Records may span lines, so each
    task loads a whole file into memory: write the folder with a modest `maxRecordsPerFile`.
    """
    record_pattern = (
        rf"(?s)\G({_TRIMMED_FIELD_PATTERN}(?:,{_TRIMMED_FIELD_PATTERN})*+)\n"
    )
    key_pattern = rf"(?s)\A(?:{_TRIMMED_FIELD_PATTERN},){{{key_position}}}(-?[0-9]+)"
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.posexplode(F.regexp_extract_all("value", F.lit(record_pattern))).alias(
                "at", "record"
            )
        )
        .filter(F.col("at") > 0)
        .select(
            F.regexp_extract("record", key_pattern, 1).cast("bigint").alias("key"),
            "record",
        )
    )
