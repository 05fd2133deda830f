"""Text normalisation, record hashing and regex escaping."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII punctuation, which covers all regex metacharacters.
_SPECIAL_CHARACTER = r"[!-/:-@\[-`{-~]"


def literal_pattern(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regex."""
    return re.sub(_SPECIAL_CHARACTER, r"\\\g<0>", text)


def literal_pattern_column(text: Column | str) -> Column:
    """Apply the escaping of `literal_pattern` to each value of a column."""
    return F.regexp_replace(text, _SPECIAL_CHARACTER, r"\\$0")


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a pattern, in order. Null text returns null."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def brand_key(brand_name: Column | str) -> Column:
    """Return a brand's lookup key: its name, trimmed and lowercased."""
    return F.lower(F.trim(brand_name))


def name_key(product_name: Column | str) -> Column:
    """Normalise a name to lowercase alphanumeric words separated by single spaces."""
    return F.array_join(find_all(F.lower(product_name), r"[\p{L}\p{Nd}]+"), " ")


def text_digest(values: Sequence[Column | str]) -> Column:
    """Hash values as text with SHA-256. Length prefixes mark boundaries and tell null from ''."""
    length_prefixed = (
        F.concat_ws(":", F.octet_length(value), value) for value in values
    )
    return F.unhex(F.sha2(F.concat_ws(",", *length_prefixed), 256))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Compute `text_digest` over columns of any primitive type, independent of time zone."""
    dtypes = dict(df.dtypes)
    return text_digest(
        [
            (F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)).cast(
                "string"
            )
            for name in columns
        ]
    )


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions; '' if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
