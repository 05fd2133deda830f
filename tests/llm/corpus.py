"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "node",
    "host",
    "kept",
    "n_words",
    "key",
    "block",
    "epoch",
    "locator",
    "digest",
    "spans",
    "ids",
    "chunk",
    "weight",
    "_value",
    "_key",
    "_metadata",
    "other_1",
    "with space",
    "with.dot",
)

ODD_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "é ß 漢字 \U0001f600 x y\x00z\x1c",
    "\n\n",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of `n_words` random words, determined by `seed`."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at `positions` with placeholders containing `tag` and the position."""
    words = split_words(text)
    for position in positions:
        words[position] = f"edit{tag}at{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document_table(
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> pa.Table:
    columns = [
        list(range(len(texts)) if ids is None else ids),
        list(texts),
        [None] * len(texts),
        ["site"] * len(texts) if sources is None else list(sources),
        [None] * len(texts),
    ]
    return pa.table(columns, schema=DOCUMENT_SCHEMA)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame with multiple partitions. IDs start at 0 unless provided."""
    return spark.createDataFrame(document_table(texts, **columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows sorted by the first column, nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()
