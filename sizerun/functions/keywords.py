"""Keyword matching and label selection from ordered conditions."""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from sizerun.functions.text import literal_pattern

# Unicode letters and digits, plus underscore. U+10000 is already a letter, but is listed because
# Java lookbehind only steps by whole code points if the pattern contains one above U+FFFF.
WORD_CHARACTER = "[\\p{L}\\p{Nd}_\U00010000]"


def mentions(
    text: Column, keywords: Sequence[str], lowered: Column | None = None
) -> Column:
    """Check whether the text contains any keyword as a whole word, ignoring ASCII case.

    For long text, pass the lowercased column as `lowered`. A substring prefilter on the
    keywords' common prefix then skips the regex for most rows.
    """
    # Testing the first letter before the boundary rules out most positions at half the cost.
    first_chars = literal_pattern("".join(sorted({keyword[0] for keyword in keywords})))
    words = "|".join(map(literal_pattern, keywords))
    is_match = text.rlike(
        f"(?i)(?=[{first_chars}])(?<!{WORD_CHARACTER})(?:{words})(?!{WORD_CHARACTER})"
    )
    prefix = commonprefix(list(keywords))
    if lowered is None or not prefix or not prefix.isascii():
        return is_match
    return lowered.contains(prefix.lower()) & is_match


def contains_any(text: Column, fragments: Sequence[str]) -> Column:
    """Check whether the text contains any fragment as a substring, even inside a word."""
    return text.rlike("|".join(map(literal_pattern, fragments)))


def first_matching_label(
    conditions: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, as one flat CASE expression."""
    case_expr = F.when(F.lit(False), "")
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in rule order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
