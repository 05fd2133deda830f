"""Expressions over comma-separated size lists and individual sizes.

Lists are cleaned and searched as whole strings, which takes one regular expression call per
listing instead of several per size.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from sizerun.functions.keywords import first_matching_label
from sizerun.functions.text import find_all, literal_pattern
from sizerun.rules import DEFAULT_RULES, UNKNOWN_SIZE, CatalogRules

_SEPARATOR = r",\s*"
_END_OF_SIZE = "(?![^,])"
_NEVER_MATCH = "(?!)"


def raw_tokens(size_list: Column | str) -> Column:
    """Split the list on commas without cleaning it. Empty and duplicate tokens are kept."""
    return F.split(size_list, _SEPARATOR)


def token_count(size_list: Column | str) -> Column:
    """Count the raw tokens in a list. An empty string counts as one token."""
    without_commas = F.replace(size_list, F.lit(","))
    return F.octet_length(size_list) - F.octet_length(without_commas) + 1


def normalize_separators(size_list: Column | str) -> Column:
    """Remove the whitespace after each comma. A null list returns ''."""
    return F.coalesce(F.regexp_replace(size_list, _SEPARATOR, ","), F.lit(""))


def clean_size_list(size_list: Column | str) -> Column:
    """Strip parenthesised notes and everything but ASCII letters and digits from each size.

    Commas are preserved, so every size keeps its position.
    """
    without_spaces = F.replace(size_list, F.lit(" "))
    return F.regexp_replace(without_spaces, r"[^\p{Alnum},](?:(?<=\()[^),]*\))?", "")


def distinct_sizes(size_list: Column | str) -> Column:
    """Return the distinct, non-empty cleaned sizes in upper case; an empty array for null."""
    cleaned = clean_size_list(F.coalesce(size_list, F.lit("")))
    return F.array_remove(F.array_distinct(F.split(F.upper(cleaned), ",")), "")


def size_number(size: Column | str) -> Column:
    """Extract the first number in a cleaned size; null if there is none or it overflows an int."""
    return F.regexp_substr(size, F.lit("[0-9]+")).try_cast("int")


def size_letter(size: Column | str) -> Column:
    """Extract the trailing letters of a cleaned size; '' if there are none."""
    return F.regexp_extract(size, r"\p{Alpha}++$", 0)


def size_group(
    size: Column, number: Column, rules: CatalogRules = DEFAULT_RULES
) -> Column:
    """Return the group of a cleaned size, or Unknown. `number` is the size's `size_number`."""
    band_conditions = {
        group: number.between(*bounds) for group, bounds in rules.size_bands.items()
    }
    pattern_conditions = {
        group: size.rlike(f"^(?:{'|'.join(patterns)})$")
        for group, patterns in rules.size_patterns.items()
    }
    return first_matching_label(
        band_conditions, first_matching_label(pattern_conditions, UNKNOWN_SIZE)
    )


def has_size_in(
    cleaned: Column, groups: Sequence[str], rules: CatalogRules = DEFAULT_RULES
) -> Column:
    """Check whether a cleaned list, or a single cleaned size, has a size in any of `groups`."""
    return F.concat(F.lit(","), cleaned).rlike(
        f",(?:{_size_group_pattern(groups, rules)})"
    )


def sizes_in_groups(
    cleaned: Column, groups: Sequence[str], rules: CatalogRules = DEFAULT_RULES
) -> Column:
    """Extract the sizes in a cleaned list that belong to any of `groups`, keeping duplicates."""
    return find_all(
        F.concat(F.lit(","), cleaned), f",({_size_group_pattern(groups, rules)})", 1
    )


def blank_sizes_outside_groups(
    cleaned: Column, groups: Sequence[str], rules: CatalogRules = DEFAULT_RULES
) -> Column:
    """Replace sizes outside `groups` with '' in a cleaned list, preserving positions."""
    return _blank_matching_sizes(
        cleaned, f"(?!{_size_group_pattern(groups, rules)})[^,]++"
    )


def blank_sizes(cleaned: Column, sizes: Sequence[str]) -> Column:
    """Replace exact matches of `sizes` with '' in a cleaned list, preserving positions."""
    return _blank_matching_sizes(
        cleaned, f"(?:{'|'.join(map(literal_pattern, sizes))}){_END_OF_SIZE}"
    )


def _blank_matching_sizes(cleaned: Column, size_pattern: str) -> Column:
    # Prepend a comma so that the regex only has to attempt matches at commas.
    replaced = F.regexp_replace(F.concat(F.lit(","), cleaned), f",{size_pattern}", ",")
    return F.substr(replaced, F.lit(2))


def _size_group_pattern(groups: Sequence[str], rules: CatalogRules) -> str:
    """Build a single regex matching the sizes that `size_group` assigns to any of `groups`."""
    fallback = _NEVER_MATCH
    for group, patterns in reversed(list(rules.size_patterns.items())):
        pattern = f"(?:{'|'.join(patterns)}){_END_OF_SIZE}"
        fallback = (
            f"{pattern}|{fallback}"
            if group in groups
            else f"(?!{pattern})(?:{fallback})"
        )
    included_bands = [
        bounds for group, bounds in rules.size_bands.items() if group in groups
    ]
    excluded_bands = [
        bounds for group, bounds in rules.size_bands.items() if group not in groups
    ]
    return f"{_band_pattern(included_bands)}|(?!{_band_pattern(excluded_bands)})(?:{fallback})"


def _band_pattern(ranges: Sequence[Sequence[int]]) -> str:
    """Build a regex matching the sizes whose first number is in any of the inclusive ranges."""
    numbers = sorted(number for low, high in ranges for number in range(low, high + 1))
    number_pattern = "|".join(
        f"{tens or ''}[{''.join(str(number % 10) for number in group)}]"
        for tens, group in groupby(numbers, lambda number: number // 10)
    )
    return (
        rf"\p{{Alpha}}*+0*(?:{number_pattern})(?!\d)\w*+" if numbers else _NEVER_MATCH
    )
