"""Discover materials and styles that the keyword rules miss.

Product descriptions mention materials and styles in a few recurring contexts: "82% ___,",
". ___ fit". These contexts, or *slots*, consist of the tokens on either side of a term and are
learned from the existing keywords. Other unigrams and bigrams that mostly occur in the same slots
are treated as new materials or styles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.attributes import filter_by_category, with_styles
from sizerun.catalog.offers import get_latest_listings
from sizerun.functions.text import find_all
from sizerun.operators.joins import lookup_join
from sizerun.rules import BRAS, DEFAULT_RULES, CatalogRules
from sizerun.sources.tables import literal_table
from sizerun.sources.workspace import materialize

# Matches a word (including hyphens) or a single punctuation mark or symbol. Digits are skipped,
# so "82%" and "7%" produce the same token.
_TOKEN_PATTERN = r"\p{L}++(?:-\p{L}++)*+|[^\p{L}\p{Nd}\p{Z}\s]"
_TERM_PATTERN = r"^\p{L}\S{2,}(?: \p{L}\S{2,})?$"


def discover_styles(
    listings: DataFrame,
    rules: CatalogRules = DEFAULT_RULES,
    min_slot_labels: int = 2,
    min_slot_purity: float = 0.2,
    min_confidence: float = 0.5,
    min_descriptions: int = 2,
) -> DataFrame:
    """Return one row per new material or style `term` found in bra descriptions.

    Each offer is counted once, using its latest listing. `share` is the fraction of all bras that
    mention the term, `unlabelled_bras` counts those that mention it but no known style, and
    `similar_label` is the most frequent known style in the term's most frequent slot.

    Args:
        listings: Raw listings. Slots are learned from descriptions across all categories.
        rules: Catalog rules whose style keywords are used as seed terms.
        min_slot_labels: Minimum number of distinct known styles observed in a slot.
        min_slot_purity: Minimum fraction of a slot's term occurrences that are known keywords.
        min_confidence: Minimum fraction of a term's occurrences that are in qualifying slots.
        min_descriptions: Minimum number of such occurrences, after deduplicating descriptions.
    """
    offers = materialize(
        get_latest_listings(listings, ["product_name", "description", "category"])
    )
    term_slot_counts = materialize(_count_term_slots(offers, rules))
    count = F.col("count")
    is_known = F.isnotnull("label")
    slots = (
        term_slot_counts.groupBy("slot")
        .agg(
            F.count_distinct("label").alias("labels"),
            (F.sum(F.when(is_known, count)) / F.sum(count)).alias("purity"),
            F.max_by("label", F.when(is_known, F.struct(count, "label"))).alias(
                "similar_label"
            ),
        )
        .filter(
            (F.col("labels") >= min_slot_labels) & (F.col("purity") >= min_slot_purity)
        )
    )
    in_slot = F.isnotnull("similar_label")
    terms = (
        lookup_join(term_slot_counts.filter(~is_known), slots, ["slot"], "left")
        .groupBy("term")
        .agg(
            F.sum(F.when(in_slot, count)).alias("evidence"),
            (F.sum(F.when(in_slot, count)) / F.sum(count)).alias("confidence"),
            F.max(F.when(in_slot, F.struct(count, "similar_label"))).alias("main_slot"),
        )
        .filter(
            (F.col("confidence") >= min_confidence)
            & (F.col("evidence") >= min_descriptions)
        )
    )
    return (
        _count_bras_by_term(offers, rules)
        .join(terms, "term")
        .select(
            "term",
            "main_slot.similar_label",
            "confidence",
            "n_bras",
            "share",
            "unlabelled_bras",
        )
    )


def _with_slot_fills(df: DataFrame) -> DataFrame:
    """Add `fills`, an array pairing each `term` in the description with its context `slot`."""
    tokens = F.col("tokens")

    def extract_ngrams(n: int) -> Column:
        return F.transform(
            F.slice(tokens, 1, F.greatest(F.size(tokens) - n - 1, F.lit(0))),
            lambda prev_token, i: F.struct(
                F.array_join(F.slice(tokens, i + 2, n), " ").alias("term"),
                F.concat_ws(" ", prev_token, tokens[i + n + 1]).alias("slot"),
            ),
        )

    # Pad with periods so the start and end of the text act as sentence boundaries.
    padded = F.concat(F.lit(". "), F.lower("description"), F.lit(" ."))
    ngrams = F.filter(
        F.concat(extract_ngrams(1), extract_ngrams(2)),
        lambda ngram: ngram["term"].rlike(_TERM_PATTERN),
    )
    return df.withColumn("tokens", find_all(padded, _TOKEN_PATTERN)).withColumn(
        "fills", ngrams
    )


def _count_term_slots(offers: DataFrame, rules: CatalogRules) -> DataFrame:
    """Count distinct descriptions per term and slot, and attach the term's style label, if any."""
    keywords = literal_table(
        offers.sparkSession,
        (
            (word.lower(), label)
            for label, words in rules.style_keywords.items()
            for word in words
        ),
        "term string, label string",
    )
    return (
        _with_slot_fills(offers.select("description").distinct())
        .select(F.inline(F.array_distinct("fills")))
        .groupBy("term", "slot")
        .count()
        .join(keywords, "term", "left")
    )


def _count_bras_by_term(offers: DataFrame, rules: CatalogRules) -> DataFrame:
    description_counts = materialize(
        with_styles(filter_by_category(offers, BRAS, rules), rules)
        .groupBy("description")
        .agg(
            F.count("*").alias("bras"),
            F.count_if(F.size("styles") == 0).alias("unlabelled"),
        )
    )
    total_bras = description_counts.agg(F.sum("bras")).scalar()
    return (
        _with_slot_fills(description_counts)
        .withColumn("term", F.explode(F.array_distinct("fills.term")))
        .groupBy("term")
        .agg(
            F.sum("bras").alias("n_bras"), F.sum("unlabelled").alias("unlabelled_bras")
        )
        .withColumn("share", F.col("n_bras") / total_bras)
    )
