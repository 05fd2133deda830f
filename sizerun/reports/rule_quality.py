"""Reports on coverage and gaps in the size, category, style and colour rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog import attributes
from sizerun.catalog.size_rows import with_eligible_sizes
from sizerun.functions.availability import offered_list
from sizerun.functions.keywords import WORD_CHARACTER, all_matching_labels
from sizerun.functions.numbers import share_of_total
from sizerun.functions.sizes import (
    size_group,
    size_number,
    sizes_in_groups,
    token_count,
)
from sizerun.functions.text import find_all, literal_pattern_column
from sizerun.operators.picking import top_per_key
from sizerun.rules import (
    DEFAULT_RULES,
    NOT_BRA,
    OTHER_CATEGORY,
    SIZE_GROUPS,
    UNKNOWN_COLOR,
    CatalogRules,
)
from sizerun.sources.tables import literal_table

RULE_SETS = ("category", "subcategory", "color")

# Length of the prefix used as a draft shade's join key before the full pattern is checked.
_SHADE_ANCHOR_LENGTH = 3


def size_vocabulary(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """List each cleaned size with its group and count, including sizes the rules exclude."""
    sizes = listings.select(F.explode(F.split(offered_list(rules), ",")).alias("size"))
    group = size_group(F.col("size"), size_number("size"), rules)
    return sizes.groupBy("size").agg(
        group.alias("size_group"), F.count("*").alias("n_tokens")
    )


def size_filter_funnel(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Count the sizes dropped by each filter and the listings left with no sizes, per retailer."""

    def count_sizes(size_list: str, groups: Sequence[str]) -> Column:
        return F.array_size(sizes_in_groups(F.col(size_list), groups, rules))

    counts = with_eligible_sizes(listings, rules).select(
        "retailer",
        token_count("offered_list").alias("tokens"),
        count_sizes("offered_list", [NOT_BRA]).alias("not_bra"),
        count_sizes("offered_list", SIZE_GROUPS).alias("known"),
        count_sizes("eligible_list", SIZE_GROUPS).alias("kept"),
    )
    return (
        counts.fillna(0)
        .groupBy("retailer")
        .agg(
            F.count("*").alias("n_listings"),
            F.sum("tokens").alias("n_tokens"),
            F.sum("not_bra").alias("not_bra"),
            (F.sum("tokens") - F.sum("not_bra") - F.sum("known")).alias("unknown_size"),
            (F.sum("known") - F.sum("kept")).alias("category_excluded"),
            F.sum("kept").alias("kept"),
            F.count_if(F.col("kept") == 0).alias("lost_listings"),
        )
    )


def keyword_coverage(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Count listings where each rule matches, matches first, or is shadowed by an earlier rule."""
    matches = {
        "category": all_matching_labels(attributes.category_matches(rules)),
        "subcategory": F.col("styles"),
        "color": all_matching_labels(attributes.color_matches(F.col("color"), rules)),
    }
    counts = (
        attributes.with_styles(listings, rules)
        .withColumn("color", F.lower("color"))
        .select(_explode_rule_sets(matches, "labels"))
        .select("rule_set", F.posexplode("labels").alias("place", "rule_label"))
        .groupBy("rule_set", "rule_label")
        .agg(
            F.count("*").alias("matched"),
            F.count_if(F.col("place") == 0).alias("won"),
            F.count_if(F.col("place") > 0).alias("shadowed"),
        )
    )
    tables = (rules.category_keywords, rules.style_keywords, rules.color_shades)
    all_rules = literal_table(
        listings.sparkSession,
        (
            (name, label)
            for name, table in zip(RULE_SETS, tables, strict=True)
            for label in table
        ),
        "rule_set string, rule_label string",
    )
    return all_rules.join(counts, ["rule_set", "rule_label"], "left").fillna(0)


def supplied_category_conflicts(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate retailer-supplied categories against those inferred by the keyword rules."""
    supplied = F.col("supplied_category")
    inferred = F.col("rule_category")
    pairs = (
        listings.filter(F.isnotnull("category"))
        .groupBy(
            F.col("category").alias("supplied_category"),
            attributes.category_from_name(rules).alias("rule_category"),
        )
        .agg(
            F.count("*").alias("n_listings"),
            F.min("listing_id").alias("example_listing_id"),
        )
    )
    return pairs.select(
        supplied,
        inferred,
        "n_listings",
        share_of_total("n_listings", "supplied_category").alias("supplied_share"),
        supplied.eqNullSafe(inferred).alias("agrees"),
        "example_listing_id",
    )


def unclassified_terms(
    listings: DataFrame, limit: int = 50, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the most frequent terms in unclassified product names and colours."""
    terms = F.explode(F.array_distinct(find_all(F.get("texts", 0), r"\p{L}{3,}")))
    counts = (
        _unclassified_texts(listings, ("category", "color"), rules)
        .select("rule_set", "retailer", terms.alias("term"))
        .groupBy("rule_set", "term")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_distinct("retailer").alias("n_retailers"),
        )
    )
    return top_per_key(
        counts, ["rule_set"], [F.desc("n_listings"), "term"], limit, "term_rank"
    )


def draft_rule_matches(
    listings: DataFrame, draft_rules: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first matching draft rule for each unclassified listing and rule set.

    Rules are equi-joined to texts on a blocking key (`anchor`) that any match must contain: a
    keyword's first word or a shade's prefix. The full pattern is checked only on those pairs.
    """
    is_color = F.col("rule_set") == "color"
    phrase = F.col("phrase")
    first_word = F.regexp_substr(phrase, F.lit(f"{WORD_CHARACTER}+"))
    escaped = literal_pattern_column(phrase)
    whole_word = F.concat(
        F.lit(f"(?<!{WORD_CHARACTER})"), escaped, F.lit(f"(?!{WORD_CHARACTER})")
    )
    drafts = (
        draft_rules.filter((phrase != "") & F.isnotnull("rule_label"))
        .withColumn("phrase", F.lower(phrase))
        .withColumns(
            {
                "anchor": F.when(
                    is_color, F.left(phrase, F.lit(_SHADE_ANCHOR_LENGTH))
                ).otherwise(F.coalesce(first_word, F.left(phrase, F.lit(1)))),
                "pattern": F.when(
                    is_color & F.lit(not rules.whole_word_colors), escaped
                ).otherwise(whole_word),
            }
        )
    )

    joined_text = F.array_join("texts", " ")
    lengths = range(1, _SHADE_ANCHOR_LENGTH + 1)
    ngrams = F.concat(
        *(find_all(joined_text, f"(?s)(?=(.{{{length}}})).", 1) for length in lengths)
    )
    tokens = find_all(joined_text, f"(?s){WORD_CHARACTER}+|.")
    # Exploding duplicates the text per anchor, so keep only anchors in the hand-written rules.
    draft_anchors = drafts.agg(F.collect_set("anchor")).scalar()
    anchors = F.array_intersect(F.when(is_color, ngrams).otherwise(tokens), "in_use")
    return (
        _unclassified_texts(listings, RULE_SETS, rules)
        .withColumn("in_use", draft_anchors)
        .select("listing_id", "rule_set", "texts", F.explode(anchors).alias("anchor"))
        .join(drafts, ["rule_set", "anchor"])
        .filter(F.exists("texts", lambda text: F.regexp_like(text, "pattern")))
        .groupBy("listing_id", "rule_set")
        .agg(
            F.min("rule_id").alias("rule_id"),
            F.min_by("rule_label", "rule_id").alias("rule_label"),
            F.count("*").cast("int").alias("n_rules"),
        )
    )


def _unclassified_texts(
    listings: DataFrame, rule_sets: Sequence[str], rules: CatalogRules
) -> DataFrame:
    """Return the lower-cased `texts` for each listing and `rule_set` that left it unclassified."""
    product_name = F.lower("product_name")
    description = F.lower("description")
    is_other = F.isnull("category") & (
        attributes.category_from_name(rules) == OTHER_CATEGORY
    )
    texts = {
        "category": F.when(is_other, F.array(product_name)),
        "subcategory": F.when(
            F.isnull("subcategory"), F.array(product_name, description)
        ),
        "color": F.when(
            F.col("color_group") == UNKNOWN_COLOR, F.array(F.lower("color"))
        ),
    }
    return (
        attributes.with_subcategory(listings, rules)
        .transform(attributes.with_color_group, rules)
        .select(
            "*", _explode_rule_sets({name: texts[name] for name in rule_sets}, "texts")
        )
        .filter(F.isnotnull("texts"))
    )


def _explode_rule_sets(values: Mapping[str, Column], output_col: str) -> Column:
    """Return a generator expression that unpivots `values` into `rule_set` and `output_col`."""
    entries = (
        part for rule_set, value in values.items() for part in (F.lit(rule_set), value)
    )
    return F.stack(F.lit(len(values)), *entries).alias("rule_set", output_col)
