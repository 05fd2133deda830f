"""Product category classifier trained on retailer-labelled listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sizerun.catalog.attributes import category_from_name
from sizerun.models.training import (
    TRAIN,
    tokenize_product_name,
    assign_split,
    categorical_terms,
)
from sizerun.operators.joins import lookup_join
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.sources.workspace import materialize

_SMOOTHING = 0.01


def predict_categories(
    listings_df: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Predict a category and confidence for each distinct product name using naive Bayes.

    Features include the name's words and its rule-based category, so the model can both extend and
    override the keyword rules. Training is a single deterministic counting pass. Counts stay in a
    DataFrame, so there is no limit on the number of words or categories.
    """
    words = tokenize_product_name()
    terms = F.concat(
        words,
        categorical_terms(rule=category_from_name(rules), last=F.element_at(words, -1)),
    )
    names_df = materialize(
        _get_labelled_names(listings_df).withColumns(
            {
                "split": assign_split("known_category", "listing_id", "unlabelled"),
                "terms": F.array_distinct(terms),
            }
        )
    )
    score = F.col("score")
    predictions_df = (
        _score_categories(names_df, names_df.filter(F.col("split") == TRAIN))
        .withColumn(
            "odds", F.exp(score - F.max(score).over(Window.partitionBy("listing_id")))
        )
        .groupBy("listing_id")
        .agg(
            F.min_by("label", F.struct(-F.round(score, 9), "label")).alias(
                "predicted_category"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return names_df.select("listing_id", "split", "known_category").join(
        predictions_df, "listing_id", "left"
    )


def _score_categories(names_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the unnormalized log-probability of each name's candidate labels.

    Candidates are the labels seen with any of the name's terms, plus the most frequent label.
    """
    train_df = train_df.select(F.col("known_category").alias("label"), "terms")
    term = F.explode("terms").alias("term")
    term_counts_df = materialize(
        train_df.select("label", term).groupBy("label", "term").count()
    )
    label_stats_df = materialize(
        train_df.groupBy("label").agg(
            F.count("*").alias("n_names"), F.sum(F.size("terms")).alias("n_terms")
        )
    )
    vocab_df = term_counts_df.select("term").distinct()
    terms_df = names_df.select("listing_id", term)
    known_counts_df = (
        lookup_join(terms_df, vocab_df, ["term"], "left_semi")
        .groupBy("listing_id")
        .count()
    )

    top_label = label_stats_df.agg(
        F.min_by("label", F.struct(-F.col("n_names"), "label"))
    ).scalar()
    gains_df = (
        terms_df.join(term_counts_df, "term")
        .select(
            "listing_id", "label", F.log1p(F.col("count") / _SMOOTHING).alias("gain")
        )
        .union(names_df.select("listing_id", top_label, F.lit(0.0)))
        .groupBy("listing_id", "label")
        .agg(F.sum("gain").alias("gain"))
    )
    # Score every in-vocabulary term as unseen for the label; `gain` corrects for the seen terms.
    unseen_log_prob = F.log(
        _SMOOTHING / (F.col("n_terms") + _SMOOTHING * vocab_df.count())
    )
    score = (
        F.log("n_names")
        + F.coalesce("count", F.lit(0)) * unseen_log_prob
        + F.col("gain")
    )
    joined_df = gains_df.join(label_stats_df, "label").join(
        known_counts_df, "listing_id", "left"
    )
    return joined_df.select("listing_id", "label", score.alias("score"))


def _get_labelled_names(listings_df: DataFrame) -> DataFrame:
    """Return each lowercased name's minimum `listing_id` and most frequent supplied category."""
    category_counts_df = (
        listings_df.filter(F.isnotnull("product_name"))
        .groupBy(
            F.lower("product_name").alias("product_name"),
            F.when(F.col("category") != "", F.col("category")).alias("category"),
        )
        .agg(F.count("*").alias("votes"), F.min("listing_id").alias("listing_id"))
    )
    frequency_order = F.when(
        F.isnotnull("category"), F.struct(-F.col("votes"), "category")
    )
    return category_counts_df.groupBy("product_name").agg(
        F.min("listing_id").alias("listing_id"),
        F.min_by("category", frequency_order).alias("known_category"),
    )
