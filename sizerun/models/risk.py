"""Predict the risk that an offer is sanctioned at its next crawl."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.attributes import with_availability
from sizerun.catalog.offers import (
    SIZE_LIST_COLUMNS,
    has_both_size_lists,
    sightings,
    build_observation_ordering,
)
from sizerun.models.training import TRAIN, assign_split
from sizerun.operators.ordering import NearestNonNull, RunningSum
from sizerun.rules import DEFAULT_RULES, SANCTION, CatalogRules
from sizerun.sources.workspace import materialize


def predict_sanction_risk(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """For each observation of an offer, predict the probability that the next one is sanctioned.

    Uses logistic regression with features from the offer's current and earlier observations only.
    """
    stock = F.col("stock")
    sanctioned = F.col("sanctioned")
    ordering = build_observation_ordering(listings)
    observations = with_availability(
        sightings(listings, SIZE_LIST_COLUMNS).filter(has_both_size_lists()), rules
    )
    observations = observations.withColumns(
        {
            "stock": F.least("availability_percentage", F.lit(1.0)),
            "sanctioned": (F.col("status") == SANCTION).cast("int"),
        }
    )
    observations = ordering.look_back(
        observations,
        last_stock=NearestNonNull(stock),
        past_sightings=RunningSum(F.lit(1)),
        past_stock=RunningSum(stock),
        past_sanctions=RunningSum(sanctioned),
    )
    output_cols = ["listing_id", "offer_id", "split", "next_sanctioned"]
    features_df = materialize(
        ordering.look_ahead(observations, next_sanctioned=NearestNonNull(sanctioned))
        .withColumn("split", assign_split("next_sanctioned", "offer_id", "future"))
        .select(*output_cols, _build_features(rules).alias("features"))
    ).withColumn("features", array_to_vector(F.col("features")))

    train_df = features_df.filter(F.col("split") == TRAIN)
    base_rate = train_df.agg(F.avg("next_sanctioned")).first()[0]
    if base_rate in (None, 0, 1):
        return features_df.select(
            *output_cols, F.lit(base_rate).cast("double").alias("risk")
        )
    model = LogisticRegression(labelCol="next_sanctioned", regParam=1e-3, tol=1e-4).fit(
        train_df
    )
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(features_df).select(*output_cols, risk.alias("risk"))


def _build_features(rules: CatalogRules) -> Column:
    stock = F.col("stock")
    sanctioned = F.col("sanctioned")
    offered_count = F.col("total_offered_items")
    observation_count = F.col("past_sightings") + 1
    # An empty stock list counts as one size, so offers with few sizes can never be sanctioned.
    is_sanctionable = offered_count * rules.sanction_below > 100
    return F.array(
        stock,
        F.sqrt(stock),
        sanctioned,
        F.coalesce("last_stock", stock),
        (F.col("past_stock") + stock) / observation_count,
        (F.col("past_sanctions") + sanctioned) / observation_count,
        F.log(offered_count),
        is_sanctionable.cast("double"),
    )
