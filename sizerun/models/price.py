"""Predict list prices from brand, retailer and product text."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.attributes import with_brand, with_category, with_measures
from sizerun.catalog.offers import get_latest_listings
from sizerun.models.training import (
    TRAIN,
    tokenize_product_name,
    assign_split,
    categorical_terms,
    with_hashed_features,
)
from sizerun.operators.joins import lookup_join
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.sources.workspace import cached, materialize

_TERM_BUCKETS = 2**16

# L2 regularization strength, expressed as a pseudo-count of zero-effect offers per term.
_PRIOR_OFFERS = 1.0

# Log-price residual at which an offer gets half the weight of an offer with zero residual.
_HALF_WEIGHT_ERROR = 0.5
_REWEIGHTING_ITERATIONS = 2


def predict_prices(
    listings: DataFrame,
    aliases: DataFrame | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the price of each offer's latest listing using ridge regression on log price.

    Brand, retailer, category and each product name token have a multiplicative effect on the
    price. Unseen terms have no effect.

    Training accepts any finite price. Outliers, such as prices parsed in cents, are downweighted
    by their residual, first against the brand median and then against the fitted model.
    """
    known_price = F.when(F.col("sales_amount") > 0, F.col("sales_amount"))
    terms = F.concat(
        tokenize_product_name(),
        categorical_terms(brand="brand_name", shop="retailer", kind="category"),
    )
    offers = materialize(
        get_latest_listings(
            listings, ["brand_name", "retailer", "product_name", "category", "mrp"]
        )
        .transform(with_brand, aliases)
        .transform(with_category, rules)
        .transform(with_measures, rules)
        .select(
            "offer_id",
            "brand_name",
            known_price.alias("known_price"),
            terms.alias("terms"),
        )
        .withColumns(
            {
                "split": assign_split("known_price", "offer_id", "unpriced"),
                "label": F.log("known_price"),
            }
        )
    )
    output_cols = ["offer_id", "split", "known_price"]
    is_train = (F.col("split") == TRAIN) & (F.col("label") < float("inf"))
    min_label, max_label = (
        offers.filter(is_train).agg(F.min("label"), F.max("label")).first()
    )
    if min_label is None:
        return offers.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_price")
        )

    features_df = with_hashed_features(offers, _TERM_BUCKETS)
    # Round to two decimals to keep the exact median's aggregation buffer under 20,000 values.
    median = F.median(F.round("label", 2)).alias("prediction")
    train_df = features_df.filter(is_train)
    predictions = lookup_join(
        train_df, train_df.groupBy("brand_name").agg(median), ["brand_name"]
    )
    for _ in range(_REWEIGHTING_ITERATIONS):
        model = _fit_weighted(predictions)
        predictions = model.transform(train_df)
    # Clip to the training range, as combined effects could exceed any observed price or overflow.
    log_price = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(features_df).select(
        *output_cols, F.exp(log_price).alias("predicted_price")
    )


def _fit_weighted(predictions: DataFrame) -> LinearRegressionModel:
    scaled_residual = (F.col("label") - F.col("prediction")) / _HALF_WEIGHT_ERROR
    weight = (1 / (1 + scaled_residual * scaled_residual)).alias("weight")
    with cached(predictions.select("features", "label", weight)) as train_df:
        (total_weight,) = train_df.agg(F.sum("weight")).first()
        return LinearRegression(
            regParam=_PRIOR_OFFERS / total_weight,
            weightCol="weight",
            standardization=False,
            maxIter=40,
            tol=1e-4,
        ).fit(train_df)
