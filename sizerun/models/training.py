"""Train/test splitting and feature engineering shared by the predictive models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.functions.text import name_key

TRAIN, TEST = "train", "test"

# One in this many ids is held out for testing.
_HOLD_OUT_EVERY = 5


def assign_split(label_col: str, id_col: str, unlabelled_split: str) -> Column:
    """Assign labelled rows to 'train' or 'test' by id, and all other rows to `unlabelled_split`."""
    is_held_out = F.col(id_col) % _HOLD_OUT_EVERY == 0
    return (
        F.when(F.isnull(label_col), unlabelled_split)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )


def tokenize_product_name() -> Column:
    """Split `product_name` into lowercase tokens."""
    return F.split(name_key(F.coalesce("product_name", F.lit(""))), " ")


def categorical_terms(**columns: Column | str) -> Column:
    """Encode categorical columns as an array of `name=value` terms.

    Null is its own category, and the prefix keeps these terms distinct from word tokens.
    """
    return F.array(
        *(F.concat_ws("", F.lit(f"{name}="), value) for name, value in columns.items())
    )


def with_hashed_features(df: DataFrame, n_features: int) -> DataFrame:
    """Hash `terms` into a `features` vector, so model size is independent of vocabulary size."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df)
