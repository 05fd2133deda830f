"""Ridge regression on two crossed factors, with one effect per level of each factor.

The input has one row per pair of levels, with columns `left`, `right`, `weight` (observation
count) and `total` (sum of residuals). Both factors may have arbitrary cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.operators.joins import lookup_join
from sizerun.sources.workspace import materialize, release

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1_000

_KEY = ["side", "level"]


def fit_two_way_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Fit effects that minimize the squared errors plus `penalty` times the squared effects.

    Uses the preconditioned conjugate gradient method, storing each vector as a column of one
    DataFrame. `cells` is scanned once per iteration. Returns `side` ('left' or 'right'), `level`
    and `effect`.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    edges = cells.selectExpr(
        "stack(2, 'left', left, 'right', right, 'right', right, 'left', left)",
        "weight",
        "total",
    ).toDF(*_KEY, "to_side", "to_level", "weight", "total")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("diagonal")
    checkpoint = materialize(
        edges.groupBy(*_KEY).agg(
            (F.sum("weight") + float(penalty)).alias("diagonal"),
            F.sum("total").alias("residual"),
        )
    )
    state = checkpoint.withColumns(
        {"effect": F.lit(0.0), "direction": residual / diagonal}
    )
    for _ in range(_MAX_ITERATIONS):
        prev_checkpoint = checkpoint
        checkpoint = materialize(_apply_normal_matrix(state, edges))
        release(prev_checkpoint)
        max_scaled_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            checkpoint.agg(
                F.max(F.abs(residual) / diagonal),
                F.sum(residual * residual / diagonal),
                F.sum(direction * matvec),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
            ).first()
        )
        if (max_scaled_residual or 0) < _TOLERANCE:
            return checkpoint.select(*_KEY, "effect")
        alpha = residual_norm_sq / curvature
        # Derive the next residual's preconditioned squared norm from these sums to save a pass.
        beta = max(1 - (2 * cross_term - alpha * matvec_norm_sq) / curvature, 0.0)
        state = checkpoint.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual / diagonal + beta * direction)
    raise RuntimeError(f"The effects did not converge in {_MAX_ITERATIONS} steps")


def _apply_normal_matrix(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Multiply the normal equations matrix by `direction` and store the product in `image`."""
    off_diagonal_terms = lookup_join(
        edges, state.select(*_KEY, "direction"), _KEY
    ).select(
        F.col("to_side").alias("side"),
        F.col("to_level").alias("level"),
        (F.col("weight") * F.col("direction")).alias("image"),
    )
    diagonal_terms = state.withColumn("image", F.col("diagonal") * F.col("direction"))
    sums = (F.sum(name).alias(name) for name in diagonal_terms.drop(*_KEY).columns)
    return (
        diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(*sums)
    )
