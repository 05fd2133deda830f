"""Segments of retailers' brand ranges, by size mix and stock level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.rules import SIZE_GROUP_PREFIXES
from sizerun.sources.workspace import cached, materialize

FEATURE_COLUMNS = (
    *(f"{prefix}_share" for prefix in SIZE_GROUP_PREFIXES.values()),
    "in_stock_rate",
)

_POINTS_PER_TASK = 50_000
_MAX_INIT_ATTEMPTS = 20


def build_assortment_features(size_rows: DataFrame) -> DataFrame:
    """For each retailer and brand, the fractions of its sizes in each group and in stock."""
    shares = (
        F.avg((F.col("size_group") == group).cast("int"))
        for group in SIZE_GROUP_PREFIXES
    )
    ranges = size_rows.dropna(subset=["retailer", "brand_name"]).groupBy(
        "retailer", "brand_name"
    )
    return ranges.agg(*shares, F.avg("is_available")).toDF(
        "retailer", "brand_name", *FEATURE_COLUMNS
    )


def assortment_segments(
    size_rows: DataFrame, count: int = 5, seed: int = 0
) -> DataFrame:
    """Each point with its k-means `segment` and its `distance` to that segment's mean."""
    points = materialize(
        build_assortment_features(size_rows).withColumn(
            "point", F.array(*FEATURE_COLUMNS)
        )
    )
    placed = _with_segments(points, count, seed)
    centres = placed.groupBy("segment").agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("centre")
    )
    squares = (
        (F.col(name) - F.col("centre")[at]) ** 2
        for at, name in enumerate(FEATURE_COLUMNS)
    )
    # There is one centre per segment, however large the input.
    return placed.join(F.broadcast(centres), "segment").select(
        "retailer",
        "brand_name",
        *FEATURE_COLUMNS,
        "segment",
        F.sqrt(sum(squares)).alias("distance"),
    )


def _with_segments(points: DataFrame, count: int, seed: int) -> DataFrame:
    weighted = points.groupBy("point").count()
    n_distinct = weighted.count()
    if n_distinct <= count:
        own = F.lit(sorted(row.point for row in weighted.collect())).cast(
            "array<array<double>>"
        )
        return points.withColumn(
            "segment", (F.array_position(own, F.col("point")) - 1).cast("int")
        )

    # K-means draws its start per partition. A layout that depends on nothing but the points
    # makes the same input give the same segments on any cluster.
    laid_out = weighted.repartition(n_distinct // _POINTS_PER_TASK + 1, "point")
    features = array_to_vector(F.col("point"))
    k_means = KMeans(
        k=count,
        weightCol="count",
        predictionCol="segment",
        initSteps=4,
        maxIter=100,
        tol=5e-4,
    )
    with cached(
        laid_out.sortWithinPartitions("point").withColumn("features", features)
    ) as train:
        for attempt in range(_MAX_INIT_ATTEMPTS):
            model = k_means.setSeed(seed + attempt).fit(train)
            if sum(size > 0 for size in model.summary.clusterSizes) == count:
                return model.transform(points.withColumn("features", features))
    raise RuntimeError(
        f"Each of {_MAX_INIT_ATTEMPTS} starts left one of the {count} segments empty"
    )
