"""Group areas by shared names, nearest neighbours or k-means clustering of economic features."""

from itertools import product

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.operators.components import connected_components
from revisory.operators.neighbours import nearest_neighbours
from revisory.operators.skew import salted_join
from revisory.plans.marts.outlook import (
    GROWTH_COLUMN,
    UNEMPLOYMENT_COLUMN,
    read_outlook,
)
from revisory.plans.marts.reports import EMPLOYMENT_CHANGE_COLUMN
from revisory.session import materialize
from revisory.sources.data_folder import read_histories

CLUSTER_FEATURES = (
    GROWTH_COLUMN,
    UNEMPLOYMENT_COLUMN,
    "participation_rate_pct",
    EMPLOYMENT_CHANGE_COLUMN,
)
# K-means has converged when at most this fraction of areas would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005


def group_aliases(population: DataFrame, labour: DataFrame) -> DataFrame:
    """Group areas into connected components, linking those that have ever shared a name.

    Each area is linked only to the minimum area id with the same name, so a common name produces
    a star graph rather than an edge for every pair.
    """
    columns = ("cma_dguid", "nullif(rtrim(cma_name), '') AS name")
    area_names = materialize(
        population.selectExpr(*columns).union(labour.selectExpr(*columns)).distinct()
    )
    named_areas = area_names.filter("name IS NOT NULL")
    shared_names = (
        named_areas.groupBy("name")
        .agg(F.min("cma_dguid").alias("least_bearer"), F.count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    edges = salted_join(named_areas, shared_names, ["name"]).select(
        "cma_dguid", "least_bearer"
    )
    components = connected_components(edges).withColumnRenamed("node", "cma_dguid")
    # Add one for the component's root node, which has no row of its own.
    group_sizes = components.groupBy(F.col("component").alias("group_dguid")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    areas = (
        area_names.groupBy("cma_dguid")
        .agg(F.count("name").alias("name_count"))
        .join(components, "cma_dguid", "left")
        .withColumn("group_dguid", F.coalesce("component", "cma_dguid"))
    )
    return salted_join(areas, group_sizes, ["group_dguid"], "left").selectExpr(
        "cma_dguid",
        "group_dguid",
        "coalesce(group_size, 1) AS group_size",
        "name_count",
    )


def find_peers(outlook: DataFrame, k: int = 5) -> DataFrame:
    """Find each area's ``k`` nearest neighbours by unscaled growth and unemployment."""
    points = outlook.selectExpr(
        "cma_dguid AS id", f"{GROWTH_COLUMN} AS x", f"{UNEMPLOYMENT_COLUMN} AS y"
    )
    peers = nearest_neighbours(points.dropna(), k)
    return peers.withColumnsRenamed({"id": "cma_dguid", "neighbour": "peer_dguid"})


def cluster_areas(outlook: DataFrame, k: int = 4) -> DataFrame:
    """Assign areas with no null features to ``k`` clusters, numbered by ascending mean growth."""
    points = _standardize(outlook.select("cma_dguid", *CLUSTER_FEATURES).dropna())
    labelled = _assign_clusters(points, k)
    axes = range(len(CLUSTER_FEATURES))
    cluster_stats = (
        labelled.groupBy("label")
        .agg(
            F.count("*").alias("cluster_size"),
            F.array(*(F.avg(F.col("point")[axis]) for axis in axes)).alias("centre"),
            F.struct(F.avg(GROWTH_COLUMN), F.min("cma_dguid")).alias("rank"),
        )
        .withColumn("cluster_id", F.row_number().over(Window.orderBy("rank")))
    )
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in axes
    )
    return labelled.join(F.broadcast(cluster_stats), "label").selectExpr(
        "cma_dguid",
        "cluster_id",
        "cluster_size",
        f"sqrt({squared_distance}) AS distance",
    )


def _standardize(areas: DataFrame) -> DataFrame:
    """Add a ``point`` array of feature z-scores. Constant features are set to zero."""
    feature_stats = areas.selectExpr(
        *(
            f"struct(avg(double({name})), stddev_pop({name}), min({name}) < max({name}))"
            for name in CLUSTER_FEATURES
        )
    ).first()
    z_scores = (
        (F.col(name).cast("double") - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(CLUSTER_FEATURES, feature_stats)
    )
    return areas.withColumn("point", F.array(*z_scores))


def _assign_clusters(points: DataFrame, k: int) -> DataFrame:
    """Add a cluster ``label``. With at most ``k`` distinct points, each is its own cluster."""
    weighted_points = materialize(
        points.groupBy("point").agg(F.count("*").alias("weight"))
    )
    if weighted_points.count() <= k:
        return points.withColumn("label", F.col("point"))
    vectors = weighted_points.withColumn("features", array_to_vector(F.col("point")))
    # Lloyd's algorithm occasionally leaves a cluster empty, so retry with a new initialization.
    for seed, init_mode in product(range(10), ("k-means||", "random")):
        kmeans = KMeans(
            k=k, seed=seed, initMode=init_mode, maxIter=30, tol=0.0, weightCol="weight"
        )
        initial_centroids = kmeans.fit(vectors).clusterCenters()
        centroids = _fit_kmeans(
            weighted_points, [centroid.tolist() for centroid in initial_centroids]
        )
        if len(centroids) == k:
            return points.withColumn("label", _nearest_centroid(centroids))
    raise RuntimeError(f"k-means found no division into {k} non-empty clusters")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centroid)
        )

    candidates = (
        f"struct({squared_distance(c)} AS d, {label} AS label)"
        for label, c in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).label")


def _fit_kmeans(
    weighted_points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Run Lloyd's algorithm until assignments converge, and return the centroids behind them.

    Centroid shift is not a reliable convergence test: after standardization, a single outlier
    can compress all other points into a tiny range.
    """
    weight = F.col("weight")
    axes = range(len(centroids[0]))
    weighted_mean = F.array(
        *(F.sum(F.col("point")[axis] * weight) / F.sum(weight) for axis in axes)
    )
    while True:
        label = _nearest_centroid(centroids)
        new_centroids = [
            centroid
            for _, centroid in sorted(
                weighted_points.groupBy(label).agg(weighted_mean).collect()
            )
        ]
        reassigned_fraction = F.sum(
            F.when(label != _nearest_centroid(new_centroids), weight).otherwise(0)
        ) / F.sum(weight)
        if (
            len(new_centroids) == len(centroids)
            and weighted_points.agg(reassigned_fraction).first()[0]
            <= CONVERGENCE_THRESHOLD
        ):
            return centroids
        centroids = new_centroids


def area_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group area ids linked by past or current names, which a report keyed by name would conflate."""
    return group_aliases(*read_histories(spark, data_dir))


def peer_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's five nearest peers by growth and unemployment, for benchmarking."""
    return find_peers(read_outlook(spark, data_dir))


def area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into four types of regional economy, as an alternative to median quadrants."""
    return cluster_areas(read_outlook(spark, data_dir))
