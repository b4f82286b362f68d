"""What segments are good for: recommendations, predictions, a map, and checks that they are real."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.functions.storage import scratch_path
from ratingseg.operators import agreement, clustering, kmeans_fit, recommend
from ratingseg.operators.activity import movie_titles
from ratingseg.operators.prediction import prediction_errors
from ratingseg.operators.scaling import Z_COLUMNS
from ratingseg.plans.saved_models import CUTOFF, save_segmentation
from ratingseg.plans.segments import prepare_features, reference_assignment
from ratingseg.sources.tables import read_core_tables


def _assignment_and_choices(spark: SparkSession, folder: str, k: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Assignments and choices, both stored because several steps read them."""
    ratings, _, movies = read_core_tables(spark, folder)
    found = []
    for name, rows in (("assignments", reference_assignment(prepare_features(spark, folder), k)), ("choices", None)):
        rows = recommend.user_choices(ratings, found[0], movies) if rows is None else rows
        rows.write.parquet(f"{path}/{name}")
        found.append(spark.read.schema(rows.schema).parquet(f"{path}/{name}"))
    return found[0], found[1]


def recommend_by_segment(spark: SparkSession, folder: str, k: int = 5, n: int = 10, output: str | None = None) -> DataFrame:
    """For every user the ten movies that most members of their segment like and that they haven't rated."""
    path = output or scratch_path(spark, "recommendations")
    assigned, choices = _assignment_and_choices(spark, folder, k, path)
    ranked = recommend.liked_movies(choices)
    ranked.write.parquet(f"{path}/liked_movies")
    return recommend.recommend(assigned, choices, spark.read.schema(ranked.schema).parquet(f"{path}/liked_movies"), n)


def distinctive_movies_by_segment(spark: SparkSession, folder: str, k: int = 5, n: int = 10) -> DataFrame:
    """The ten movies of each segment that its members choose most above all other users."""
    _, choices = _assignment_and_choices(spark, folder, k, scratch_path(spark, "choices"))
    top = recommend.distinctive_movies(choices, n)
    movies = read_core_tables(spark, folder)[2]
    # ten rows per segment
    return (
        movie_titles(movies.join(F.broadcast(top.select("movie_id").distinct()), "movie_id"))
        .join(F.broadcast(top), "movie_id")
        .select("cluster", "rank", "movie_id", "title", "share", "share_others")
    )


def evaluate_segments(spark: SparkSession, folder: str, cutoff: int = CUTOFF, out: str | None = None) -> DataFrame:
    """Errors of three predictors of the ratings from `cutoff` on, with segments learned from the ratings before it."""
    ratings, users, movies = read_core_tables(spark, folder)
    earlier, later = ratings.where(F.col("rated_at") < cutoff), ratings.where(F.col("rated_at") >= cutoff)
    run = save_segmentation(earlier, users, movies, out or scratch_path(spark, "segment-runs"))
    return prediction_errors(earlier, later, run.read("assignments"))


def principal_axes(scaled: DataFrame, columns: list[str] = Z_COLUMNS) -> tuple[list[list[float]], list[float]]:
    """The two orthogonal directions of greatest variance, and their shares of the whole variance.

    Each points so that its largest component is positive, the first one of
    equally large ones deciding.  The covariance is summed on the executors.
    """
    if scaled.limit(2).count() < 2:
        return [[float(i == axis) for i in range(len(columns))] for axis in range(2)], [0.0, 0.0]
    vectors = kmeans_fit.vector_input(scaled, columns)
    model = PCA(k=2, inputCol="features", outputCol="place").fit(vectors)
    vectors.unpersist()
    axes = []
    for axis in model.pc.toArray().T.tolist():
        largest = max(abs(v) for v in axis)
        sign = next(v for v in axis if abs(v) >= largest * (1 - 1e-12))
        axes.append([v if sign > 0 else -v for v in axis])
    return axes, [float(s) for s in model.explainedVariance]


def segment_map(spark: SparkSession, folder: str, k: int = 5, output: str | None = None) -> DataFrame:
    """user_id, cluster and place on the plane that keeps most of the features' variance.

    The axes and their shares of the variance are written beside it.
    """
    path = output or scratch_path(spark, "segment-map")
    prepared = prepare_features(spark, folder)
    axes, shares = principal_axes(prepared.scaled)
    rows = [(i + 1, f, axes[i][j]) for i in range(2) for j, f in enumerate(FEATURE_COLUMNS)]
    spark.createDataFrame(rows, "axis int, feature string, component double").write.parquet(f"{path}/axes")
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(shares)], "axis int, variance_share double").write.parquet(f"{path}/variance")
    assigned = reference_assignment(prepared, k, keep=Z_COLUMNS)
    x, y = (reduce(lambda a, b: a + b, [F.col(c) * F.lit(v) for c, v in zip(Z_COLUMNS, axis)]) for axis in axes)
    return assigned.select("user_id", "cluster", x.alias("x"), y.alias("y"))


def segment_stability(spark: SparkSession, folder: str, ks: tuple[int, ...] = (3, 5, 8), output: str | None = None) -> DataFrame:
    """Per k, how far two halves of the users lead to the same segments when each is clustered alone.

    The halves are the even and the odd user_ids.  Every user is assigned by
    both models; users per pair of clusters are written to `pairs`.
    """
    path = output or scratch_path(spark, "segment-stability")
    scaled = prepare_features(spark, folder).scaled
    models = {}
    for half, rest in (("even", 0), ("odd", 1)):
        part = scaled.where(F.pmod("user_id", F.lit(2)) == rest)
        lowest = clustering.reference_centers(part, max(ks))
        found = clustering.lloyd_kmeans(part, {k: lowest[:k] for k in ks if k <= len(lowest)})
        models |= {f"{half}_{k}": fit.centers for k, fit in found.items()}
    both = {k: (f"even_{k}", f"odd_{k}") for k in ks if {f"even_{k}", f"odd_{k}"} <= models.keys()}
    sizes = []
    if both:
        assigned = agreement.assign_models(scaled, {name: models[name] for pair in both.values() for name in pair})
        pairs = agreement.pair_sizes(assigned, both).withColumnRenamed("label", "k")
        pairs.write.parquet(f"{path}/pairs")
        # at most k * k rows for each k
        sizes = spark.read.parquet(f"{path}/pairs").collect()
    users = scaled.count()
    index = {k: agreement.adjusted_rand_index((r["first"], r["second"], r["num_users"]) for r in sizes if r["k"] == k) for k in both}
    return spark.createDataFrame([(k, users, index.get(k)) for k in ks], "k int, num_users bigint, agreement double")


FEATURE_GROUPS = {"all": (0, 27), "rating": (0, 5), "demographic": (5, 8), "genre": (8, 27)}


def compare_feature_groups(spark: SparkSession, folder: str, k: int = 5, output: str | None = None) -> DataFrame:
    """Per group of features: silhouette of the segments it makes alone, and their agreement with those of all features.

    Every user's cluster per group is written to `clusters`.
    """
    path = output or scratch_path(spark, "feature-groups")
    scaled = prepare_features(spark, folder).scaled
    groups = {name: Z_COLUMNS[a:b] for name, (a, b) in FEATURE_GROUPS.items()}
    clusters, silhouettes = scaled.select("user_id", *Z_COLUMNS), {}
    if not scaled.limit(1).count():
        rows = [(name, len(c), None, None) for name, c in groups.items()]
        return spark.createDataFrame(rows, "feature_group string, num_features int, silhouette double, agreement double")
    for name, columns in groups.items():
        fit = clustering.lloyd_kmeans(scaled, {k: clustering.reference_centers(scaled, k, columns)}, columns)[k]
        assigned = clustering.assign_clusters(clusters, fit.centers, columns, keep=[c for c in clusters.columns if c != "user_id"])
        silhouettes[name] = clustering.silhouette_score(assigned, columns)[1]
        clusters = assigned.withColumnRenamed("cluster", f"in_{name}").drop("distance")
    clusters.select("user_id", *[F.col(f"in_{name}").alias(name) for name in groups]).write.parquet(f"{path}/clusters")
    stored = spark.read.parquet(f"{path}/clusters")
    labels = dict(enumerate(groups))
    sizes = agreement.pair_sizes(stored, {i: ("all", name) for i, name in labels.items()}).collect()
    rows = []
    for i, name in labels.items():
        index = agreement.adjusted_rand_index((r["first"], r["second"], r["num_users"]) for r in sizes if r["label"] == i)
        rows.append((name, len(groups[name]), silhouettes[name], index))
    return spark.createDataFrame(rows, "feature_group string, num_features int, silhouette double, agreement double")
