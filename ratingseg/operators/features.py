"""Per-user features: rating statistics, genre preferences and demographics.

The feature table is built with one scan of ratings: ratings are joined with
the genre flags of their movie (a size-checked broadcast of the catalogue,
so the skewed fact table is not shuffled by movie) and aggregated once per
user, computing the five rating statistics and the 19 genre preferences in
the same partial/final aggregation.  The demographic side is aggregated by
user too, so the final join is co-partitioned on user_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.expressions import gender_flag
from ratingseg.functions.genres import FEATURE_COLUMNS, GENRES
from ratingseg.functions.joins import broadcast_if_small
from ratingseg.functions.ranking import with_global_rank
from ratingseg.operators.catalog import movie_genre_flags, usable_users

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


# ---------------------------------------------------------------- ratings side

def rating_stat_aggregates(rating: str = "rating") -> list[Column]:
    """Count of non-null ratings (as double), mean, sample stddev (0 below two), min, max."""
    r = F.col(rating)
    return [
        F.count(r).cast("double").alias("num_ratings"),
        F.avg(r).alias("avg_rating"),
        F.coalesce(F.stddev_samp(r), F.lit(0.0)).alias("std_rating"),
        F.min(r).cast("double").alias("min_rating"),
        F.max(r).cast("double").alias("max_rating"),
    ]


def genre_preference_aggregates(rating: str = "rating", fill: float = 0.0) -> list[Column]:
    """Per genre, the mean rating on rows flagged with it; `fill` when there is none."""
    return [
        F.coalesce(F.avg(F.when(F.col(g) == 1, F.col(rating))), F.lit(fill)).alias(f"pref_{g}")
        for g in GENRES
    ]


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user_id in ratings: num_ratings, avg_rating, std_rating, min_rating, max_rating."""
    return ratings.groupBy("user_id").agg(*rating_stat_aggregates())


def attach_genre_flags(ratings: DataFrame, flags: DataFrame, flag_rows: int | None = None) -> DataFrame:
    """Left-join per-movie genre flags onto ratings; unknown movies get null flags.

    `flags` must have one row per movie_id, so the row count of ratings is
    kept.  `flag_rows` is an optional upper bound on its size.
    """
    joined = ratings.join(broadcast_if_small(flags, rows=flag_rows), "movie_id", "left")
    return joined.select(*RATING_COLUMNS, *GENRES)


def ratings_with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with the 19 flags of its movie (null when the movie is unusable or unknown)."""
    return attach_genre_flags(ratings, movie_genre_flags(movies), flag_rows=movies.count())


def user_genre_preferences(ratings: DataFrame, movies: DataFrame, fill: float = 0.0) -> DataFrame:
    """Per user, the mean rating given to each genre, `fill` for genres never rated."""
    return ratings_with_genres(ratings, movies).groupBy("user_id").agg(*genre_preference_aggregates(fill=fill))


def user_rating_profile(rated: DataFrame, fill: float = 0.0) -> DataFrame:
    """Rating statistics and genre preferences of each user in one aggregation.

    `rated` is ratings with genre flags attached; as the flags are unique per
    movie, the statistics equal those over the plain ratings.
    """
    return rated.groupBy("user_id").agg(*rating_stat_aggregates(), *genre_preference_aggregates(fill=fill))


# ------------------------------------------------------------ demographic side

def gender_encoding(users: DataFrame) -> DataFrame:
    """Every users row with gender_num: 1.0 for exactly 'F', else 0.0."""
    return users.select("user_id", "gender", gender_flag(F.col("gender")).alias("gender_num"))


def occupation_labels(usable: DataFrame, column: str = "occupation") -> tuple[DataFrame, int]:
    """Occupation labels with their index, and the number of labels.

    Labels are the distinct non-null texts, ordered by number of users
    descending and then by text; the index is the 0-based position.  The
    ordering is a distributed sort, not a single-task window.
    """
    counts = (
        usable.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked, n_labels = with_global_rank(counts, [F.col("_n").desc(), F.col(column).asc()], "_pos")
    labels = ranked.select(column, (F.col("_pos") - 1).cast("double").alias(f"{column}_idx"))
    return labels, n_labels


def index_occupation(users: DataFrame) -> DataFrame:
    """Per usable user: occupation text and its frequency index; null or unseen get the label count."""
    usable = usable_users(users)
    return _indexed(usable).select("user_id", "occupation", "occupation_idx")


def _indexed(usable: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    labels, n_labels = occupation_labels(usable) if labels is None else (labels, labels.count())
    joined = usable.join(broadcast_if_small(labels, rows=n_labels), "occupation", "left")
    return joined.withColumn("occupation_idx", F.coalesce(F.col("occupation_idx"), F.lit(float(n_labels))))


def demographic_features(users: DataFrame, occupation_encoding: str = "index", labels: DataFrame | None = None) -> DataFrame:
    """Per usable user: age as double, gender_num and occupation_idx.

    occupation_encoding="index" numbers free-text occupations by frequency,
    or takes the numbers of earlier `labels` (occupation, occupation_idx);
    "code" takes integer occupation codes as they are.
    """
    usable = usable_users(users)
    if occupation_encoding == "index":
        occupation = _indexed(usable, labels)
    elif occupation_encoding == "code":
        occupation = usable.withColumn("occupation_idx", F.col("occupation").cast("double"))
    else:
        raise ValueError(f"unknown occupation encoding {occupation_encoding!r}")
    return occupation.select(
        "user_id",
        F.col("age").cast("double").alias("age"),
        gender_flag(F.col("gender")).alias("gender_num"),
        "occupation_idx",
    )


# -------------------------------------------------------------- feature table

def build_user_features(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    occupation_encoding: str = "index",
    genre_flags: DataFrame | None = None,
    flag_rows: int | None = None,
) -> DataFrame:
    """user_id and the 27 ordered features, for users with ratings and usable demographics.

    `genre_flags` (one row per movie_id) replaces the flags derived from
    `movies` when given.  Nulls the definitions produce stay null.
    """
    if genre_flags is None:
        genre_flags, flag_rows = movie_genre_flags(movies), movies.count()
    profile = user_rating_profile(attach_genre_flags(ratings, genre_flags, flag_rows))
    demo = demographic_features(users, occupation_encoding)
    return profile.join(demo, "user_id", "inner").select("user_id", *FEATURE_COLUMNS)


def feature_preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The n users with the smallest ids and their first six features."""
    return features.select("user_id", *FEATURE_COLUMNS[:6]).orderBy("user_id").limit(n)


def incomplete_feature_count(features: DataFrame) -> int:
    """Number of users with at least one null feature."""
    any_null = F.lit(False)
    for c in FEATURE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    return features.where(any_null).count()


def complete_rows(features: DataFrame, columns: list[str] = FEATURE_COLUMNS, handle_invalid: str = "skip") -> DataFrame:
    """Rows whose `columns` are all non-null.

    handle_invalid="skip" drops incomplete rows; "error" fails the job on the
    first one (lazily, inside the executing stage).
    """
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    if handle_invalid == "skip":
        return features.where(complete)
    if handle_invalid == "error":
        message = F.lit("a feature is null; use handle_invalid='skip'")
        return features.where(F.when(complete, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    raise ValueError(f"unknown handle_invalid {handle_invalid!r}")


def assemble_features(features: DataFrame, handle_invalid: str = "skip") -> DataFrame:
    """user_id and the 27 ordered features packed into one array<double>."""
    kept = complete_rows(features, FEATURE_COLUMNS, handle_invalid)
    return kept.select("user_id", F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))



def describe_features(table: DataFrame) -> DataFrame:
    """One row per feature in order: users without it, and mean, deviation, least and greatest value over complete users."""
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    stats = table.agg(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("feature"),
                F.count_if(F.col(c).isNull()).alias("num_missing"),
                F.avg(F.when(complete, F.col(c))).alias("mean"),
                F.when(F.count_if(complete) == 1, 0.0).otherwise(F.stddev_samp(F.when(complete, F.col(c)))).alias("stddev"),
                F.min(F.when(complete, F.col(c))).cast("double").alias("min"),
                F.max(F.when(complete, F.col(c))).cast("double").alias("max"),
            ).alias(c)
            for i, c in enumerate(FEATURE_COLUMNS)
        ]
    )
    return stats.select(F.explode(F.array(*FEATURE_COLUMNS)).alias("f")).select("f.*")
