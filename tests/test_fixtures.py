"""Hand-built inputs with odd rows, checked against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from ratingseg.functions.genres import FEATURE_COLUMNS, GENRES
from ratingseg.operators import clustering, features, profile
from ratingseg.operators.scaling import fit_scaler
from ratingseg.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA


def _movies(spark, rows):
    full = []
    for movie_id, title, flags in rows:
        full.append((movie_id, title, None, None, None, *[1 if g in flags else 0 for g in GENRES]))
    return spark.createDataFrame(full, MOVIES_SCHEMA)


@pytest.fixture()
def small(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 5.0, 0), (1, 20, 3.0, 0), (1, 30, 4.0, 0), (2, 10, 2.0, 0), (3, 20, 1.0, 0), (3, 99, 5.0, 0), (4, 10, 4.0, 0)],
        RATINGS_SCHEMA,
    )
    users = spark.createDataFrame(
        [(1, 24, "M", "engineer", "01234"), (2, 53, "F", "artist", "94043"), (3, 33, "F", "engineer", "T8H1N"), (5, 41, "M", "writer", "10001")],
        USERS_SCHEMA,
    )
    movies = _movies(
        spark,
        [(10, "Café: Part Two (1999)", {"action", "comedy"}), (20, '"Quoted" Title (1997)', {"comedy", "scifi"}),
         (30, "Third (1950)", {"childrens", "filmnoir"})],
    )
    return ratings, users, movies


def test_feature_table_by_hand(small):
    table = {r["user_id"]: r for r in features.build_user_features(*small).collect()}
    assert sorted(table) == [1, 2, 3]
    one, two, three = table[1], table[2], table[3]
    assert (one["num_ratings"], one["avg_rating"], one["std_rating"], one["min_rating"], one["max_rating"]) == (3.0, 4.0, 1.0, 3.0, 5.0)
    assert (one["age"], one["gender_num"], one["occupation_idx"]) == (24.0, 0.0, 0.0)
    assert (one["pref_action"], one["pref_childrens"], one["pref_comedy"], one["pref_filmnoir"], one["pref_scifi"]) == (5.0, 4.0, 4.0, 4.0, 3.0)
    assert one["pref_drama"] == 0.0
    assert (two["std_rating"], two["occupation_idx"], two["gender_num"]) == (0.0, 1.0, 1.0)
    assert math.isclose(three["std_rating"], 2.828427, rel_tol=1e-6)
    assert (three["pref_comedy"], three["pref_scifi"], three["pref_action"]) == (1.0, 1.0, 0.0)


def test_profile_counts(small):
    ratings, _, _ = small
    assert tuple(profile.dataset_counts(ratings).first()) == (4, 4, 7)
    dist = [(r["rating"], r["num_rows"]) for r in profile.rating_distribution(ratings).collect()]
    assert dist == [(1.0, 1), (2.0, 1), (3.0, 1), (4.0, 2), (5.0, 2)]


def test_occupation_index_ties_and_null(spark):
    users = spark.createDataFrame(
        [(1, 1, "M", "b", "z"), (2, 1, "M", "a", "z"), (3, 1, "M", "c", "z"), (4, 1, "M", "c", "z"), (5, 1, "M", None, "z")],
        USERS_SCHEMA,
    )
    got = {r["user_id"]: r["occupation_idx"] for r in features.index_occupation(users).collect()}
    assert got == {1: 2.0, 2: 1.0, 3: 0.0, 4: 0.0, 5: 3.0}


def test_conflicting_user_records_are_left_out(spark):
    users = spark.createDataFrame(
        [(1, 30, "F", "nurse", None), (1, 30, "F", "nurse", None), (2, 40, "M", "chef", "1"), (2, 41, "M", "chef", "1")],
        USERS_SCHEMA,
    )
    got = features.demographic_features(users).collect()
    assert [(r["user_id"], r["gender_num"]) for r in got] == [(1, 1.0)]


def test_gender_flag_is_exact(spark):
    users = spark.createDataFrame([(i, 1, g, "x", "z") for i, g in enumerate(["F", "f", " F", "", None, "M", "X"])], USERS_SCHEMA)
    flags = [r["gender_num"] for r in features.gender_encoding(users).orderBy("user_id").collect()]
    assert flags == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_null_feature_raises_in_error_mode(spark):
    table = spark.createDataFrame([(1, *[1.0] * 26, None)], "user_id bigint, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    with pytest.raises(Exception):
        features.assemble_features(table, "error").collect()
    assert features.assemble_features(table, "skip").count() == 0


def test_constant_column_standardises_to_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)], "user_id bigint, a double, b double")
    model = fit_scaler(df, ["a", "b"])
    z = {r["user_id"]: (r["z_a"], r["z_b"]) for r in model.transform(df).collect()}
    assert z == {1: (-1.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 0.0)}


def _points(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "user_id bigint, x double")


@pytest.mark.parametrize(
    "values,clusters,expected",
    [([0, 1, 10, 11], [0, 0, 1, 1], 0.989950), ([0, 1, 10], [0, 0, 1], 0.659218)],
)
def test_silhouette_matches_hand_values(spark, values, clusters, expected):
    df = spark.createDataFrame([(i, float(v), c) for i, (v, c) in enumerate(zip(values, clusters))], "user_id bigint, x double, cluster int")
    n, value = clustering.silhouette_score(df, ["x"])
    assert n == 2 and math.isclose(value, expected, abs_tol=1e-6)


def test_silhouette_of_one_cluster_is_null(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0)], "user_id bigint, x double, cluster int")
    assert clustering.silhouette_score(df, ["x"]) == (1, None)


def test_lloyd_recovers_blobs_and_matches_brute_force(spark):
    values = [0.0, 0.5, 1.0, 10.0, 10.5, 11.0, 30.0]
    df = _points(spark, values)
    result = clustering.lloyd_kmeans(df, {2: [[0.0], [0.5]], 3: [[0.0], [0.5], [1.0]]}, ["x"])
    # Brute force Lloyd in plain Python.
    for k, start in ((2, [0.0, 0.5]), (3, [0.0, 0.5, 1.0])):
        centers = list(start)
        for _ in range(20):
            groups = {c: [] for c in range(k)}
            for v in values:
                groups[min(range(k), key=lambda c: ((v - centers[c]) ** 2, c))].append(v)
            new = [sum(g) / len(g) if g else centers[c] for c, g in groups.items()]
            moved = max(abs(a - b) for a, b in zip(new, centers))
            centers = new
            if moved <= 1e-4:
                break
        assert [round(c, 9) for c in result[k].centers[0:k] for c in c] == [round(c, 9) for c in centers]


def test_assignment_ties_go_to_lowest_cluster(spark):
    df = _points(spark, [5.0, 0.0])
    got = {r["user_id"]: (r["cluster"], r["distance"]) for r in clustering.assign_clusters(df, [[4.0], [6.0], [0.0]], ["x"]).collect()}
    assert got == {0: (0, 1.0), 1: (2, 0.0)}


def test_counts_of_an_empty_table(spark):
    row = profile.dataset_counts(spark.createDataFrame([], RATINGS_SCHEMA)).first()
    assert (row.n_users, row.n_movies, row.n_ratings) == (0, 0, 0)
