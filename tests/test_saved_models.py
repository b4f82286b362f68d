"""Saved segmentations against ones built anew from all rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.operators import features, rating_sums
from ratingseg.plans import saved_models
from ratingseg.plans.saved_models import CUTOFF
from ratingseg.sources.tables import read_core_tables


def vectors(table):
    rows = features.complete_rows(table).orderBy("user_id").collect()
    return [r.user_id for r in rows], np.array([[float(r[c]) for c in FEATURE_COLUMNS] for r in rows])


def plain_model(x, k=5):
    """Scaling and the first k centroids of vectors in order of user."""
    mean, deviation = x.mean(axis=0), x.std(axis=0, ddof=1)
    scale = lambda v: np.where(deviation == 0, 0.0, (v - mean) / np.where(deviation == 0, 1, deviation))
    return scale, scale(x)[:k]


def nearest(x, centers):
    distance = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_sums_give_the_features_of_all_ratings(spark, data_root, folder):
    ratings, users, movies = read_core_tables(spark, f"{data_root}/{folder}")
    parts = [ratings.where(F.pmod(F.xxhash64("rated_at", "movie_id"), F.lit(3)) == i) for i in range(3)]
    a, b, c = (rating_sums.rating_sums(p, movies) for p in parts)
    merged = rating_sums.merge_sums(c, rating_sums.merge_sums(b, a))
    found = {r.user_id: r for r in rating_sums.features_from_sums(merged, features.demographic_features(users)).collect()}
    wanted = features.build_user_features(ratings, users, movies).collect()
    assert len(found) == len(wanted) > 50
    for row in wanted:
        for name in FEATURE_COLUMNS:
            value = found[row.user_id][name]
            assert value is row[name] or value == pytest.approx(row[name], rel=1e-9, abs=1e-9), (row.user_id, name)


def test_refreshed_run_equals_a_rebuild(spark, sf001, tmp_path):
    ratings, users, movies = read_core_tables(spark, sf001)
    ids, x = vectors(features.build_user_features(ratings.where(F.col("rated_at") < CUTOFF), users, movies))
    scale, centers = plain_model(x)
    old = dict(zip(ids, nearest(scale(x), centers)[0]))
    ids, x = vectors(features.build_user_features(ratings, users, movies))
    clusters, distances = nearest(scale(x), centers)
    rows = {r.user_id: r for r in saved_models.refresh_segments(spark, sf001, f"{tmp_path}/runs").collect()}
    assert sorted(rows) == ids
    for user, cluster, distance in zip(ids, clusters, distances):
        row = rows[user]
        assert (row.old_cluster, row.cluster) == (old.get(user), cluster)
        assert row.distance == pytest.approx(distance, rel=1e-7, abs=1e-7)
    moves = saved_models.Run(spark, f"{tmp_path}/runs").read("moves").collect()
    assert Counter({(r.old_cluster, r.cluster): r.num_users for r in moves}) == Counter((r.old_cluster, r.cluster) for r in rows.values())


def test_order_of_arrival_makes_no_difference(spark, sf0001, tmp_path):
    ratings, users, movies = read_core_tables(spark, sf0001)
    early, later = ratings.where(F.col("rated_at") < CUTOFF), ratings.where(F.col("rated_at") >= CUTOFF)
    halves = [later.where(F.pmod("movie_id", F.lit(2)) == 0), later.where("movie_id is null or movie_id % 2 <> 0")]
    found = []
    for name, batches in (("forth", halves), ("back", halves[::-1])):
        saved_models.save_segmentation(early, users, movies, f"{tmp_path}/{name}")
        for batch in batches:
            out = saved_models.refresh_segmentation(batch, users, movies, f"{tmp_path}/{name}")
        found.append({r.user_id: r.cluster for r in out.collect()})
    assert found[0] == found[1] and found[0]


def test_runs_without_users_and_unfinished_runs(spark, sf0001, tmp_path):
    ratings, users, movies = read_core_tables(spark, sf0001)
    saved_models.save_segmentation(ratings.where("false"), users, movies, f"{tmp_path}/none")
    assert saved_models.refresh_segmentation(ratings, users, movies, f"{tmp_path}/none").count() == 0
    done = saved_models.save_segmentation(ratings, users, movies, f"{tmp_path}/runs")
    saved_models.Run(spark, f"{tmp_path}/runs", new=True).save("centers", done.read("centers").where("false"))
    assert saved_models.Run(spark, f"{tmp_path}/runs").name == done.name


def test_other_users_are_scored_by_the_saved_model(spark, sf0001, tmp_path):
    ratings, users, movies = read_core_tables(spark, sf0001)
    old = ratings.where("user_id % 3 <> 0"), users.where("user_id % 3 <> 0")
    run = saved_models.save_segmentation(*old, movies, str(tmp_path), max_rounds=20)
    mine = ratings.where("user_id % 3 = 0"), users.where("user_id % 3 = 0").withColumn("occupation", F.when(F.col("user_id") % 2 == 0, F.lit("a made-up trade")).otherwise(F.col("occupation")))
    scored = {r.user_id: r for r in saved_models.score_users(*mine, movies, str(tmp_path)).collect()}
    labels = {r.occupation: r.occupation_idx for r in run.read("occupations").collect()}
    trades = {r.user_id: r.occupation for r in mine[1].collect()}
    assert scored and all(r.occupation_idx == labels.get(trades[u], len(labels)) for u, r in scored.items())
    # other users in the same tables change nothing
    few = saved_models.score_users(*(t.where("user_id % 2 = 0") for t in mine), movies, str(tmp_path)).collect()
    assert few and all(scored[r.user_id] == r for r in few)


def test_clean_ratings_and_changed_segments(spark, sf001, tmp_path):
    ratings, users, movies = read_core_tables(spark, sf001)
    out = saved_models.clean_and_segment(spark, sf001, out=str(tmp_path)).collect()
    clean = spark.read.parquet(f"{tmp_path}/clean_ratings")
    removed = spark.read.parquet(f"{tmp_path}/removed_ratings")
    assert clean.count() == clean.select("user_id", "movie_id").distinct().count()
    assert clean.unionByName(removed.drop("reason")).exceptAll(ratings).count() == 0 and clean.count() + removed.count() == ratings.count()
    known = {t: {r[0] for r in table.select(t).collect()} for t, table in (("user_id", users), ("movie_id", movies))}
    latest = {}
    for r in ratings.collect():
        if r.rating is not None and 1 <= r.rating <= 5 and r.user_id in known["user_id"] and r.movie_id in known["movie_id"] and r.movie_id is not None:
            latest[r.user_id, r.movie_id] = max(latest.get((r.user_id, r.movie_id), (-1, 0)), (r.rated_at, r.rating))
    assert {(r.user_id, r.movie_id): (r.rated_at, r.rating) for r in clean.collect()} == latest
    gone = Counter(r.user_id for r in removed.collect())
    assert all(r.num_removed == gone[r.user_id] for r in out)
    assert all(r.cluster == r.raw_cluster for r in out if not r.num_removed)
    ids, _ = vectors(features.build_user_features(clean, users, movies))
    assert sorted(r.user_id for r in out) == ids
