"""Sketches against exact counts, the upsert store, streaming restarts and plan shape."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratingseg.operators import activity, approx, features, quality, upsert
from ratingseg.plans import user_store
from ratingseg.sources.tables import read_core_tables, read_ratings
from ratingseg.streaming import jobs


def test_approximate_counts_within_bounds(spark, sf001):
    ratings = read_ratings(spark, sf001)
    est = approx.approx_dataset_counts(ratings).first()
    exact = ratings.agg(F.count_distinct("user_id"), F.count_distinct("movie_id"), F.count(F.lit(1))).first()
    assert abs(est["n_users_est"] - exact[0]) <= 0.05 * exact[0]
    assert abs(est["n_movies_est"] - exact[1]) <= 0.05 * exact[1]
    assert est["n_ratings"] == exact[2]


def test_heavy_hitters_against_exact_counts(spark, sf001):
    ratings = read_ratings(spark, sf001).repartition(7)
    rated = ratings.where(F.col("movie_id").isNotNull())
    n = rated.count()
    exact = {r["movie_id"]: r["c"] for r in rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["movie_id"]: r["est_rows"] for r in approx.heavy_hitters(ratings, "movie_id", 0.01, capacity=400).collect()}
    for movie, count in exact.items():
        if count >= 0.01 * n:
            assert movie in got
        if count < 0.005 * n:
            assert movie not in got
    for movie, est in got.items():
        assert exact[movie] - 0.005 * n <= est <= exact[movie]


def test_quantiles_are_data_values_near_their_rank(spark, sf001):
    ratings = read_ratings(spark, sf001).where(F.col("rating").isNotNull())
    values = sorted(r["rating"] for r in ratings.select("rating").collect())
    for row in approx.approx_quantiles(ratings, "rating").collect():
        target = row["q"] * len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert min(abs(r - target) for r in ranks) <= 0.01 * len(values)


def test_upsert_store_is_idempotent_and_keeps_latest(spark):
    root = tempfile.mkdtemp()
    store = upsert.RatingStore(spark, root + "/table")
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    store.merge(spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 4.0, 10), (2, 1, None, 5)], schema), 0)
    late = spark.createDataFrame([(1, 1, 5.0, 9), (1, 2, 2.0, 10), (2, 1, 1.0, 5), (3, None, 1.0, 1)], schema)
    store.merge(late, 1)
    first = sorted(map(tuple, store.read().collect()))
    store.merge(late, 1)
    assert sorted(map(tuple, store.read().collect())) == first
    assert first == [(1, 1, 3.0, 10), (1, 2, 4.0, 10), (2, 1, 1.0, 5)]


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    source = tempfile.mkdtemp()
    ratings = read_ratings(spark, sf001)
    frame = ratings.toPandas()
    parts = [frame[frame["rated_at"] % 3 == p] for p in range(3)]
    paths = jobs.StreamPaths.under(tempfile.mkdtemp())
    parts[0].to_parquet(f"{source}/ratings_0.parquet", index=False)
    jobs.stream_user_rating_stats(spark, source, paths)
    for p in (1, 2):
        parts[p].to_parquet(f"{source}/ratings_{p}.parquet", index=False)
    jobs.stream_user_rating_stats(spark, source, paths)
    jobs.stream_user_rating_stats(spark, source, paths)
    got = {r["user_id"]: r for r in jobs.read_user_rating_stats(spark, paths).collect()}
    want = {r["user_id"]: r for r in features.user_rating_stats(ratings).collect()}
    assert set(got) == set(want)
    for u, w in want.items():
        assert got[u]["num_ratings"] == w["num_ratings"]
        assert abs((got[u]["avg_rating"] or 0) - (w["avg_rating"] or 0)) < 1e-9
        assert abs(got[u]["std_rating"] - w["std_rating"]) < 1e-9


def test_feature_plan_scans_ratings_once_without_python(spark, sf001):
    ratings, users, movies = read_core_tables(spark, sf001)
    plan = features.build_user_features(ratings, users, movies)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ratings.parquet") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_top_movies_read_ratings_once(spark, sf0001):
    ratings, _, movies = read_core_tables(spark, sf0001)
    plan = activity.top_movies_by_ratings(ratings, movies)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ratings.parquet") == 1


def test_seen_rows_are_kept_on_disk(spark, sf0001):
    paths = jobs.new_paths(spark, "state-on-disk")
    query = jobs.stream_dedup_ratings(spark, sf0001, paths)
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert jobs.STATE_STORE not in spark.conf.getAll


def test_distinct_raters_are_counted_after_dealing_by_pair(spark, sf0001):
    ratings, _, movies = read_core_tables(spark, sf0001)
    plan = activity.movie_rating_stats(ratings, movies)._jdf.queryExecution().executedPlan().toString()
    below = re.search(r"hashpartitioning\(movie_id#\d+L, user_id#\d+L.*?ratings\.parquet", plan, re.DOTALL).group()
    assert "HashAggregate" not in below


def test_quarantine_writes_both_kinds_without_sorting(spark, monkeypatch):
    rows = [(1, 10, 4.0, 5, None), (1, None, 4.0, 6, "null_movie"), (2, 10, 3.0, 7, None), (2, 10, 3.0, 7, None)]
    flagged = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long, reason string")
    open_files, write = [], DataFrameWriter.parquet

    def watched(writer, *args, **kwargs):
        open_files.append(int(spark.conf.get(quality.OPEN_FILES)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    out = tempfile.mkdtemp()
    quality.write_quarantine_split(flagged, out)
    # Spark sorts the rows of a partitioned write unless several files may be open
    assert open_files == [2]
    assert quality.OPEN_FILES not in spark.conf.getAll
    assert sorted(map(tuple, spark.read.schema(flagged.schema).parquet(f"{out}/status=clean").collect())) == [rows[0], rows[2], rows[3]]
    assert [tuple(r) for r in spark.read.schema(flagged.schema).parquet(f"{out}/status=quarantine").collect()] == [rows[1]]


def test_very_active_user_is_stored_by_several_tasks(spark):
    ids = spark.range(0, 200_000, 1, 8)
    user = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1)
    ratings = ids.select(user.alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"), F.hash("id").cast("long").alias("rated_at"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        stored = user_store.store_by_user(ratings, "ratings_of_active_user", f"{tempfile.mkdtemp()}/ratings")
    finally:
        spark.conf.unset(size)
    assert stored.where("user_id = 1").select(F.input_file_name()).distinct().count() > 1
    assert stored.exceptAll(ratings).isEmpty() and stored.count() == 200_000
    assert "Exchange" not in features.user_rating_stats(stored)._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE ratings_of_active_user")
