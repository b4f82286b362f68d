"""Stored feature tables, segment reports and streams over table folders."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.operators import approx
from ratingseg.operators.kmeans_fit import fit_partitions
from ratingseg.plans import segments, streams


def test_fit_partitions_grow_with_the_users():
    assert [fit_partitions(n) for n in (0, 800_000, 800_001, 10**8)] == [8, 8, 9, 1000]


def test_feature_steps_are_stored(spark, sf0001, tmp_path):
    vectors = segments.assemble_features(spark, sf0001, f"{tmp_path}/a").count()
    stored = spark.read.parquet(f"{tmp_path}/a/features")
    skipped = spark.read.parquet(f"{tmp_path}/a/skipped_users").first()[0]
    assert stored.count() == vectors + skipped
    names = spark.read.parquet(f"{tmp_path}/a/feature_names").orderBy("position").collect()
    assert [r.feature for r in names] == FEATURE_COLUMNS
    segments.standardize_features(spark, sf0001, f"{tmp_path}/s")
    assert spark.read.parquet(f"{tmp_path}/s/scaler").count() == len(FEATURE_COLUMNS)


def test_segment_reports_follow_their_laws(spark, sf0001):
    sizes = {r.cluster: r.num_users for r in segments.cluster_sizes(spark, sf0001).collect()}
    contrast = segments.cluster_feature_contrast(spark, sf0001).collect()
    assert len(contrast) == len(sizes) * len(FEATURE_COLUMNS)
    for feature in FEATURE_COLUMNS:
        rows = [r for r in contrast if r.feature == feature]
        assert abs(sum(r.contrast * sizes[r.cluster] for r in rows)) < 1e-6
        mean = sum(r.cluster_mean * sizes[r.cluster] for r in rows) / sum(sizes.values())
        assert all(abs(r.overall_mean - mean) < 1e-6 * max(1, abs(mean)) for r in rows)

    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    members = {r.user_id: r.cluster for r in segments.assign_clusters(spark, sf0001).collect()}
    counted = Counter()
    for r in ratings.select("user_id", F.date_format(F.timestamp_seconds("rated_at"), "yyyy-MM").alias("m")).collect():
        if r.user_id in members:
            counted[members[r.user_id], r.m] += 1
    drift = segments.rating_drift_by_segment(spark, sf0001).collect()
    assert {(r.cluster, r.month): r.num_rows for r in drift} == counted

    listed = segments.feature_list(spark, sf0001).orderBy("position").collect()
    assert [r.feature for r in listed] == FEATURE_COLUMNS
    assert all(r.min <= r.mean <= r.max and r.stddev >= 0 for r in listed)


def test_streams_read_table_folders(spark, sf0001, tmp_path):
    for name in ("ratings", "users", "movies"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_dedup_ratings, streams.stream_user_rating_stats):
        rows = [Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in job(spark, d).collect()) for d in (sf0001, str(tmp_path))]
        assert rows[0] == rows[1] and rows[0]


def test_large_ids_beside_nulls_stay_exact(spark):
    item = 2**53 + 1
    rows = spark.createDataFrame([(item,)] * 5 + [(None,)], "movie_id bigint")
    assert [r.movie_id for r in approx.heavy_hitters(rows, "movie_id").collect()] == [item]


def test_costs_of_several_k_match_single_runs(spark, sf0001):
    best = {r.k: r for r in segments.select_best_k(spark, sf0001).collect()}
    score = segments.silhouette_score(spark, sf0001).first()
    assert best[5].cost == pytest.approx(segments.wssse(spark, sf0001).first().cost)
    assert best[5].silhouette == pytest.approx(score.silhouette)
    assert [k for k, r in best.items() if r.is_best] == [min(best, key=lambda k: (-best[k].silhouette, k))]
    curve = segments.elbow_curve(spark, sf0001, ks=(2, 5)).collect()
    assert [r.k for r in curve] == [2, 5] and all(1 <= r.num_clusters <= r.k for r in curve)
    assert curve[1].cost <= best[5].cost
