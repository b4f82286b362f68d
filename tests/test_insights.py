"""Recommendations, predictions, maps and agreement against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from math import sqrt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.operators.agreement import adjusted_rand_index
from ratingseg.plans import ingest, insights, saved_models, segments, user_store
from ratingseg.plans.saved_models import CUTOFF
from ratingseg.sources.tables import read_core_tables, read_table

FOLDERS = ["sf0.001", "odd"]


def members(spark, folder):
    return {r.user_id: r.cluster for r in segments.assign_clusters(spark, folder).collect()}


@pytest.mark.parametrize("name", FOLDERS)
def test_recommendations(spark, data_root, name):
    folder = f"{data_root}/{name}"
    ratings, _, movies = (t.collect() for t in read_core_tables(spark, folder))
    clusters, catalogue = members(spark, folder), {m.movie_id for m in movies}
    seen, likes = defaultdict(set), set()
    for r in ratings:
        seen[r.user_id].add(r.movie_id)
        if r.rating is not None and 4 <= r.rating <= 5 and r.user_id in clusters and r.movie_id in catalogue:
            likes.add((clusters[r.user_id], r.movie_id, r.user_id))
    lists = defaultdict(list)
    for (cluster, movie), n in Counter((c, m) for c, m, _ in likes).items():
        lists[cluster].append((-n, movie))
    wanted = []
    for user, cluster in clusters.items():
        new = [x for x in sorted(lists[cluster]) if x[1] not in seen[user]][:10]
        wanted += [(user, i + 1, movie, -n) for i, (n, movie) in enumerate(new)]
    assert sorted(tuple(r) for r in insights.recommend_by_segment(spark, folder).collect()) == sorted(wanted)


@pytest.mark.parametrize("name", FOLDERS)
def test_distinctive_movies(spark, data_root, name):
    folder = f"{data_root}/{name}"
    ratings, _, movies = (t.collect() for t in read_core_tables(spark, folder))
    clusters, titles = members(spark, folder), defaultdict(set)
    for m in movies:
        titles[m.movie_id].add(m.title)
    chosen = Counter((clusters[u], m) for u, m in {(r.user_id, r.movie_id) for r in ratings} if u in clusters and m in titles)
    total, of_movie = Counter(), Counter()
    for (c, m), n in chosen.items():
        total[c] += n
        of_movie[m] += n
    everyone, wanted = sum(total.values()), []
    for cluster in total:
        shares = []
        for (c, m), n in chosen.items():
            if c == cluster:
                rest = everyone - total[c]
                shares.append((n / total[c], (of_movie[m] - n) / rest if rest else 0.0, m))
        shares.sort(key=lambda s: (-(s[0] - s[1]), s[2]))
        wanted += [(cluster, i + 1, m, *(titles[m] if len(titles[m]) == 1 else {None}), a, b) for i, (a, b, m) in enumerate(shares[:10])]
    found = sorted(tuple(r) for r in insights.distinctive_movies_by_segment(spark, folder).collect())
    assert found == sorted(wanted)


@pytest.mark.parametrize("name", FOLDERS)
def test_prediction_errors(spark, data_root, tmp_path, name):
    folder = f"{data_root}/{name}"
    rows = {r.predictor: r for r in insights.evaluate_segments(spark, folder, out=str(tmp_path)).collect()}
    segment = {r.user_id: r.cluster for r in saved_models.Run(spark, str(tmp_path)).read("assignments").collect()}
    means = defaultdict(list)
    valid = [r for r in read_table(spark, folder, "ratings").collect() if r.movie_id is not None and r.rating is not None and 1 <= r.rating <= 5]
    for r in valid:
        if r.rated_at < CUTOFF:
            for key in ((), (r.movie_id,), *([(r.movie_id, segment[r.user_id])] if r.user_id in segment else [])):
                means[key].append(r.rating)
    means = {k: sum(v) / len(v) for k, v in means.items()}
    errors = defaultdict(lambda: defaultdict(list))
    for r in valid:
        if r.rated_at >= CUTOFF and r.user_id in segment:
            keys = [(r.movie_id, segment[r.user_id]), (r.movie_id,), ()]
            for name, tried in (("overall", keys[2:]), ("movie", keys[1:]), ("segment_movie", keys)):
                errors[name][r.user_id].append(r.rating - next(means[k] for k in tried if k in means))
    assert sorted(rows) == sorted(["overall", "movie", "segment_movie"])
    for name, row in rows.items():
        users = errors[name].values()
        assert (row.num_ratings, row.num_users) == (sum(map(len, users)), len(users))
        if users:
            assert row.rmse == pytest.approx(sum(sqrt(sum(e * e for e in u) / len(u)) for u in users) / len(users))
            assert row.mae == pytest.approx(sum(sum(map(abs, u)) / len(u) for u in users) / len(users))
        else:
            assert row.rmse is None and row.mae is None


def test_map_keeps_most_variance(spark, sf0001, tmp_path):
    rows = {r.user_id: r for r in insights.segment_map(spark, sf0001, output=str(tmp_path)).collect()}
    z = defaultdict(dict)
    for r in segments.standardize_features(spark, sf0001).collect():
        z[r.user_id][r.feature] = r.z
    x = np.array([[z[u][f] for f in FEATURE_COLUMNS] for u in sorted(z)])
    values, axes = np.linalg.eigh(np.cov(x.T))
    shares = [r.variance_share for r in spark.read.parquet(f"{tmp_path}/variance").orderBy("axis").collect()]
    assert shares == pytest.approx((values[::-1] / values.sum())[:2].tolist())
    assert {u: r.cluster for u, r in rows.items()} == members(spark, sf0001)
    for i, name in enumerate(("x", "y")):
        axis = axes[:, -1 - i]
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        assert [rows[u][name] for u in sorted(z)] == pytest.approx((x @ axis).tolist(), abs=1e-7)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=2, max_size=14))
def test_agreement_counts_pairs_of_users(users):
    pairs = list(combinations(users, 2))
    same = [(a[0] == b[0], a[1] == b[1]) for a, b in pairs]
    both, first, second = (sum(map(f, same)) for f in (all, lambda s: s[0], lambda s: s[1]))
    chance = first * second / len(pairs)
    most = (first + second) / 2
    wanted = 1.0 if most == chance else (both - chance) / (most - chance)
    found = adjusted_rand_index((a, b, n) for (a, b), n in Counter(users).items())
    assert found == pytest.approx(wanted)
    assert adjusted_rand_index((a, 7 - a, n) for a, n in Counter(a for a, _ in users).items()) == 1.0


def test_stability_and_feature_groups(spark, sf0001, tmp_path):
    users = len(members(spark, sf0001))
    rows = insights.segment_stability(spark, sf0001, ks=(3, 5, 10**6), output=str(tmp_path)).collect()
    assert [(r.k, r.num_users) for r in rows] == [(3, users), (5, users), (10**6, users)]
    assert rows[2].agreement is None and all(-1 <= r.agreement <= 1 for r in rows[:2])
    pairs = spark.read.parquet(f"{tmp_path}/pairs").collect()
    assert {k: sum(r.num_users for r in pairs if r.k == k) for k in (3, 5)} == {3: users, 5: users}
    groups = {r.feature_group: r for r in insights.compare_feature_groups(spark, sf0001, output=str(tmp_path)).collect()}
    assert {g: r.num_features for g, r in groups.items()} == {"all": 27, "rating": 5, "demographic": 3, "genre": 19}
    assert groups["all"].agreement == 1.0 and all(-1 <= r.silhouette <= 1 and r.agreement <= 1 for r in groups.values())
    fixed = {r.user_id: r.cluster for r in segments.kmeans_fixed_init(spark, sf0001).collect()}
    assert {r.user_id: r["all"] for r in spark.read.parquet(f"{tmp_path}/clusters").collect()} == fixed


def test_every_faulty_line_is_listed(spark, sf0001, tmp_path):
    faults = ingest.check_data_folder(spark, sf0001, str(tmp_path)).collect()
    listed = {(r.file, r.line_no): r for r in faults}
    assert len(listed) == len(faults)
    parsed = {"ratings.dat": ingest.ingest_rating_lines, "users.dat": ingest.ingest_user_lines, "movies.dat": ingest.ingest_movie_lines}
    counts = {r.file: r for r in spark.read.parquet(f"{tmp_path}/counts").collect()}
    for file, job in parsed.items():
        rows = job(spark, sf0001).collect()
        assert {(file, r.line_no) for r in rows if not r.accepted} <= listed.keys()
        assert (counts[file].num_lines, counts[file].num_faulty) == (len(rows), sum(f == file for f, _ in listed))
    lines = {r.line_no: r.line for r in read_table(spark, sf0001, "rating_lines").collect()}
    for (file, line_no), r in listed.items():
        if file == "ratings.dat":
            fields = lines[line_no].strip().split("::")
            assert r.line == lines[line_no]
            assert r.reason == ("short" if len(fields) < 4 else r.reason) and (r.reason != "long" or len(fields) > 4)


def test_stored_ratings_are_not_shuffled_again(spark, sf0001, tmp_path):
    ratings = read_table(spark, sf0001, "ratings")
    for _ in range(2):
        stored = user_store.store_ratings_by_user(spark, sf0001, str(tmp_path), "ratings_by_user_test")
        assert stored.exceptAll(ratings).count() == 0 and stored.count() == ratings.count()
    same = {"user_rating_stats": segments.features.user_rating_stats(ratings), "user_features": segments.build_user_features(spark, sf0001)}
    for name, wanted in same.items():
        key = lambda rows: {r.user_id: [v if v is None else round(v, 9) for v in r[1:]] for r in rows.collect()}
        assert key(spark.read.parquet(f"{tmp_path}/{name}")) == key(wanted)
    plan = segments.features.user_rating_stats(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    spark.sql("DROP TABLE ratings_by_user_test")
