"""Saved, described and resumed segmentation runs."""

from __future__ import annotations

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.plans import pipeline
from ratingseg.sources.tables import read_core_tables


def test_report_describes_the_saved_run(spark, sf0001, tmp_path):
    rows = pipeline.segment_report_job(spark, sf0001, f"{tmp_path}/run").collect()
    read = lambda name: spark.read.parquet(f"{tmp_path}/run/{name}")
    saved = {r["cluster"]: r["count"] for r in read("assignments").groupBy("cluster").count().collect()}
    assert {r.cluster: r.num_users for r in rows} == saved
    metrics = read("metrics").collect()
    assert [m.k for m in metrics if m.is_best] == list({r.k for r in rows})
    assert max(m.silhouette for m in metrics) == next(m.silhouette for m in metrics if m.is_best)
    for r in rows:
        assert len(r.center) == len(FEATURE_COLUMNS) and 1 <= len(r.top_occupations) <= 5
        centers = {c.feature: c.center_z for c in read("centers").where(f"cluster = {r.cluster}").collect()}
        assert r.center == [centers[f] for f in FEATURE_COLUMNS]
    assert read("reports/dataset_counts").first().n_ratings == read_core_tables(spark, sf0001)[0].count()
    for name in ("rating_distribution", "describe_rating", "gender_distribution", "top_occupations"):
        assert read(f"reports/{name}").count() > 0


def test_stopped_run_continues(spark, sf0001, tmp_path):
    tables, ks = read_core_tables(spark, sf0001), (2, 3)
    assert pipeline.resume_segmentation(spark, *tables, str(tmp_path), ks, max_fits=1) is None
    (run,) = tmp_path.iterdir()
    times = lambda: {p: (run / p / "_SUCCESS").stat().st_mtime_ns for p in ("features", "fits/k=2")}
    before = times()
    # a step without its marker counts as cut off
    half = run / "fits/k=3"
    half.mkdir()
    (half / "part-0.parquet").write_bytes(b"cut off")
    first = sorted(pipeline.resume_segmentation(spark, *tables, str(tmp_path), ks).collect())
    assert times() == before and first
    assert sorted(pipeline.resume_segmentation(spark, *tables, str(tmp_path), ks).collect()) == first
    other = pipeline.resume_segmentation(spark, *tables, str(tmp_path), (2,))
    assert {r.k for r in other.collect()} == {2} and len(list(tmp_path.iterdir())) == 2
