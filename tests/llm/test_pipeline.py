"""The corpus pipeline on documents whose own columns are named like those that its stages add."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

OWN = """severity grade toxic class_id text_id num_links n_words n_hit item_ids contaminated topic tokens probability sampled size text_crc32
         _above _found _id _node _copy _block _index _running""".split()


def test_documents_keep_their_columns(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    owned = docs.withColumns({name: F.concat(F.lit(f"own {name} "), "doc_id") for name in OWN})
    odd = owned.limit(3).withColumns({"doc_id": F.col("doc_id") + 10**6, "text": F.when(F.col("doc_id") % 2 == 0, ""), "source": F.lit(None).cast("string")})
    owned = owned.unionByName(odd)
    owned.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*owned.columns, "shard", "slot"]
    count = out.count()
    assert 0.3 * owned.count() < count < owned.count()
    # every value comes back unchanged, and no document twice
    assert out.select(owned.columns).exceptAll(owned).count() == 0
    assert out.select("doc_id").distinct().count() == count


def test_empty_corpus(spark, sf0001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
