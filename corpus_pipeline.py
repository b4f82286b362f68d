"""Prepare a corpus of documents for training a language model.

`STAGES` run in order.  Each takes (spark, docs, folder), where `folder` holds
the other tables, and returns the documents that go on; `run` stores every
stage's result and hands it to the next one.  Documents keep all their columns
and values, whatever their names; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.llm import contamination, mixing, near_duplicates, queries, sharding, toxicity
from ratingseg.llm.tables import save
from ratingseg.sources.tables import read_table


def boxed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage works on, with the whole document untouched in `document`."""
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document")
    return docs.select(*[c for c in docs.columns if c.lower() in needed], whole)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a predicted severity grade of 0; null and empty texts stay."""
    model = toxicity.fit_severity(docs, queries.label_grades(read_table(spark, folder, "labels")))
    return toxicity.grade_toxicity(boxed(docs, "text"), model).where("not toxic").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal or similar texts; null and empty texts count as equal."""
    return near_duplicates.drop_near_duplicates(boxed(docs, "doc_id", "text")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a noticeable share of benchmark passages; null and empty texts stay."""
    found = contamination.find_contamination(boxed(docs, "text"), read_table(spark, folder, "benchmark"))
    return found.where("not contaminated").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample that lifts small sources, languages and topics; null sources and languages are levels of their own."""
    return mixing.mixing_rates(boxed(docs, "doc_id", "text", "source", "lang", "topic")).where("sampled").select("document.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their `shard` and `slot`, which replace own columns of these names."""
    placed = sharding.shard_documents(sharding.with_size(boxed(docs, "doc_id", "text")).drop("text"))
    own = [F.col(f"document.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*own, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
