"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.llm import (
    alignment,
    bit_planes,
    chats,
    contamination,
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    repeated_lines,
    repeated_passages,
    sharding,
    surrogates,
    toxicity,
)
from ratingseg.llm.tables import text_of
from ratingseg.sources.tables import read_table

SURROGATE_KEY = "replace this key"


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes.

    `law` says what the shards balance; `grown_shard` is null because another
    number of shards moves every cut.
    """
    sized = sharding.with_size(read_table(spark, folder, "documents")).select("doc_id", "size", "text_crc32")
    return sharding.shard_documents(sized, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and decision for every document, with weights raked by source, language and topic."""
    rated = mixing.mixing_rates(read_table(spark, folder, "documents"))
    return rated.select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, whose last quarter comes from the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("lanes", fingerprints.fingerprint_lanes(F.col("text")))
    body, quarter = text_of("text"), F.floor(F.length(text_of("text")) / 4).cast("int")
    edited = F.concat(F.left(body, F.length(body) - quarter), F.left("next_text", quarter))
    return (
        fingerprints.with_next_text(docs, carry=("lanes",))
        .select("doc_id", "lanes", "next_lanes", F.length(body).cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumn("edited_lanes", fingerprints.fingerprint_lanes(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.fingerprint_text(F.col("lanes")).alias("fingerprint"),
            fingerprints.fingerprint_text(F.col("edited_lanes")).alias("edited_fingerprint"),
            fingerprints.likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
            fingerprints.likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
        )
    )


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, rendered for training."""
    return chats.render_conversations(read_table(spark, folder, "conversations"))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by invented data of the same kind."""
    docs = read_table(spark, folder, "documents")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).select("doc_id", "text", "num_replaced")


def grade_corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, grade and decision for every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, label_grades(read_table(spark, folder, "labels")))
    return toxicity.grade_toxicity(docs, model).select("doc_id", "severity", "grade", "toxic")


def label_grades(labels: DataFrame) -> DataFrame:
    """Severity grades from 0/1 labels: 0 not toxic, 1 toxic, 2 toxic and of low quality."""
    return labels.select("doc_id", (F.col("toxic") * (2 - F.coalesce("quality", F.lit(1)))).cast("int").alias("grade"))


def check_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of 13 words from benchmark items, and how much of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return contamination.find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class, equal-text class and number of similar texts of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "text_id", "num_links")


def remove_corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 200 bytes or more that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, tokenized and dealt over training sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizers)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def cluster_corpus_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings, with exact distances to their centroids."""
    clustered = bit_planes.cluster_embeddings(read_table(spark, folder, "embeddings"))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def align_corpus_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    files = [tokenizer_file(n, tokenizers) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.align_tokenizers(docs, *files).withColumn("groups_sha256", digest).drop("groups")
