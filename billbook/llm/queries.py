"""The operators applied to a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Every function takes the session and the folder and returns one DataFrame, most of
them with a row for each document or page. Long outputs, such as lists of spans, are given as
digests; the operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billbook.llm import (
    collocations,
    decontamination,
    hard_negatives,
    language,
    language_model,
    licences,
    packing,
    personal_data,
    sharding,
    simhash,
    sketches,
    toxicity,
    warc,
)
from billbook.llm.texts import fold_of


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Entities of regular form in every document, counted and as a digest, and the places of all that were found."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    regular = F.filter("entities", lambda e: e["by_form"])

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda e: e["by_form"] & (e["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(personal_data.spans_text(regular), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("entities")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of every sequence of every document."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def edited_text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return sketches.compare_with_edits(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train_toxicity(documents, labels.where(fold_of("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    documents = _table(spark, folder, "documents")
    model = language.train_language(documents.where(fold_of("doc_id", 3) != 1))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model trained on six sevenths of them."""
    documents = _table(spark, folder, "documents")
    model = language_model.train_language_model(documents.where(fold_of("doc_id", 7) != 2))
    scored = language_model.score_texts(documents, model)
    return scored.select(
        "doc_id",
        (fold_of("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices that every document holds."""
    return licences.find_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives in the shared folder, and read every record back."""
    paths = warc.write_archives(_table(spark, folder, "pages"), warc.archive_folder(spark))
    return warc.read_archives(spark, paths)


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together best in each language of the documents."""
    return collocations.mine_phrases(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes with every document's place in them."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. One label in seven is moved on by one, so that clusters are mixed."""
    mixed = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    anchors = F.col("vec_id") % 50 == 0
    return hard_negatives.mine_hard_negatives(_table(spark, folder, "embeddings"), anchors, label_column=mixed)
