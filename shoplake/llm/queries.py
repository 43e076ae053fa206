"""Corpus jobs over the tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    alignment,
    bpe,
    contamination,
    exact_dedup,
    infill,
    jaccard,
    language,
    licenses,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
)
from shoplake.llm.tables import crc_remainder, read_texts


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.near_duplicates(read_texts(spark, data_dir), shingle=4, percent=85)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each group stays."""
    return exact_dedup.duplicate_groups(read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_texts(spark, data_dir)
    fold = crc_remainder("doc_id", 5)
    model = language.fit_languages(docs.where(fold != 0))
    predicted = language.predict_languages(docs, model)
    return predicted.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and fingerprints of every document's BPE ids and of the text they decode to."""
    return bpe.encoding_digests(read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in passages of benchmark items, and whether that is too much."""
    found = contamination.contamination(read_texts(spark, data_dir), read_texts(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in rows of fixed length, ready for training."""
    return packing.pack_documents(read_texts(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document's text is, learned from two thirds of the labelled ones."""
    features = quality.store_features(read_texts(spark, data_dir))
    labels = read_texts(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    fold = crc_remainder("doc_id", 3)
    scores = quality.score_quality(features, quality.fit_quality(features, labels.where(fold != 1)))
    return scores.select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, with their places."""
    candidates = secret_scan.find_candidates(read_texts(spark, data_dir))
    found = secret_scan.find_secrets(candidates, secret_scan.fit_network(candidates))
    fixed = F.filter("findings", lambda f: f["kind"] != "learned")
    return found.select(
        "doc_id",
        *(_count_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_span_list(fixed), 256).alias("base_sha256"),
        _span_list(F.col("findings")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or whose notices it contains."""
    return licenses.license_scan(read_texts(spark, data_dir))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, with their places."""
    found = personal_data.personal_data(read_texts(spark, data_dir))
    fixed = F.filter("findings", lambda f: f["kind"] != "learned")
    return found.select(
        "doc_id",
        *(_count_kind(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(_span_list(fixed), 256).alias("base_sha256"),
        _span_list(F.col("findings")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every document and of an edited copy of it, and how alike fingerprints are."""
    return simhash.edit_robustness(read_texts(spark, data_dir))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens group in every document, and how usual the linked ids are in the corpus."""
    return alignment.alignment_summary(read_texts(spark, data_dir))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, and the text restored from it."""
    restored = infill.restore_documents(infill.infill_documents(read_texts(spark, data_dir)))
    return restored.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def _count_kind(kind: str) -> F.Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def _span_list(findings: F.Column) -> F.Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
