from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import language, quality, queries
from tests.llm.rows import ODD_ROWS, table


def test_languages_of_held_out_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    predicted = queries.document_languages(spark, data)
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    rows = predicted.join(truth, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)


def test_languages_of_odd_rows(spark):
    labelled = table(spark, [(i, "the cat and the dog " * 3) for i in range(20)])
    french = table(spark, [(50 + i, "le chat et le chien " * 3) for i in range(10)]).withColumn("lang", F.lit("fr"))
    model = language.fit_languages(labelled.union(french).union(table(spark, ODD_ROWS)))
    got = {r.doc_id: r for r in language.predict_languages(table(spark, [*ODD_ROWS, (60, "le chien")]), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 8)] == ["und"] * 4
    assert got[60].lang_pred == "fr"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.fit_languages(table(spark, []))
    assert {r.lang_pred for r in language.predict_languages(table(spark, ODD_ROWS), nothing).collect()} == {"und"}


def test_a_language_with_few_documents_is_learned_beside_a_large_one(spark):
    english = table(spark, [(i, "the cat and the dog " * 3) for i in range(2000)])
    french = table(spark, [(5000 + i, "le chat et le chien " * 3) for i in range(10)]).withColumn("lang", F.lit("fr"))
    model = language.fit_languages(english.union(french), max_documents=20)
    got = language.predict_languages(table(spark, [(1, "le chien"), (2, "the dog")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "fr", 2: "en"}


def test_a_language_with_a_single_short_text_is_learned(spark):
    english = table(spark, [(i, "the cat and the dog " * 3) for i in range(500)])
    french = table(spark, [(5000, "le chat et le chien")]).withColumn("lang", F.lit("fr"))
    model = language.fit_languages(english.union(french))
    got = language.predict_languages(table(spark, [(1, "le chien"), (2, "the dog")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "fr", 2: "en"}


def test_filter_bits_are_those_of_the_typical_ngrams(spark):
    grams = [(gram * 7919 % (1 << 32), number) for gram in range(500) for number in (gram % 3, 9)]
    planes = language._planes(spark.createDataFrame(grams, "gram long, number long"), 10)
    expected = [np.zeros(1 << language.SLOT_BITS, np.uint8) for _ in range(2)]
    for gram, number in grams:
        for k in range(language.SLOTS_PER_GRAM):
            expected[number // 8][language._slot(np.array([gram], np.uint32), k)[0]] |= 1 << number % 8
    assert all((a == b).all() for a, b in zip(planes, expected, strict=True))


def test_documents_with_letters_stay_when_no_language_was_learned(spark):
    docs = table(spark, ODD_ROWS).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [4, 4, 7, 9, 10, 11]


def test_quality_of_held_out_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{data}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    rows = queries.document_quality(spark, data).where("held_out").join(truth, "doc_id").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) >= 0.95 * len(own)


def test_quality_of_odd_rows(spark):
    features = quality.store_features(table(spark, ODD_ROWS))
    for labels, expected in (([], 0.5), ([(4, 1), (2, 1), (4, 7)], 1.0), ([(8, 0), (None, 1)], 0.0)):
        known = spark.createDataFrame(labels, "doc_id long, label int")
        scores = quality.score_quality(features, quality.fit_quality(features, known)).collect()
        assert [r.score for r in scores] == [expected] * len(ODD_ROWS)


def test_pipeline_keeps_one_clean_document_of_each_group(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    repeated = docs.union(docs.limit(3)).unionByName(
        spark.createDataFrame([(-1, "?!", None, None, 2), (-2, None, None, None, 0)], docs.schema)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        repeated = stage(spark, repeated, data)
        assert repeated.columns == docs.columns, name
    ids = [r.doc_id for r in repeated.collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 0
    assert 0.8 * docs.count() < len(ids) < docs.count()
