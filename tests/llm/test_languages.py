"""Language identification: accuracy on documents that the model has not seen, and odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from lotledger.llm import languages


def test_held_out_accuracy(spark):
    source_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    truth = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "lang")
    rows = languages.language_report(spark, source_dir).join(truth, "doc_id").filter("held_out and lang is not null")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_odd_texts_and_equal_scores_for_equal_texts(documents):
    train = documents(["the cat and the dog"] * 5 + ["der Hund und die Katze"] * 5 + [None, "x"], lang=["en"] * 5 + ["de"] * 5 + ["en", None])
    model = languages.train_languages(train)
    assert model.languages == ["de", "en"]
    texts = [None, "", " \n", "123 !!", "and the dog", "und die", "And The Dog", "and the dog", "é", "and the " * 40_000]
    rows = {r["doc_id"]: r for r in languages.identify_languages(documents(texts), model).collect()}
    assert [rows[i]["lang_pred"] for i in range(4)] == ["und"] * 4 and rows[0]["score"] == 0
    assert [rows[i]["lang_pred"] for i in (4, 5, 6, 7, 9)] == ["en", "de", "en", "en", "en"]
    assert rows[4]["score"] == rows[6]["score"] == rows[7]["score"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_counts_match_a_plain_count(documents):
    texts = ["abcab", "", "a", "ab", "abcabc"]
    counted = documents(texts, lang=["en"] * 5).select("lang", "text").mapInArrow(languages._count, "lang string, bucket int, n long")
    totals = {r["bucket"]: r["n"] for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    assert totals.pop(languages.BUCKETS) == len(texts)
    assert sum(totals.values()) == sum(max(0, len(t) - n + 1) for t in texts for n in languages.LENGTHS)


def test_long_texts_score_the_same_in_pieces(documents, monkeypatch):
    model = languages.train_languages(documents(["the cat sat on the mat", "le chat est sur la table"], lang=["en", "fr"]))
    text = "the chat est on la mat " * 900
    whole = languages.identify_languages(documents([text, "le"]), model).orderBy("doc_id").collect()
    monkeypatch.setattr(languages, "_CELLS_PER_STEP", 2)
    assert np.allclose([r["score"] for r in whole], [r["score"] for r in languages.identify_languages(documents([text, "le"]), model).orderBy("doc_id").collect()])


def test_nothing_to_learn_from(documents):
    model = languages.train_languages(documents(["a", None], lang=[None, "en"]))
    assert [r["lang_pred"] for r in languages.identify_languages(documents(["abc"]), model).collect()] == ["und"]
    assert languages.identify_languages(documents([]), model).count() == 0
