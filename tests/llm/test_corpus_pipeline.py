"""The stages from raw documents to a training set."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_only_texts_in_a_known_language_pass(spark):
    source_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(5)
    foreign = [
        "Все люди рождаются свободными и равными в своём достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)),  # made up for the test
    ]
    first = 10**9
    more = spark.createDataFrame([(first + i, text, None) for i, text in enumerate(foreign)], docs.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs.union(more), source_dir).select("doc_id").collect()}
    assert not {i for i in kept if i >= first}
    assert len(kept) >= 0.99 * docs.count()


def test_repeated_rows_and_rows_without_an_id(spark, tmp_path):
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sel", "tom", "vin", "wep", "zor")]
    text = lambda seed: " ".join(random.Random(seed).choices(words, k=60))
    leak = text(100)
    rows = [(i, text(i)) for i in range(1, 6)]
    rows += [(1, text(1)), (None, text(6)), (None, text(6)), (None, text(7)), (8, text(8)), (8, text(9)), (None, leak), (None, None), (10, None), (11, text(2))]
    docs = spark.createDataFrame([(i, t, "en", None if i == 3 else "web") for i, t in rows], "doc_id long, text string, lang string, source string").repartition(3)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lambda df: sorted(r["text"] for r in df.collect() if r["text"])
    whole = sorted(text(i) for i in range(1, 10))

    stages = dict(corpus_pipeline.STAGES)
    known = stages["language identification"](spark, docs, str(tmp_path))
    assert len(left(known)) >= len(rows) - 4 and known.filter("doc_id is null").count() >= 3
    for name in ("exact deduplication", "near deduplication"):
        once = stages[name](spark, docs, str(tmp_path))
        assert left(once) == sorted([*whole, leak]) and once.columns == docs.columns
    clean = stages["benchmark decontamination"](spark, once, str(tmp_path))
    assert left(clean) == whole
    mixed = stages["source mixing"](spark, clean, str(tmp_path))
    keys = {r["document_key"] for r in corpus_pipeline.keyed(clean.filter("text is not null")).collect()}
    assert {r["doc_id"] for r in mixed.collect()} <= keys and None not in keys and len(keys) == len(whole)


def test_documents_without_labels_pass_the_language_stage(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 3
    # One document is labelled with a language that no text is taken for.
    text = "the same few words again and again " * 5
    docs = spark.createDataFrame([(i, text, "en") for i in range(9)] + [(9, text, "fr"), (10, text, None)], docs.schema)
    assert corpus_pipeline.known_language(spark, docs, "").count() == 11


def test_a_run_over_empty_long_and_repeated_texts(spark, tmp_path):
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sel", "tom", "vin", "wep", "zor")]
    text = lambda seed, n=60: " ".join(random.Random(seed).choices(words, k=n))
    schema = "doc_id long, text string, lang string, source string"
    rows = [(i, text(i), "en", "web") for i in range(6)] + [(6, text(0), "en", "web"), (7, text(7, 40_000), "en", "books"), (8, "", "en", "web"), (9, None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    for folder in ("some", "none"):
        spark.createDataFrame([(1, text(5))], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    mixed = {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()}
    assert 7 in mixed and mixed <= {1, 2, 3, 4, 7, 0, 6} and len(mixed & {0, 6}) <= 1
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
