"""The corpus pipeline end to end on a small folder of tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = docs.select("text").distinct().count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).cache()
        assert kept.columns == docs.columns, name
        docs = kept
    assert 0.9 * texts < docs.count() <= texts
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_personal_data_takes_the_key_that_is_set(spark, monkeypatch, sf0001):
    docs = spark.createDataFrame([(1, "born 1984-02-29", "en", "s")], "doc_id bigint, text string, lang string, source string")
    texts = []
    for key in ("", "one", "two"):
        monkeypatch.setenv("PSEUDONYM_KEY", key)
        texts.append(corpus_pipeline.without_personal_data(spark, docs, sf0001).first()["text"])
    assert len({*texts, "born 1984-02-29"}) == 4


def test_whole_run_packs_what_the_stages_keep(spark, sf0001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    packed = corpus_pipeline.run(spark, sf0001).groupBy("doc_id").agg(F.sum("length"), F.max("doc_tokens")).collect()
    assert all(length == tokens for _, length, tokens in packed)
    kept = [docs[doc_id] for doc_id, *_ in packed]
    assert len(kept) == len(set(kept)) and all(any(map(str.isalpha, text)) for text in kept)


def test_stages_keep_columns_named_like_their_own(spark, odd_docs, sf0001, vocabularies):
    names = ["score", "lang_pred", "ambiguous", "n_replaced", "keep_id", "group_size", "fingerprint", "component_id",
             "start", "length", "tokens"]
    docs = odd_docs.withColumns({name: F.concat(F.lit(f"{name} "), F.coalesce(F.col("doc_id"), F.lit(0))) for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[c] == f"{c} {r['doc_id'] or 0}" for r in rows for c in names), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
