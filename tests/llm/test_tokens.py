"""Byte-level BPE, packing and token totals against the tokenizer libraries."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daystar.llm import byte_bpe, packing, token_rollups
from daystar.llm.vocabulary import encode_to_bytes, rank_encoder, read_ranks


def test_sentencepiece_model_encodes_like_the_ranks(vocabularies):
    path = f"{vocabularies}/byte_bpe_multi_50k.tiktoken"
    codec, encoder = byte_bpe.ByteBpe(read_ranks(path)), rank_encoder(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"])))
    def same(text):
        ids = codec.encode(text)
        assert ids == encode_to_bytes(encoder, text)
        assert codec.decode(ids) == text.encode()

    same()


def test_encoding_odd_documents(odd_docs, no_docs, vocabularies):
    path = f"{vocabularies}/byte_bpe_multi_50k.tiktoken"
    texts = [r["text"] or "" for r in odd_docs.collect()]
    assert sorted(bytes(r["decoded"]) for r in byte_bpe.encode_documents(odd_docs, path).collect()) == sorted(
        t.encode() for t in texts)
    assert byte_bpe.encode_documents(no_docs, path).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs, vocabularies):
    from tokenizers import Tokenizer

    path = f"{vocabularies}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = odd_docs.where("doc_id <> 6")  # repeated rows are packed twice
    pieces = packing.pack_documents(docs, path, end_id=1, longest=64).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for doc in docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == doc["doc_id"]), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["tokens"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert all(p["length"] in (1, 2, 4, 8, 16, 32, 64) and p["doc_tokens"] == len(ids) for p in own)
    assert packing.pack_documents(no_docs, path, 1).count() == 0


def test_buckets_hold_sequences_of_one_length(spark, odd_docs, scratch, vocabularies):
    packed = packing.pack_documents(odd_docs, f"{vocabularies}/byte_bpe_50k.json", end_id=1)
    packing.write_buckets(packed, f"{scratch}/buckets")
    stored = spark.read.parquet(f"{scratch}/buckets")
    assert stored.where("bucket <> length").isEmpty() and stored.count() == packed.count()


def test_binary_pieces():
    assert packing.binary_pieces(1100, 2048) == [1024, 64, 8, 4]
    assert packing.binary_pieces(4097, 2048) == [2048, 2048, 1]
    with pytest.raises(ValueError):
        packing.pack_documents(None, "", 1, longest=1000)


def test_token_totals_follow_changes_and_repeated_commits(spark, odd_docs, scratch, vocabularies):
    counted = token_rollups.count_tokens(odd_docs, f"{vocabularies}/byte_bpe_50k.tiktoken", "v1").cache()
    ledger = token_rollups.TokenLedger(f"{scratch}/ledger")
    gone, english = counted.where("doc_id = 1"), counted.where("lang = 'en' and doc_id = 2")
    ledger.commit("day-1", token_rollups.signed(counted, 1))
    for _ in range(2):  # a batch that is committed again counts once
        ledger.commit("day-2", token_rollups.signed(gone, -1), token_rollups.revised(
            english, english.selectExpr("doc_id", "source", "lang", "'v2' tokenizer_version", "tokens + 1 tokens", "characters")))
    totals = {(r["lang"], r["tokenizer_version"]): tuple(r)[3:] for r in ledger.totals(spark).collect()}
    left = counted.where("lang = 'en' and (doc_id not in (1, 2) or doc_id is null)").selectExpr(
        "count(*)", "sum(tokens)", "sum(characters)").first()
    two = english.first()
    assert totals["en", "v1"] == tuple(left)
    assert totals["en", "v2"] == (1, two["tokens"] + 1, two["characters"])
    assert (None, "v1") in totals
