"""The operators applied to the tables of a folder, one function per query.

Each takes the session and a folder with ``documents.parquet`` and returns one
row per document unless it says otherwise.  Vocabulary files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daystar.llm import (
    byte_bpe, decontamination, exact_dedup, fertility, language_id, lexical_search, packing, pseudonyms, simhash, token_rollups,
)
from daystar.session import new_run_folder

# Key of the pseudonyms in this module's query.  A production run takes its own
# from a secret store and passes it to ``pseudonyms.pseudonymise``.
EXAMPLE_KEY = b"example key"

END_ID = 1


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Plain word checks and tokeniser fertility of every document, with a verdict."""
    return fertility.judge(_documents(spark, folder), _vocabulary("piece_bpe_32k.model")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", *fertility.MEASURES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into power-of-two training sequences, one row per piece."""
    packed = packing.pack_documents(_documents(spark, folder), _vocabulary("byte_bpe_50k.json"), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_groups(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a quarter of them held out of training."""
    docs = _documents(spark, folder).withColumn("held_out", _fold(4) == 2)
    model = language_id.fit(docs.where("not held_out"))
    return language_id.identify(docs, model, ["doc_id", "held_out"])


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    encoded = byte_bpe.encode_documents(_documents(spark, folder), _vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def live_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals by source, language and tokenizer version after exact copies have gone.

    All documents come in as one batch; the copies that exact de-duplication
    drops leave as a second one.  Then the documents that stay and are not
    English are counted anew with a vocabulary for many languages.  The first
    batch is committed again at the end, as after a job that was restarted.
    """
    docs, run = _documents(spark, folder), new_run_folder(spark, "token-totals")

    def counted_with(docs: DataFrame, vocabulary: str) -> DataFrame:
        counts = token_rollups.count_tokens(docs, _vocabulary(f"{vocabulary}.tiktoken"), vocabulary)
        counts.write.parquet(f"{run}/{vocabulary}")
        return spark.read.parquet(f"{run}/{vocabulary}")

    counted = counted_with(docs, "byte_bpe_50k")
    exact_dedup.mark_copies(docs).where("not kept").select("doc_id").write.parquet(f"{run}/dropped")
    dropped = spark.read.parquet(f"{run}/dropped")
    ledger = token_rollups.TokenLedger(f"{run}/ledger")
    ledger.commit("arrivals", token_rollups.signed(counted, 1))
    ledger.commit("copies-dropped", token_rollups.signed(counted.join(dropped, "doc_id", "left_semi"), -1))
    foreign = ~F.col("lang").eqNullSafe("en")
    recounted = counted_with(docs.where(foreign), "byte_bpe_multi_50k")
    ledger.commit("other-languages-recounted", token_rollups.revised(
        *(counts.join(dropped, "doc_id", "left_anti") for counts in (counted.where(foreign), recounted))))
    ledger.commit("arrivals", token_rollups.signed(counted, 1))
    return ledger.totals(spark)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its equal texts."""
    return exact_dedup.mark_copies(_documents(spark, folder))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymise(_documents(spark, folder), EXAMPLE_KEY)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in every document: how many words, and of which items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_matches(_documents(spark, folder), items)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", decontamination.matched_words("spans").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best, to review what could leak or teach it."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return lexical_search.rank_documents(_documents(spark, folder), items)
