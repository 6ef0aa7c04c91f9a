"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the stage before has kept,
and the folder of the input tables, and returns a table.  ``run`` applies them
in order and stores each result in the shared folder.

Null texts count as empty and have no language, so they go with the first
stage.  Of equal texts the document with the largest id stays, of near copies
the one with the smallest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daystar.llm import exact_dedup, language_id, packing, pseudonyms, simhash
from daystar.llm.queries import END_ID, EXAMPLE_KEY
from daystar.session import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one recognisable language; drop those without letters
    and those between two languages."""
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    # In one column, the documents' own columns cannot clash with the verdict's.
    judged = language_id.identify(docs, language_id.fit(labelled), [F.struct(*docs.columns).alias("doc")])
    return judged.where("lang_pred <> 'und' and not ambiguous").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms, under the key in ``PSEUDONYM_KEY``.

    Without that environment variable a published example key is used: whoever has it can turn pseudonyms back.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or EXAMPLE_KEY
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    done = pseudonyms.pseudonymise(docs.select(others, "text"), key)
    return done.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into power-of-two training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
