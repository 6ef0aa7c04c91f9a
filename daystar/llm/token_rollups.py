"""Token totals kept up to date by signed changes.

A ledger folder holds one folder per committed batch, with the batch's changes
already summed by source, language and tokenizer version.  Totals are the sums
over all batches: documents that come in count up, documents that go count
down, a revised count does both.  So totals never need the corpus again.

A batch is written to a folder of its own name in one commit.  Committing the
same name again replaces the same rows: a repeated or half-finished job cannot
count twice.  Null sources, languages and versions are groups of their own.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts
from daystar.llm.vocabulary import rank_encoder

GROUP = ("source", "lang", "tokenizer_version")
TOTALS = ("documents", "tokens", "characters")


def count_tokens(docs: DataFrame, vocabulary: str, version: str, id_column: str = "doc_id") -> DataFrame:
    """Count the tokens of every whole text (null: none), one row per input row.

    ``vocabulary`` is a byte-level vocabulary file at the same path on every
    worker.  Returns the id column, ``source``, ``lang``, ``tokenizer_version``,
    ``tokens`` and ``characters``.
    """

    def make():
        encoder = rank_encoder(vocabulary)

        def work(part: pa.RecordBatch) -> dict:
            texts = [t or "" for t in part.column("text").to_pylist()]
            return {"doc": part.column("doc"), "tokens": [len(encoder.encode_ordinary(t)) for t in texts],
                    "characters": [len(t) for t in texts]}

        return work

    picked = docs.select(F.struct(F.col(id_column).alias("id"), F.col("source").cast("string").alias("source"),
                                  F.col("lang").cast("string").alias("lang")).alias("doc"), "text")
    kind = picked.schema["doc"].dataType.simpleString()
    counted = map_texts(picked, make, f"doc {kind}, tokens bigint, characters bigint")
    return counted.select(F.col("doc.id").alias(id_column), "doc.source", "doc.lang",
                          F.lit(version).alias("tokenizer_version"), "tokens", "characters")


def signed(counted: DataFrame, sign: int) -> DataFrame:
    """Changes of ``counted`` documents that come in (``sign`` 1) or go (-1)."""
    return counted.select(*GROUP, F.lit(sign).cast("long").alias("documents"),
                          *((sign * F.col(c)).alias(c) for c in TOTALS[1:]))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the ``old`` counts of documents by ``new`` ones."""
    return signed(old, -1).unionByName(signed(new, 1))


class TokenLedger:
    """Totals of a corpus under ``path``, a folder that all workers share."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def commit(self, batch: str, *changes: DataFrame) -> None:
        """Add a batch of signed changes; committing ``batch`` again changes nothing.

        Changes are summed before they are shuffled, so a source that holds
        most of the corpus costs one row per task.
        """
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError("a batch name has letters, digits, hyphens and underscores only")
        rows = reduce(DataFrame.unionByName, changes)
        sums = rows.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in TOTALS))
        sums.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def totals(self, spark) -> DataFrame:
        """Current totals by source, language and tokenizer version.  Groups that
        have lost all documents are left out."""
        rows = spark.read.parquet(self.path)
        return rows.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in TOTALS)).where("documents <> 0")
