"""Packing by powers of two: no sequence crosses documents, and none needs padding.

A document of n tokens is cut into pieces whose lengths are the powers of two
in n (n = 1100 gives 1024 + 64 + 8 + 4), with as many pieces of the longest
length as fit.  Each piece is a training sequence of its own; sequences of one
length form a bucket, from which batches of equal shape are drawn.

Null texts count as empty: their document is the end token alone, one piece of
length 1.  Repeated rows are packed again, each in sequences of its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts
from daystar.llm.vocabulary import encode_to_bytes, rank_encoder


def binary_pieces(length: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``length``, longest first."""
    whole, rest = divmod(length, longest)
    return [longest] * whole + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 2048,
                   id_column: str = "doc_id") -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut it into power-of-two pieces.

    ``vocabulary`` is a byte-level vocabulary file at the same path on every
    worker; ``longest`` must be a power of two.  Returns one row per piece:
    the id column, ``start`` (tokens of the document before it), ``length``
    (also the name of its bucket), ``tokens`` (binary, little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id`` (unique) and ``offset`` (0:
    a piece fills its sequence).  The work is one pass without a shuffle, so
    no source, length or document can overload a task.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("the longest sequence must be a power of two")
    end = end_id.to_bytes(4, "little")

    def make():
        encoder = rank_encoder(vocabulary)

        def work(part: pa.RecordBatch) -> dict:
            rows, starts, lengths, tokens, totals = [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                ids = encode_to_bytes(encoder, text or "") + end
                start = 0
                for length in binary_pieces(len(ids) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    tokens.append(ids[4 * start:4 * (start + length)])
                    totals.append(len(ids) // 4)
                    start += length
            return {"id": part.column("id").take(pa.array(rows, pa.int64())), "start": starts, "length": lengths,
                    "tokens": tokens, "doc_tokens": totals}

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.col("text"))
    pieces = map_texts(picked, make, f"id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint")
    return pieces.select(F.col("id").alias(id_column), "start", "length", "tokens", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences to one folder per length, for batches of equal shape."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
