"""Byte-level BPE through a sentencepiece model written straight from a vocabulary.

The vocabulary's pieces become the pieces of a BPE model: their bytes written
in a 256-character alphabet, scored by negative rank, with a normaliser that
changes nothing.  Merging the best-scored pair first is then merging the
lowest rank first, so ids equal those of the vocabulary's own encoder.
Decoding maps each id back to its bytes.

Null texts count as empty; an empty text has no ids.  Nothing is trained.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts
from daystar.llm.vocabulary import SPLIT_PATTERN, byte_alphabet, read_ranks

# Pre-tokens a worker remembers before it starts afresh.
REMEMBERED = 400_000

# Field numbers and values of the sentencepiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_UNKNOWN, _BPE = 2, 2


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: an integer, a 32-bit float or a length-delimited value."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a sentencepiece BPE model whose piece ids are the ranks.

    Ranks must run from 0 without gaps.  The unknown piece that the format
    requires takes the next id; since every byte is a piece, it never occurs.
    """
    pieces = sorted(ranks, key=ranks.get)
    if [ranks[p] for p in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without gaps")
    alphabet = byte_alphabet()
    out = [_field(_PIECES, _field(1, p.decode("latin-1").translate(alphabet).encode()) + _field(2, float(-rank)))
           for rank, p in enumerate(pieces)]
    out.append(_field(_PIECES, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN)))
    out.append(_field(_TRAINER, _field(3, _BPE)))
    out.append(_field(_NORMALIZER, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)))
    return b"".join(out)


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes, remembering frequent pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import sentencepiece

        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merge = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks)).encode
        self._ranks = ranks
        self._bytes = sorted(ranks, key=ranks.get)
        self._alphabet = byte_alphabet()
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode new pre-tokens: whole pieces by look-up, the rest by merging."""
        merged = []
        for word in words:
            rank = self._ranks.get(word.encode())
            if rank is None:
                merged.append(word)
            else:
                self._known[word] = rank.to_bytes(4, "little")
        if merged:
            # A blank is no letter of the alphabet: it comes out as the unknown
            # piece, and no merge crosses it, so one call encodes all words.
            mapped = " ".join(w.encode().decode("latin-1").translate(self._alphabet) for w in merged)
            ids = np.array([*self._merge(mapped), len(self._bytes)], "<u4")
            ends = np.flatnonzero(ids == len(self._bytes)).tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(merged, ends):
                self._known[word] = raw[4 * start:4 * end]
                start = end + 1

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = self._split(text)
        try:
            return b"".join(map(self._known.__getitem__, words))
        except KeyError:
            distinct = set(words)
            if len(self._known) + len(distinct) > REMEMBERED:
                self._known = {}
            self._learn([word for word in distinct if word not in self._known])
            return b"".join(map(self._known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(pieces: tuple[bytes, ...]) -> ByteBpe:
    """The worker's codec for pieces in order of rank, kept for its later tasks."""
    return ByteBpe({piece: rank for rank, piece in enumerate(pieces)})


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """Encode every text and decode its ids again.

    ``vocabulary`` is a rank file that the session's driver can read; workers
    get it by broadcast (a vocabulary's size does not depend on the corpus).
    Returns one row per input row: the id column, ``tokens`` (binary,
    little-endian unsigned 32-bit ids) and ``decoded`` (binary).  Other
    columns are not read, whatever their names.
    """
    ranks = read_ranks(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(ranks, key=ranks.get)))

    def make():
        codec = _codec(shared.value)

        def work(part: pa.RecordBatch) -> dict:
            tokens = [codec.encode(text or "") for text in part.column("text").to_pylist()]
            return {"id": part.column("id"), "tokens": tokens, "decoded": [codec.decode(t) for t in tokens]}

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.col("text"))
    return map_texts(picked, make, f"id {kind}, tokens binary, decoded binary").withColumnRenamed("id", id_column)
