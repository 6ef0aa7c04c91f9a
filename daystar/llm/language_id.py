"""Language identification with error-correcting output codes.

Every language has a codeword; one binary classifier per bit weighs hashed
letter n-grams (three UTF-8 bytes of the lower-cased text) for or against the
bit.  Decoding takes the language whose codeword loses least against all bits,
each weighted by how sure its classifier is, so single wrong bits are outvoted.
A text whose best two languages are close is flagged as ambiguous; of equally
near ones the first by name is given.  Repeated rows are judged each on its own.

A null text, or one without any letter, is ``und`` with score 0 and not
ambiguous.  With no labelled text at all, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts, text_slices

UNKNOWN = "und"

# About so many labelled texts of each language are read to fit the model.
TEXTS_PER_LANGUAGE = 500

# A text is ambiguous when its score (the share of the best language) is lower.
AMBIGUOUS_BELOW = 0.6

_HASHED = 1 << 16  # n-grams share this many weights
_CHUNK = 1 << 20  # bytes scored at once

# Lower-cased text keeps a-z and all bytes of other letters; the rest is blank.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_BLANK = 0x202020


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in a row, and where each text starts."""
    padded = [b" " + t.lower().encode("utf-8", "surrogatepass").translate(_LETTERS) + b"  " for t in texts]
    raw = np.frombuffer(b"".join(padded) + b"  ", np.uint8).astype(np.uint32)
    code = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return _place(code), np.cumsum([0, *(len(p) for p in padded[:-1])])


def _place(code: np.ndarray) -> np.ndarray:
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def codebook(languages: int) -> np.ndarray:
    """A row of bits for each language, far apart in Hamming distance.

    Up to five languages get every way to split them; more get the best of
    many random codes, drawn from a fixed seed.
    """
    if languages < 2:
        return np.ones((languages, 1), bool)
    if languages <= 5:
        splits = np.arange(1, 1 << languages - 1)
        return np.array([(splits >> row & 1).astype(bool) for row in range(languages - 1)] + [np.zeros(len(splits), bool)])
    random, bits = np.random.default_rng(1), 8 * int(np.ceil(np.log2(languages)))
    best, apart = None, -1
    for _ in range(200):
        book = random.random((languages, bits)) < 0.5
        least = min((book[i] ^ book[i + 1:]).sum(1).min() for i in range(languages - 1))
        if least > apart and (book.any(0) & ~book.all(0)).all() or best is None:
            best, apart = book, least
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords and the n-gram weights of each bit's classifier."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the index of the nearest codeword and its share, 0 to 1."""
        grams, starts = _grams(texts)
        votes = np.add.reduceat(self.weights[grams], starts, axis=0)
        sizes = np.diff(np.append(starts, len(grams)))
        votes = votes / np.sqrt(sizes)[:, None]
        agree = np.where(self.codes[None], votes[:, None], -votes[:, None])
        loss = np.logaddexp(0, -agree).sum(2)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), 1 / share.sum(1)


def fit(labelled: DataFrame, key: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the classifiers on a bounded sample of ``labelled`` (``text``, ``lang``).

    The sample holds about ``texts_per_language`` whole texts of each language,
    chosen by a hash of ``key``.  Workers count their n-grams; the session's
    driver gets at most 65,536 counts for each language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    codes = codebook(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((_HASHED, 1), np.float32))
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, texts_per_language / sizes[name])))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30)) < shares[F.col("lang")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    counts = np.bincount(_grams([text])[0], minlength=_HASHED)
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                              "gram": seen.astype(np.int32), "n": counts[seen].astype(np.int64)})

    found = labelled.where(drawn).select("text", "lang").mapInArrow(count, "lang string, gram int, n bigint")
    found = found.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), _HASHED), 0.5)
    counts[np.searchsorted(languages, found["lang"].to_numpy(str)), found["gram"]] += found["n"]
    blank = int(_place(np.array([_BLANK], np.uint32))[0])
    counts[:, blank] = 0.5
    rates = counts / counts.sum(1, keepdims=True)
    weights = np.zeros((_HASHED, codes.shape[1]), np.float32)
    for bit, ones in enumerate(codes.T):
        if ones.any() and not ones.all():
            weights[:, bit] = np.log(rates[ones].mean(0) / rates[~ones].mean(0))
    weights[blank] = 0
    return LanguageModel(languages, codes, weights)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str | Column] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text, from the text alone.

    Returns one row per input row: the columns in ``keep``, then ``lang_pred``,
    ``score`` (0 to 1) and ``ambiguous``.  The model's size is fixed by the
    number of languages; it travels by broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*keep)

    def make():
        known = shared.value

        def work(part: pa.RecordBatch) -> dict:
            texts = part.column("text").to_pylist()
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if t and known.languages and any(map(str.isalpha, t))]
            start = 0
            while start < len(rows):
                stop, held = start, 0
                while stop < len(rows) and (not held or held + len(texts[rows[stop]]) <= _CHUNK):
                    held += len(texts[rows[stop]])
                    stop += 1
                best, share = known.predict([texts[i] for i in rows[start:stop]])
                for i, language, value in zip(rows[start:stop], best.tolist(), share.tolist()):
                    langs[i], scores[i] = known.languages[language], value
                start = stop
            ambiguous = [lang != UNKNOWN and score < AMBIGUOUS_BELOW for lang, score in zip(langs, scores.tolist())]
            return {"kept": part.column("kept"), "lang_pred": langs, "score": scores, "ambiguous": ambiguous}

        return work

    nested = docs.select(F.struct(*keep).alias("kept"), F.col("text"))
    out = map_texts(nested, make, f"kept {kept.schema.simpleString()}, lang_pred string, score double, ambiguous boolean")
    return out.select("kept.*", "lang_pred", "score", "ambiguous")
