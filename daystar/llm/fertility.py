"""Quality rules on how a public vocabulary breaks a text up.

Prose costs few tokens for its length, needs no single bytes and uses many
different tokens.  Markup, symbol noise, unknown scripts and endless repeats
do not.  Every text is measured with a sentencepiece vocabulary: characters
per token, the share of byte-fallback tokens, and the entropy of its tokens.
Each language has a band for each measure, wide around the middle half of its
own texts; a text outside any band is rejected.  Characters are letters and
digits here, so that a text pays for tokens which carry none.

Plain checks come first: a text with fewer than ten words, or with over a
fifth of its words in repeated five-word windows, fails whatever its tokens.
Null texts count as empty and fail; a null language is a language of its own.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts
from daystar.session import known_size, new_run_folder

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")

# A band reaches so many times the spread of the middle half beyond it, and at
# least so far in each measure, so that uniform corpora don't reject slight oddities.
BAND_WIDTH = 4.0
LEAST_REACH = {"chars_per_token": 0.25, "fallback_share": 0.02, "token_entropy": 0.5}

# Measures of short texts scatter: below so many tokens, bands widen with the
# root of what is missing.
SETTLED_TOKENS = 300

WINDOW = 5
MOST_REPEATED_PERCENT = 20
LEAST_WORDS = 10

# Words a worker remembers before it starts afresh.
REMEMBERED = 400_000

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_LETTERS = re.compile(r"[^\W_]")
_BLANKS = " \t\n\x0b\x0c\r"


class WordPieces:
    """What a vocabulary makes of single words, remembered by word."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self._model.get_piece_size()
        self._opens = np.array([self._model.id_to_piece(i).startswith("▁") for i in range(size)])
        self._is_byte = np.array([self._model.is_byte(i) for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self._index: dict[bytes, int] = {}
        self.ids: list[bytes] = []
        self.figures = np.zeros((1024, 5), np.int64)  # pieces, byte pieces, characters, symbols, letters

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and where each word starts: one call,
        cut where a piece opens a word."""
        ids = np.array(self._model.encode(" ".join(words)), np.int64)
        starts = np.flatnonzero(self._opens[ids])
        if len(starts) == len(words) and starts[0] == 0:
            return ids, starts
        each = [self._model.encode(word) for word in words]  # some word holds an opening mark
        return np.concatenate(each).astype(np.int64), np.cumsum([0, *map(len, each[:-1])])

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        ids, starts = self._cut(texts)
        ends, raw = np.append(starts[1:], len(ids)), ids.astype("<u4").tobytes()
        first = len(self.ids)
        self._index.update(zip(words, range(first, first + len(words))))
        self.ids += [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
        self.figures[first:first + len(words)] = np.column_stack([
            ends - starts, np.add.reduceat(self._is_byte[ids].astype(np.int64), starts), [len(t) for t in texts],
            [len(_SYMBOLS.findall(t)) for t in texts], [len(t) if t.isalnum() else len(_LETTERS.findall(t)) for t in texts]])

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Places of the words in ``ids`` and ``figures``."""
        try:
            return np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        except KeyError:
            pass
        distinct = set(words)
        if len(self._index) + len(distinct) > REMEMBERED:
            self.forget()
        new = [w for w in distinct if w not in self._index]
        while len(self.figures) < len(self._index) + len(new):
            self.figures = np.concatenate([self.figures, np.zeros_like(self.figures)])
        for part in range(0, len(new), 4096):
            self._learn(new[part:part + 4096])
        return np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def word_pieces(path: str) -> WordPieces:
    """The worker's ``WordPieces``, kept with its memory for later tasks."""
    return WordPieces(path)


def repeated_words(places: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window found twice or more in one text."""
    count = len(places) - window + 1
    if count < 2:
        return 0
    # Windows grow by a word at a time; only those that still have an equal go on.
    starts, number, words = np.arange(count), places[:count], int(places.max()) + 1
    for more in range(1, window):
        key = number * words + places[starts + more]
        ordered = np.sort(key)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        number = np.searchsorted(twice, key)
        again = twice[np.minimum(number, len(twice) - 1)] == key
        starts, number = starts[again], number[again]
    covered = np.zeros(len(places), bool)
    for step in range(window):
        covered[starts + step] = True
    return int(covered.sum())


def measure(docs: DataFrame, vocabulary: str, group: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """The measures of every whole text, one row per input row.

    ``vocabulary`` is a sentencepiece model file at the same path on every
    worker.  Words are maximal runs without ASCII blanks, each encoded alone.
    Returns the id column, the group column as ``band``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_tokens`` and the three measures (null for a text without words).
    Entropy is in bits.
    """

    def make():
        pieces = word_pieces(vocabulary)

        def figures(text: str) -> tuple:
            words = text.encode("utf-8", "surrogatepass").split()
            if not words:
                return 0, 0, 0, 0, 0, 0, None, None, None
            places = pieces.look_up(words)
            tokens, in_bytes, chars, symbols, letters = pieces.figures[places].sum(0).tolist()
            lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
            ids = np.frombuffer(b"".join(map(pieces.ids.__getitem__, places.tolist())), "<u4")
            counts = np.unique(ids, return_counts=True)[1]
            entropy = float(np.log2(tokens) - (counts * np.log2(counts)).sum() / tokens)
            return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(places), tokens,
                    letters / tokens, in_bytes / tokens, entropy)

        def work(part: pa.RecordBatch) -> dict:
            rows = [figures(text or "") for text in part.column("text").to_pylist()]
            return dict(zip(names, zip(*rows))) | {"id": part.column("id"), "band": part.column("band")}

        return work

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", *MEASURES)
    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.col(group).cast("string").alias("band"), F.col("text"))
    schema = f"id {kind}, band string, " + ", ".join(f"{n} {'double' if n in MEASURES else 'bigint'}" for n in names)
    return map_texts(picked, make, schema).withColumnRenamed("id", id_column)


def judge(docs: DataFrame, vocabulary: str, group: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """Measure every text, set the bands of each group from all of its texts, and judge.

    Returns the columns of ``measure`` with ``base_failed`` and ``kept``, one
    row per input row.  Measures are stored in the shared folder first, so the
    bands cost no second reading of the texts.
    """
    spark = docs.sparkSession
    folder = f"{new_run_folder(spark, 'fertility')}/measures"
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measure(docs, vocabulary, group, id_column).withColumn("base_failed", failed).write.parquet(folder)
    measured = spark.read.parquet(folder).withColumn("band", F.coalesce("band", F.lit("")))
    quartiles = measured.where("not base_failed").groupBy("band").agg(
        *(F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_band") for m in MEASURES))
    # One row a language: stored, so that Spark sees that they are few and sends them to every task.
    quartiles = known_size(quartiles, "fertility-bands")
    outside = F.lit(False)
    widening = F.sqrt(F.greatest(F.lit(1.0), SETTLED_TOKENS / F.greatest("n_tokens", F.lit(1))))
    for name in MEASURES:
        low, high = F.col(f"{name}_band")[0], F.col(f"{name}_band")[1]
        reach = F.greatest(BAND_WIDTH * (high - low), F.lit(LEAST_REACH[name])) * widening
        outside = outside | (F.col(name) < low - reach) | (F.col(name) > high + reach)
    judged = measured.join(quartiles, "band", "left")
    return judged.select(*measured.columns, F.coalesce(~F.col("base_failed") & ~outside, F.lit(False)).alias("kept"))
