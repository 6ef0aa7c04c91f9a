"""Ranked lexical search: the documents that match each query of a large set best.

A term scores by how rare it is (its weight) and by how often a document holds
it, with diminishing returns and less in long documents (its impact).  All of
it is integer arithmetic, so equal inputs give equal scores on any cluster.

Most documents are never scored.  Each one folds its terms' impacts into a
hashed sketch, whose cells hold the largest impact that fell into them.  All
queries look up their terms in all sketches at once: the sums are upper bounds
of the scores.  Documents are then scored exactly in the order of their bounds,
until the next bound is below the last score that still ranks.  Each task hands
on its own best documents, and these are ranked together.

The texts are read twice: once to count, once to rank.  Sketches live as long
as their slice of texts and are never stored.

Terms are runs of letters, digits and non-ASCII characters, A-Z as a-z.  Null
texts have none and match nothing; neither do queries without terms.  Repeated
rows rank each on its own.  Equal scores rank by id, null ids last.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts, text_slices
from daystar.llm.query_blocks import BLOCK_BYTES, item_blocks
from daystar.llm.words import words_of

BEST = 20

# How fast repeats of a term lose worth, and how much of it depends on the
# document's length, in hundredths.
SATURATION, LENGTH_SHARE = 12, 25

# Cells of a sketch for each distinct term of its document, at least.  More
# cells give tighter bounds.
CELLS_PER_TERM = 32

# Text sketched at once, in bytes; queries and cells looked up at once.
_SLICE_BYTES = 4_000_000
_QUERIES = 500
_LOOKED_UP = 2_000_000


class Corpus:
    """What scores need to know about all documents: their number, their terms, and how many hold a term."""

    def __init__(self, documents: int, terms: int, holding: dict[bytes, int]):
        self.documents, self.terms, self.holding = documents, terms, holding

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length_norm(self, terms: int) -> int:
        """100 for a document of average length, more for longer ones."""
        return 100 - LENGTH_SHARE + LENGTH_SHARE * terms * self.documents // self.terms


def impact(times: int, norm: int) -> int:
    """What a term is worth in a document that holds it ``times`` times; grows with ``times``."""
    return 1_000_000_000 * times // (1000 * times + SATURATION * norm)


def count_corpus(docs: DataFrame, wanted: set[bytes]) -> Corpus:
    """Count documents and terms, and the documents that hold each ``wanted`` term.

    Tasks hand on sums only; the session's driver gets one row for each wanted term found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, holding = shared.value, Counter()
        documents = length = 0
        for batch in batches:
            for part in text_slices(batch):
                for text in part.column("text").to_pylist():
                    words = words_of(text or "")
                    documents += bool(words)
                    length += len(words)
                    holding.update(terms.intersection(words))
        # No term is empty: the empty one stands for all documents.
        yield pa.RecordBatch.from_pydict({"term": [b"", *holding], "docs": [documents, *holding.values()],
                                          "terms": [length, *[0] * len(holding)]},
                                         pa.schema([("term", pa.binary()), ("docs", pa.int64()), ("terms", pa.int64())]))

    sums = docs.select("text").mapInArrow(count, "term binary, docs bigint, terms bigint").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("terms").alias("terms"))
    found = {bytes(r["term"]): (r["docs"], r["terms"]) for r in sums.collect()}
    documents, terms = found.pop(b"", (0, 0))
    return Corpus(documents, terms, {term: docs for term, (docs, _) in found.items()})


class Queries:
    """Some queries, each with at least one term, and the weights of their terms."""

    def __init__(self, items: list, terms: list[dict[bytes, int]]):
        self.items, self.terms = items, terms
        self.starts = np.cumsum([0, *map(len, terms[:-1])])
        self.weights = np.array([weight for each in terms for weight in each.values()], np.int64)

    def hashes(self) -> np.ndarray:
        """This worker's hashes of all terms."""
        return np.array([hash(term) for each in self.terms for term in each], np.int64)


def weigh(block: list[tuple], corpus: Corpus) -> list[Queries]:
    """The queries of a block with terms, each with its place in the block and its id, in groups."""
    found = [((number, item), {t: n * corpus.weight(t) for t, n in Counter(words_of(text)).items()})
             for number, (item, text) in enumerate(block)]
    found = [query for query in found if query[1]]
    return [Queries(*map(list, zip(*found[i:i + _QUERIES]))) for i in range(0, len(found), _QUERIES)]


class _Slice:
    """Documents of one slice of texts, with their sketches."""

    def __init__(self, texts: list[str | None], corpus: Corpus):
        self.counts, self.norms = [], []
        for text in texts:
            words = words_of(text or "")
            self.counts.append(Counter(words))
            self.norms.append(corpus.length_norm(len(words)) if words else 1)
        sizes = np.array([len(c) for c in self.counts])
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1) * CELLS_PER_TERM)).astype(np.int64)
        self.begins, self.masks = np.cumsum(widths) - widths, widths - 1
        hashes = np.fromiter((hash(t) for c in self.counts for t in c), np.int64, sizes.sum())
        times = np.fromiter((n for c in self.counts for n in c.values()), np.int64, sizes.sum())
        own = np.repeat(np.arange(len(sizes)), sizes)
        self.cells = np.zeros(widths.sum(), np.int32)
        impacts = impact(times, np.array(self.norms)[own]).astype(np.int32)
        np.maximum.at(self.cells, self.begins[own] + (hashes & self.masks[own]), impacts)

    def bounds(self, queries: Queries, hashes: np.ndarray) -> np.ndarray:
        """An upper bound of the score of every document (row) for every query (column)."""
        out, step = [], max(1, _LOOKED_UP // len(hashes))
        for start in range(0, len(self.begins), step):
            rows = slice(start, start + step)
            cells = self.cells[self.begins[rows, None] + (hashes & self.masks[rows, None])]
            out.append(np.add.reduceat(cells * queries.weights, queries.starts, axis=1))
        return np.concatenate(out)

    def score(self, doc: int, terms: dict[bytes, int]) -> int:
        counts, norm = self.counts[doc], self.norms[doc]
        return sum(weight * impact(counts[t], norm) for t, weight in terms.items() if t in counts)


def _rank_block(docs: DataFrame, block: list[tuple], best: int, item_type: str, id_type: str) -> DataFrame:
    corpus = count_corpus(docs, {term for _, text in block for term in words_of(text)})
    shared = docs.sparkSession.sparkContext.broadcast((weigh(block, corpus), corpus))

    def make():
        groups, corpus = shared.value
        hashes = [queries.hashes() for queries in groups]
        # This task's best so far for each query: (-score, id is null, id).
        ranks = [[[] for _ in queries.terms] for queries in groups]

        def work(part: pa.RecordBatch) -> dict:
            ids, texts, found = part.column("id").to_pylist(), _Slice(part.column("text").to_pylist(), corpus), []
            for queries, hashed, ranked in zip(groups, hashes, ranks):
                bounds = texts.bounds(queries, hashed)
                for query, terms, held, bound in zip(queries.items, queries.terms, ranked, bounds.T):
                    new = []
                    hopeful = np.flatnonzero(bound >= (-held[-1][0] if len(held) == best else 1))
                    for doc in hopeful[np.argsort(-bound[hopeful], kind="stable")].tolist():
                        if len(held) == best and bound[doc] < -held[-1][0]:
                            break
                        entry = (-texts.score(doc, terms), ids[doc] is None, ids[doc] or 0)
                        if entry[0] and (len(held) < best or entry < held[-1]):
                            insort(held, entry)
                            del held[best:]
                            new.append((*query, ids[doc], entry))
                    found += [row for row in new if row[-1] <= held[-1]]
            numbers, items, docs_, entries = zip(*found) if found else ((), (), (), ())
            return {"number": numbers, "item": items, "id": docs_, "score": [-entry[0] for entry in entries]}

        return work

    schema = f"number int, item {item_type}, id {id_type}, score bigint"
    ranked = map_texts(docs, make, schema, _SLICE_BYTES)
    order = Window.partitionBy("number", "item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_column: str = "doc_id",
                   item_column: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents for each item, by descending score.

    Returns the item column, ``rank`` (from 1), the id column and ``score``;
    documents that share no term with an item are not listed for it.  Items
    travel to the workers in blocks of ``block_bytes`` of text.  The id column
    holds whole numbers.
    """
    types = [items.schema[item_column].dataType.simpleString(), docs.schema[id_column].dataType.simpleString()]
    picked = docs.select(F.col(id_column).alias("id"), F.col("text"))
    ranked = [_rank_block(picked, block, best, *types) for block in item_blocks(items, item_column, block_bytes)]
    return reduce(DataFrame.unionAll, ranked).select(
        F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
