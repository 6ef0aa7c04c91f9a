"""Benchmark decontamination with suffix arrays over the training documents.

Documents are cut into shards of a few megabytes of text.  Each shard gets a
suffix array over its words, and every suffix of every benchmark item is
looked up in it by binary search: this gives all places where the item's next
``window`` words stand in a document, and the longest verbatim match with its
place.  Documents with such a place are contaminated; an item shorter than a
window must occur as a whole.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
A document word that no item holds ends every match, so the arrays order only
suffixes that could match: their first words are all words of items.

Null texts have no words: such documents are clean and such items match
nothing.  Rows are judged each on its own, repeated or not.  Items that share
an id count as one.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts
from daystar.llm.query_blocks import BLOCK_BYTES, item_blocks
from daystar.llm.words import words_of
from daystar.session import new_run_folder

WINDOW = 10

_ENDED = 0  # the number of the end of a text, and of words that no item holds


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the words that follow them, up to ``depth`` words or the end of the text.

    Sorts by two words at a time; suffixes that have found their place are left out of further steps.
    """
    padded = np.append(words, np.zeros(depth + 2, words.dtype)).astype(np.int64)
    pairs = padded[:-1] << 32 | padded[1:]
    order, live, group = starts.copy(), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for step in range(0, depth, 2):
        if not len(live):
            break
        key = pairs[order[live] + step]
        by = np.lexsort((key, group))
        order[live], key = order[live][by], key[by]
        first = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))
        alone = first & np.append(first[1:], True)
        going_on = ~alone & (key & 0xFFFFFFFF != _ENDED)
        live, group = live[going_on], np.cumsum(first)[going_on]
    return order


class ItemSuffixes:
    """All suffixes of a block of items, ready to be looked up."""

    def __init__(self, items: list[tuple], window: int):
        texts = [words_of(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.numbers = {word: n for n, word in enumerate(dict.fromkeys(chain.from_iterable(texts)), 1)}
        self.depth = max(map(len, texts), default=0)
        self.least = min((min(len(t), window) for t in texts if t), default=0)
        coded = [[*map(self.numbers.__getitem__, text), _ENDED] for text in texts]
        self.words = np.array([*chain.from_iterable(coded), *[_ENDED] * (self.depth + 1)], np.int32)
        begins = np.cumsum([0, *map(len, coded)])
        searched = [(item, start, min(len(text), window)) for item, text in enumerate(texts) if text
                    for start in range(max(1, len(text) - window + 1))]
        self.item, self.start, self.window = np.array(searched, np.int64).reshape(-1, 3).T
        self.at = begins[self.item] + self.start

    def encode(self, text: str) -> np.ndarray:
        """The numbers of a document's words, and its end."""
        words = words_of(text)
        return np.fromiter(chain(map(self.numbers.get, words, repeat(_ENDED)), [_ENDED]), np.int32, len(words) + 1)


def _common(words: np.ndarray, at: np.ndarray, items: np.ndarray, of: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``at`` on are those of ``items`` from ``of`` on, up to ``most``."""
    length, live = np.zeros(len(at), np.int64), np.flatnonzero(most > 0)
    while len(live):
        word = words[at[live] + length[live]]
        live = live[(word == items[of[live] + length[live]]) & (word != _ENDED)]
        length[live] += 1
        live = live[length[live] < most[live]]
    return length


def _search(words: np.ndarray, order: np.ndarray, tests: ItemSuffixes, which: np.ndarray, most: np.ndarray,
            after: bool) -> np.ndarray:
    """Binary search in the suffix array for the first ``most`` words of the item suffixes ``which``.

    Returns the place before or ``after`` the document suffixes that begin with them.
    """
    low, high, of = np.zeros(len(which), np.int64), np.full(len(which), len(order)), tests.at[which]
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        at = order[middle]
        length = _common(words, at, tests.words, of[open_], most[open_])
        same = length == most[open_]
        smaller = np.where(same, after, words[at + length] < tests.words[of[open_] + length])
        low[open_], high[open_] = np.where(smaller, middle + 1, low[open_]), np.where(smaller, high[open_], middle)
    return low


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _match_shard(texts: list[np.ndarray], tests: ItemSuffixes) -> tuple[list, list, list]:
    """Spans of matched words, items and longest matches of each text of a shard."""
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    spans, items, longest = ([[] for _ in texts] for _ in range(3))
    words = np.concatenate([*texts, np.zeros(tests.depth + 1, np.int32)])
    known_starts, known_ends = _runs(words != _ENDED)
    enough = known_ends - known_starts >= max(tests.least, 1)
    starts = [np.arange(a, b - tests.least + 1) for a, b in zip(known_starts[enough], known_ends[enough])]
    if not starts or not len(tests.at):
        return spans, items, longest
    order = suffix_array(words, np.concatenate(starts), tests.depth)

    all_ = np.arange(len(tests.at))
    low = _search(words, order, tests, all_, tests.window, False)
    high = _search(words, order, tests, all_, tests.window, True)
    found = np.flatnonzero(low < high)
    edges = np.zeros(len(words) + 1, np.int64)
    by_range = found[np.lexsort((high[found], low[found]))]
    changed = np.flatnonzero(np.diff(low[by_range], prepend=-1) | np.diff(high[by_range], prepend=-1))
    # Items that share a window share its places: each range is read once.
    for same in np.split(by_range, changed[1:]) if len(by_range) else []:
        places = order[low[same[0]]:high[same[0]]]
        edges[places] += 1
        np.subtract.at(edges, places + tests.window[same[0]], 1)
        holders = set(tests.item[same].tolist())
        for text in np.unique(np.searchsorted(ends, places, "right")).tolist():
            items[text].append(holders)
    for start, end in zip(*(e.tolist() for e in _runs(np.cumsum(edges) > 0))):
        text = int(np.searchsorted(ends, start, "right"))
        spans[text].append((start - int(begins[text]), end - int(begins[text])))

    # The longest match of a suffix is with a neighbour of its place in the array.
    whole = np.full(len(found), tests.depth)
    place = _search(words, order, tests, found, whole, False)
    sides = [order[np.clip(place - back, 0, len(order) - 1)] for back in (1, 0)]
    lengths = [_common(words, side, tests.words, tests.at[found], whole) for side in sides]
    at, length = np.where(lengths[0] >= lengths[1], sides, sides[::-1])[0], np.maximum(*lengths)
    item, start = tests.item[found], tests.start[found]
    # A suffix whose match goes on from the suffix before it tells nothing new.
    goes_on = (np.diff(item, prepend=-1) == 0) & (np.diff(start, prepend=-1) == 1) & (np.diff(length, prepend=0) == -1)
    for i in np.flatnonzero(~goes_on).tolist():
        text = int(np.searchsorted(ends, at[i], "right"))
        longest[text].append((int(item[i]), int(start[i]), int(at[i] - begins[text]), int(length[i])))
    return spans, items, longest


def _search_block(rows: DataFrame, block: list[tuple], window: int, id_type: str) -> DataFrame:
    tests = rows.sparkSession.sparkContext.broadcast(ItemSuffixes(block, window))

    def make():
        suffixes = tests.value

        def work(part: pa.RecordBatch) -> dict:
            texts = [suffixes.encode(text or "") for text in part.column("text").to_pylist()]
            spans, items, longest = _match_shard(texts, suffixes)
            ids = suffixes.ids
            return {"kept": part.column("kept"), "n_words": [len(t) - 1 for t in texts],
                    "spans": [[{"start": a, "end": b} for a, b in found] for found in spans],
                    "items": [[ids[i] for i in sorted(set().union(*found))] for found in items],
                    "longest": [[{"item": ids[i], "item_start": s, "start": at, "length": n} for i, s, at, n in found]
                                for found in longest]}

        return work

    return map_texts(rows, make, (
        f"kept {rows.schema['kept'].dataType.simpleString()}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, "
        f"items array<{id_type}>, longest array<struct<item:{id_type},item_start:bigint,start:bigint,length:bigint>>"))


def find_matches(docs: DataFrame, items: DataFrame, keep: list[str | Column] = ("doc_id",), window: int = WINDOW,
                 id_column: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All verbatim matches of ``window`` words or more between documents and items.

    Returns one row per document: the columns in ``keep``, ``n_words``,
    ``spans`` (first matched word and the one after the last, from 0),
    ``items`` (ids of the items found) and ``longest``: for suffixes of items,
    the longest match in the document's shard where it lies in this document
    (item, its word, the document's word, number of words).

    Items travel to the workers in blocks of ``block_bytes`` of text.  Beyond
    one block the documents are stored once with row numbers and searched
    block after block.
    """
    spark, id_type = docs.sparkSession, items.schema[id_column].dataType.simpleString()
    rows = docs.select(F.struct(*keep).alias("kept"), F.col("text"))
    blocks = item_blocks(items, id_column, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = _search_block(rows, first, window, id_type)
    else:
        folder = new_run_folder(spark, "decontamination")
        numbered = F.struct(F.monotonically_increasing_id().alias("row"), F.col("kept").alias("columns"))
        rows.select(numbered.alias("kept"), "text").write.parquet(f"{folder}/documents")
        rows = spark.read.parquet(f"{folder}/documents")
        for number, block in enumerate(chain([first, second], blocks)):
            _search_block(rows, block, window, id_type).write.parquet(f"{folder}/found/block={number}")
        lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "longest")]
        found = spark.read.parquet(f"{folder}/found").groupBy("kept.row").agg(
            F.any_value("kept.columns").alias("kept"), F.max("n_words").alias("n_words"), *lists)
    return found.select("kept.*", "n_words", "spans", F.array_distinct("items").alias("items"), "longest")


def matched_words(spans: Column | str) -> Column:
    """The number of words in ``spans``, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(F.array_sort(spans), start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("words")),
        lambda done: done["words"])


def longest_matches(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The longest verbatim match of every item found: ``item``, ``length`` in words, and where it lies.

    ``found`` comes from ``find_matches``.  Of equally long matches the one with the largest document id is given.
    """
    match = found.select(F.col(id_column), F.explode("longest").alias("match")).select(id_column, "match.*")
    best = F.max(F.struct("length", id_column, "start", "item_start")).alias("best")
    return match.groupBy("item").agg(best).select("item", "best.*")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "item_id") -> DataFrame:
    """``docs`` without the documents that hold a window of an item, all columns kept."""
    found = find_matches(docs, items, [F.struct(*docs.columns).alias("document")], window, id_column)
    return found.where(F.size("spans") == 0).select("document.*")
