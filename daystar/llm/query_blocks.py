"""Query sets of any size, taken in blocks that fit a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text of one block, in bytes; a longer item is a block of its own.
BLOCK_BYTES = 16_000_000


def item_blocks(items: DataFrame, id_column: str = "item_id", block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """The ids and texts of ``items`` in blocks; a table without rows gives one empty block.

    The session's driver holds one block at a time.
    """
    block, held = [], 0
    for item, text in items.select(F.col(id_column), F.coalesce("text", F.lit(""))).toLocalIterator():
        if block and held + len(text) > block_bytes:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    yield block
