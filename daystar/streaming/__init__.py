"""Structured Streaming front ends for landing, request state and the fact.

Every stream saves its progress in a checkpoint folder and writes through a
sink that makes replays harmless:

* landing streams use the Parquet file sink, whose commit log makes each
  micro-batch land exactly once, also after a stop and restart;
* ``upsert_stream`` merges each micro-batch into a keyed state table written
  to a folder named after the batch id, so a replayed batch rewrites the same
  folder from the same previous state;
* ``fact_day_stream`` appends each batch under its batch id and rebuilds only
  the fact days the batch touches.
"""

from daystar.streaming.streams import (
    fact_day_stream,
    land_stream,
    read_state,
    upsert_stream,
)

__all__ = ["land_stream", "upsert_stream", "fact_day_stream", "read_state"]
