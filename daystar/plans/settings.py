"""Dimension layouts and the default spans of the daily loads."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class DimensionSpec:
    """How one offence dimension is read from arrest records and named."""
    name: str          # short name: pd or ky
    code: str          # code column in the feed
    desc: str          # description column in the feed
    id_name: str       # code column in the dimension
    desc_name: str     # description column in the dimension
    sk_name: str       # surrogate-key column

    @property
    def model(self) -> str:
        return f"dim_{self.name}"


# Detailed offence code and offence category.
PD = DimensionSpec("pd", "pd_cd", "pd_desc", "pd_id", "pd_desc", "pd_sk")
KY = DimensionSpec("ky", "ky_cd", "ofns_desc", "ky_id", "ky_desc", "ky_sk")
DIMENSIONS = (PD, KY)

# A code's latest landed row: greatest fetch time, then greatest record id.
LATEST_ROW_ORDER = ("fetched_at", "arrest_key")
# Archive rows were all fetched together; the record id alone ranks them.
ARCHIVE_ROW_ORDER = ("arrest_key",)

# Daily partitions of the current-year feeds, and of the archive years.
CURRENT_SPAN = (dt.date(2025, 6, 1), dt.date(2025, 7, 30))
ARCHIVE_SPAN = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))

# Jobs of the daily run log.
DAILY_JOBS = ("request_landing", "arrest_landing", "arrest_star")
