"""Replays of recorded runs against looking at every landing day for every run."""

from __future__ import annotations

import datetime as dt
import random

from daystar.operators.run_replay import RunLog, sweep


def test_sweep_finds_what_each_run_saw():
    draw = random.Random(6)
    day = lambda n: dt.date(2025, 6, 1) + dt.timedelta(n)
    for _ in range(200):
        landed = {day(n): dt.datetime(2025, 7, 1, draw.randrange(20)) for n in draw.sample(range(12), 9)}
        runs = sorted((dt.datetime(2025, 7, 1, draw.randrange(24)), day(draw.randrange(12))) for _ in range(15))
        rows = [(day(n), (draw.randrange(5), n)) for n in draw.sample(range(12), draw.randint(1, 12))]
        seen = [(time, [value for landing, value in rows if landing <= upto and landed.get(landing, dt.datetime.max) <= time])
                for time, upto in runs]
        assert list(sweep(rows, RunLog(runs, landed))) == [(time, max(values)) for time, values in seen if values]
