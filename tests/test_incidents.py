"""Incidents against SQL over whole tables and against a plain walk over made-up lines."""

import datetime as dt
import random

import pytest

from conftest import assert_same, data_dir
from textsift.plans import incidents

START = dt.datetime(2026, 3, 1)
SCHEMA = "line_id BIGINT, job_id BIGINT, host STRING, emitted_at TIMESTAMP"


def walked(rows, gap):
    """Incidents found by walking each job's lines in order of time."""
    out = []
    for job in {r[1] for r in rows}:
        last = None
        for line, _, host, at in sorted((r for r in rows if r[1] == job and r[3]), key=lambda r: (r[3], r[0])):
            if last is None or at - last > gap:
                out.append([job, at, at, 0, set(), line])
            last = out[-1][2] = at
            out[-1][3] += 1
            out[-1][4] |= {host} - {None}
    return sorted((j, a, b, n, len(hosts), first) for j, a, b, n, hosts, first in out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_incidents_match_sql(spark, folder):
    d = data_dir(folder)
    run = incidents.run_group_flagged_lines_into_incidents
    assert_same(run(spark, d), incidents.GROUP_FLAGGED_LINES_INTO_INCIDENTS_SQL, d)


@pytest.mark.parametrize("seconds", [0, 1, 60, 3600])
def test_incidents_cross_slots_and_blocks(spark, monkeypatch, seconds):
    monkeypatch.setattr(incidents, "SLOTS_PER_BLOCK", 3)
    rng = random.Random(seconds)
    gap = dt.timedelta(seconds=seconds)
    # made-up lines: steps just within, exactly at and just beyond the gap, one busy job, times before 1970 too
    steps = [gap - dt.timedelta(microseconds=1), gap, gap, gap / 3, gap + dt.timedelta(microseconds=1), dt.timedelta(0), gap * 7]
    rows, at = [], {1: START, 2: dt.datetime(1969, 12, 31, 23, 59)}
    for i in range(600):
        job = 1 if rng.random() < 0.8 else 2
        at[job] += max(rng.choice(steps), dt.timedelta(0))
        rows.append((rng.randrange(10**6) * 1000 + i, job, rng.choice(["a", "b", "c", None]), at[job]))
    rows += [(5, 1, "a", None), (6, 3, None, START)]
    rng.shuffle(rows)
    got = incidents.group_into_incidents(spark.createDataFrame(rows, SCHEMA), gap)
    assert sorted(map(tuple, got.collect())) == walked(rows, gap)


def test_no_lines_make_no_incidents(spark):
    assert incidents.group_into_incidents(spark.createDataFrame([], SCHEMA)).count() == 0
