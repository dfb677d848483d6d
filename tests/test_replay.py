"""Replayed nightly loads against a plain row-by-row version, and what a repeated run does."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from powerlens.plans import replay
from powerlens.published import version_of
from powerlens.sources import reports, tables
from tests.cases import imbalance_df
from tests.support import assert_same_rows

FIRST, LAST = dt.date(2025, 12, 30), dt.date(2026, 1, 2)


def rows_by_time(rows):
    found = defaultdict(set)
    for r in rows:
        found[r["market"], r["zone"], r["start_time"]].add(tuple(r))
    return found


def replay_plainly(spark, source, feed):
    """The same loads on Python dictionaries, each batch from the ordinary ingest of the files landed by then."""
    name, columns = replay.FEEDS[feed]
    stored = rows_by_time(tables.read_table(spark, source, name).select(*columns).collect())
    ingest = reports.ingest_imbalance_reports if feed == "imbalance" else reports.ingest_day_ahead_reports
    files, log = tables.read_table(spark, source, "report_files"), []
    for as_of in (FIRST + dt.timedelta(days=i) for i in range((LAST - FIRST).days + 1)):
        window = (as_of - dt.timedelta(days=2), as_of - dt.timedelta(days=1))
        landed = files.where(f"fetched_at < timestamp '{as_of + dt.timedelta(days=1)}'")
        batch = rows_by_time(r for r in ingest(landed).select(*columns).collect() if r["trade_date"] in window)
        counts = defaultdict(lambda: [0, 0, 0])
        for key, rows in batch.items():
            for day in {r[columns.index("trade_date")] for r in rows}:
                counts[*key[:2], day][0 if key not in stored else 2 if stored[key] == rows else 1] += 1
        stored |= batch
        log += [(as_of, feed, *key, *n) for key, n in counts.items()]
    return log, stored


def test_replay_matches_plain_loads(spark, data_root, tmp_path):
    source, out = f"{data_root}/sf0.01", str(tmp_path)
    got = replay.replay_nightly_loads(spark, source, FIRST, LAST, out).collect()
    want = []
    for feed, (name, columns) in replay.FEEDS.items():
        log, stored = replay_plainly(spark, source, feed)
        want += log
        assert rows_by_time(tables.read_table(spark, out, name).select(*columns).collect()) == stored
    assert got and {r["feed"] for r in got} == set(replay.FEEDS)
    assert_same_rows(got, want)
    numbers = [version_of(spark, tables.table_path(out, name)).number for name, _ in replay.FEEDS.values()]
    again = replay.replay_nightly_loads(spark, source, LAST, LAST, out).collect()
    assert again and all(r["n_new"] == r["n_changed"] == 0 for r in again)
    assert numbers == [version_of(spark, tables.table_path(out, name)).number for name, _ in replay.FEEDS.values()]


def test_intervals_are_compared_as_sets_of_rows(spark):
    at, day = [dt.datetime(2025, 3, 1, h) for h in range(5)], dt.date(2025, 3, 1)
    row = lambda h, price, niv=None: ("M", "Z", day, at[h], at[h], price, niv)
    stored = imbalance_df(spark, [row(0, 1.0), row(0, 1.0), row(1, None), row(2, 2.0), row(3, 3.0), row(3, 4.0)])
    batch = imbalance_df(spark, [row(0, 1.0), row(1, None), row(2, None), row(3, 3.0), row(4, 5.0), row(4, 5.0)])
    assert [tuple(r) for r in replay.compare_batch(stored, batch).collect()] == [("M", "Z", day, 1, 2, 2)]
