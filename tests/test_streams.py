"""Streams give the batch result whatever the arrival order, and survive a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from powerlens.sources import reports, tables
from powerlens.streaming import daily_summary as summary_stream


def split_table(src: str, folder: str, parts: int, sort_by: str, descending: bool):
    """Write a table's rows as ``parts`` files in a landing folder, in the given order."""
    t = pq.read_table(src).sort_by([(sort_by, "descending" if descending else "ascending")])
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part{i:02d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def test_summary_of_an_empty_stream_has_no_rows(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    for name in ("imbalance_prices", "dam_prices"):
        tables.read_table(spark, src, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert summary_stream.stream_daily_summary_job(spark, str(tmp_path)).collect() == []
