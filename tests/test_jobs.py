"""Batch jobs: written tables, replace-whole semantics and keyed layouts."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from ratingsmith.sources import tables
from ratingsmith.sources.sinks import write_keyed_table


def test_keyed_layout_has_disjoint_file_ranges(spark, odd_dir, tmp_path):
    out = str(tmp_path / "keyed")
    ratings = tables.ratings(spark, odd_dir)
    write_keyed_table(ratings, out, "user_id", partitions=4)
    back = spark.read.parquet(out)
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0
    ranges = []
    for f in sorted(glob.glob(os.path.join(out, "*.parquet"))):
        meta = pq.ParquetFile(f).metadata
        if meta.num_rows == 0:
            continue
        col = [meta.schema.column(i).name for i in range(meta.num_columns)].index("user_id")
        stats = [meta.row_group(g).column(col).statistics for g in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
