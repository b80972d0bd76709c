"""All stages of the corpus pipeline in turn, on odd and on empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_on_odd_tables(spark, odd, scratch, rows):
    folder = odd
    if rows == "none":
        folder = scratch
        for name in ("documents", "labels"):
            spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert bool(packed) == (rows == "odd")
    ids = {r.doc_id for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.doc_id in ids and r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(0 < end <= 4096 for end in ends.values())
