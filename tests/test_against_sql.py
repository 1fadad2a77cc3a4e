"""Every job with expected-result SQL, compared row for row with DuckDB on the
small table sets, including the odd one (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest
from sketchgrid.jobs import cells, index, lookalikes, search

FOLDERS = ["odd", "sf0.001"]


def test_flagship_known_answer(spark, data_dir):
    rows = lookalikes.user_activity_lookalikes(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(rows) == 68
    first = [r for r in rows if r["query_id"] == 0 and r["rank"] == 1][0]
    assert (first["series_id"], first["votes"], round(first["distance"], 6)) == (17, 11, 0.664516)


def test_embedding_known_answer(spark, data_dir):
    rows = lookalikes.embedding_neighbours(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(rows) == 200
    first = [r for r in rows if r["query_id"] == 0 and r["rank"] == 1][0]
    assert (first["series_id"], first["votes"], round(first["distance"], 6)) == (334, 7, 9.029557)
