"""Sketching takes large Arrow batches in small pieces."""

from __future__ import annotations

import pyarrow as pa

from sketchgrid.operators.vectorized import SLICE_ROWS, _slices


def test_large_batches_come_in_pieces_without_losing_rows():
    batches = [pa.record_batch({"x": pa.array(range(n), pa.int64())}) for n in (0, 5, 3 * SLICE_ROWS + 1)]
    pieces = list(_slices(batches))
    assert max(p.num_rows for p in pieces) == SLICE_ROWS
    assert pa.Table.from_batches(pieces)["x"].to_pylist() == pa.Table.from_batches(batches)["x"].to_pylist()
