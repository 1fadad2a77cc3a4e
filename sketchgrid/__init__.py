"""Similarity search over large collections of time series, on Spark.

A series is one row: an id and a dense array of readings whose position is
time.  Each usable series is z-normalised, projected onto a fixed set of
random +/-1 vectors (its *sketch*), and the sketch is cut into small groups
of values, each quantised to an integer cell of one *grid*.  Two series that
share a cell in enough grids become *candidates*, and candidates are ranked
by the exact Euclidean distance of their z-normalised readings.

Everything is expressed as DataFrame operators so that Catalyst plans the
joins, aggregations and shuffles:

* :mod:`sketchgrid.functions` - column expressions (validation, statistics,
  z-normalisation, projection matrix, sketches, cells, distances).
* :mod:`sketchgrid.sources` - readers for series tables and input manifests,
  and the result writer.
* :mod:`sketchgrid.operators` - table operators: version selection,
  probing, voting, candidate filtering, ranking, reports.
* :mod:`sketchgrid.plans` - end-to-end jobs: building, appending, compacting
  and merging an on-disk index, searching it, tuning it.
* :mod:`sketchgrid.streaming` - Structured Streaming jobs that keep an index
  current and answer queries as they arrive.
"""

from sketchgrid.params import SketchParams, cutoff_for

__all__ = ["SketchParams", "cutoff_for"]
