"""Expected-result SQL (DuckDB) stating what the jobs return, used by the tests.

Each constant is a complete query over tables registered as views under
their own names (stored_series, query_series, series_inputs,
projection_rows, events, embeddings).  They restate the rules in plain set
logic: the projection matrix from its md5 rule, sums left to right with
``list_reduce``, and every pair compared by brute force where a job is
clever.  They are written for small test tables, not for scale.
"""

from __future__ import annotations

# Manifest lines trimmed of spaces, tabs (chr 9) and carriage returns (chr 13).
_INPUTS = """
inputs AS (
    SELECT input_name, min(line_no) AS first_line_no, count(*) AS times_listed
    FROM (SELECT line_no, trim(line, ' ' || chr(9) || chr(13)) AS input_name FROM series_inputs)
    WHERE input_name IS NOT NULL AND input_name <> ''
    GROUP BY input_name
)"""

# A version is usable: non-null, exactly {n} finite values, not all equal.
_USABLE = """(
    {p} IS NOT NULL AND len({p}) = {n}
    AND list_bool_and(list_transform({p}, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_min({p}) <> list_max({p})
)"""

_STORED_VERSIONS = (
    """
versions AS (
    SELECT s.series_id, s.input_name, i.first_line_no,
           count(*) AS n_rows, count(s.points) AS n_nonnull,
           count(DISTINCT s.points) AS n_distinct, min(s.points) AS points
    FROM stored_series s JOIN inputs i ON s.input_name = i.input_name
    GROUP BY s.series_id, s.input_name, i.first_line_no
),
good_versions AS (
    SELECT * FROM versions
    WHERE n_nonnull = n_rows AND n_distinct = 1 AND """
    + _USABLE.format(p="points", n=256)
    + """
),
indexed AS (
    SELECT series_id AS id, input_name, list_transform(points, lambda x: x::DOUBLE) AS pts
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY first_line_no) AS rn FROM good_versions)
    WHERE rn = 1
)"""
)

_QUERY_VERSIONS = (
    """
qversions AS (
    SELECT query_id, count(*) AS n_rows, count(points) AS n_nonnull,
           count(DISTINCT points) AS n_distinct, min(points) AS points
    FROM query_series GROUP BY query_id
),
searchable AS (
    SELECT query_id AS id, list_transform(points, lambda x: x::DOUBLE) AS pts FROM qversions
    WHERE n_nonnull = n_rows AND n_distinct = 1 AND """
    + _USABLE.format(p="points", n=256)
    + """
)"""
)

# The seeded projection matrix: +1 when md5('<seed>:<j>:<i>') starts below 8.
_SEEDED_MATRIX = """
matrix AS (
    SELECT j AS row_idx,
           list(CASE WHEN substr(md5('{seed}:' || j || ':' || i), 1, 1) < '8' THEN 1.0 ELSE -1.0 END
                ORDER BY i)::DOUBLE[] AS w
    FROM range({m}) a(j), range({n}) b(i)
    GROUP BY j
)"""

_GIVEN_MATRIX = """
matrix AS (SELECT row_idx, weights::DOUBLE[] AS w FROM projection_rows)"""

# side: 's' stored, 'q' query.  Statistics, z, sketch values and cells.
_PIPELINE = """
stats AS (
    SELECT side, id, pts, mean,
           sqrt(list_reduce(list_transform(pts, lambda x: (x - mean) * (x - mean)), lambda a, b: a + b) / {n}) AS std
    FROM (SELECT side, id, pts, list_reduce(pts, lambda a, b: a + b) / {n} AS mean FROM all_series)
),
zs AS (SELECT side, id, pts, mean, std, list_transform(pts, lambda x: (x - mean) / std) AS z FROM stats),
sketch_values AS (
    SELECT zs.side, zs.id, m.row_idx AS j,
           list_reduce(list_transform(zs.z, lambda x, i: x * m.w[i]), lambda a, b: a + b) AS v
    FROM zs CROSS JOIN matrix m
),
cells AS (
    SELECT side, id, (j // 2)::INTEGER AS grid_id,
           max(CASE WHEN j % 2 = 0 THEN q END) AS dim_1,
           max(CASE WHEN j % 2 = 1 THEN q END) AS dim_2
    FROM (SELECT side, id, j, trunc(v / {g})::BIGINT - CASE WHEN v < 0 THEN 1 ELSE 0 END AS q FROM sketch_values)
    GROUP BY side, id, j // 2
),
votes AS (
    SELECT q.id AS query_id, s.id AS series_id, count(*)::BIGINT AS votes
    FROM cells q JOIN cells s ON q.grid_id = s.grid_id AND q.dim_1 = s.dim_1 AND q.dim_2 = s.dim_2
    WHERE q.side = 'q' AND s.side = 's'
    GROUP BY q.id, s.id
),
scored AS (
    SELECT v.query_id, v.series_id, v.votes,
           sqrt(list_reduce(list_transform(qz.z, lambda x, i: (sz.z[i] - x) * (sz.z[i] - x)), lambda a, b: a + b))
               AS distance
    FROM votes v
    JOIN zs qz ON qz.side = 'q' AND qz.id = v.query_id
    JOIN zs sz ON sz.side = 's' AND sz.id = v.series_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, series_id) AS rank
    FROM scored WHERE votes > {cutoff}
),
result AS (
    SELECT query_id, series_id, votes, distance, rank::INTEGER AS rank FROM ranked WHERE rank <= 10
)"""

_STORED_AND_QUERIES = """
all_series AS (
    SELECT 's' AS side, id, pts FROM indexed
    UNION ALL
    SELECT 'q' AS side, id, pts FROM searchable
)"""

_WITH_SEARCH = (
    "WITH "
    + ",".join(
        [
            _INPUTS,
            _STORED_VERSIONS,
            _QUERY_VERSIONS,
            _SEEDED_MATRIX.format(seed=42, m=30, n=256),
            _STORED_AND_QUERIES,
            _PIPELINE.format(n=256, g="2.0", cutoff=9),
        ]
    )
)

_WITH_SEARCH_GIVEN_MATRIX = (
    "WITH "
    + ",".join(
        [
            _INPUTS,
            _STORED_VERSIONS,
            _QUERY_VERSIONS,
            _GIVEN_MATRIX,
            _STORED_AND_QUERIES,
            _PIPELINE.format(n=256, g="2.0", cutoff=9),
        ]
    )
)

INDEXED_CELLS_SQL = _WITH_SEARCH + """
SELECT id AS series_id, grid_id, dim_1, dim_2 FROM cells WHERE side = 's'"""

QUERY_CELLS_SQL = _WITH_SEARCH + """
SELECT id AS query_id, grid_id, dim_1, dim_2 FROM cells WHERE side = 'q'"""

COLLISIONS_SQL = _WITH_SEARCH + """
SELECT q.id AS query_id, s.id AS series_id, q.grid_id
FROM cells q JOIN cells s ON q.grid_id = s.grid_id AND q.dim_1 = s.dim_1 AND q.dim_2 = s.dim_2
WHERE q.side = 'q' AND s.side = 's'"""

VOTES_SQL = _WITH_SEARCH + """
SELECT query_id, series_id, votes FROM votes"""

CANDIDATES_SQL = _WITH_SEARCH + """
SELECT query_id, series_id, votes FROM votes WHERE votes > 9"""

NORMALIZED_DISTANCE_SQL = _WITH_SEARCH + """
SELECT query_id, series_id, votes, distance FROM scored"""

RAW_DISTANCE_SQL = _WITH_SEARCH + """
SELECT v.query_id, v.series_id,
       sqrt(list_reduce(list_transform(q.pts, lambda x, i: (s.pts[i] - x) * (s.pts[i] - x)), lambda a, b: a + b))
           AS raw_distance
FROM votes v
JOIN all_series q ON q.side = 'q' AND q.id = v.query_id
JOIN all_series s ON s.side = 's' AND s.id = v.series_id"""

SEARCH_RESULT_SQL = _WITH_SEARCH + """
SELECT * FROM result"""

SEARCH_GIVEN_MATRIX_SQL = _WITH_SEARCH_GIVEN_MATRIX + """
SELECT * FROM result"""

# Thresholds 0.1 .. 1.0 with cutoffs trunc(t * 15); rows up to the first with none.
THRESHOLD_SWEEP_SQL = _WITH_SEARCH + """,
thresholds AS (
    SELECT * FROM (VALUES (0.1, 1), (0.2, 3), (0.3, 4), (0.4, 6), (0.5, 7),
                          (0.6, 9), (0.7, 10), (0.8, 12), (0.9, 13), (1.0, 15)) t(threshold, cutoff)
),
counted AS (
    SELECT t.threshold::DOUBLE AS threshold, t.cutoff::INTEGER AS cutoff,
           (SELECT count(*) FROM votes v WHERE v.votes > t.cutoff)::BIGINT AS candidates
    FROM thresholds t
)
SELECT * FROM counted c
WHERE NOT EXISTS (SELECT 1 FROM counted p WHERE p.threshold < c.threshold AND p.candidates = 0)"""

VOTE_HISTOGRAM_SQL = _WITH_SEARCH + """
SELECT votes, count(*)::BIGINT AS pairs FROM votes GROUP BY votes"""

CANDIDATES_PER_QUERY_SQL = _WITH_SEARCH + """
SELECT q.id AS query_id,
       count(v.series_id)::BIGINT AS colliding,
       count(v.series_id) FILTER (WHERE v.votes > 9)::BIGINT AS candidates,
       max(v.votes)::BIGINT AS max_votes
FROM searchable q LEFT JOIN votes v ON v.query_id = q.id
GROUP BY q.id"""

CELL_OCCUPANCY_SQL = _WITH_SEARCH + """
SELECT grid_id, dim_1, dim_2, count(*)::BIGINT AS series FROM cells WHERE side = 's' GROUP BY ALL"""

GRID_SUMMARY_SQL = _WITH_SEARCH + """,
occ AS (SELECT grid_id, dim_1, dim_2, count(*) AS series FROM cells WHERE side = 's' GROUP BY ALL)
SELECT grid_id, sum(series)::BIGINT AS series, count(*)::BIGINT AS cells,
       max(series)::BIGINT AS max_per_cell, count(*) FILTER (WHERE series = 1)::BIGINT AS single_cells
FROM occ GROUP BY grid_id"""

HOT_CELLS_SQL = _WITH_SEARCH + """,
occ AS (SELECT grid_id, dim_1, dim_2, count(*) AS series FROM cells WHERE side = 's' GROUP BY ALL),
hot AS (
    SELECT row_number() OVER (ORDER BY series DESC, grid_id, dim_1, dim_2)::INTEGER AS rank, *
    FROM occ
)
SELECT rank, grid_id, dim_1, dim_2, series::BIGINT AS series,
       series / (SELECT count(*) FROM indexed)::DOUBLE AS share
FROM hot WHERE rank <= 20"""

SERIES_STATS_SQL = _WITH_SEARCH + """
SELECT id AS series_id, mean, std FROM stats WHERE side = 's'"""

INDEX_PARAMETERS_SQL = _WITH_SEARCH + """
SELECT 30 AS sketch_size, 2 AS grid_dim, 15 AS num_grids, 2.0::DOUBLE AS cell_size, 256 AS length,
       42::BIGINT AS seed, 30::BIGINT AS matrix_rows, (SELECT count(*) FROM indexed)::BIGINT AS series"""

EXACT_KNN_SQL = _WITH_SEARCH + """,
all_pairs AS (
    SELECT q.id AS query_id, s.id AS series_id,
           sqrt(list_reduce(list_transform(q.z, lambda x, i: (s.z[i] - x) * (s.z[i] - x)), lambda a, b: a + b))
               AS distance
    FROM zs q JOIN zs s ON q.side = 'q' AND s.side = 's'
),
exact AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, series_id) AS rank FROM all_pairs
)
SELECT query_id, series_id, distance, rank::INTEGER AS rank FROM exact WHERE rank <= 10"""

SEARCH_RECALL_SQL = EXACT_KNN_SQL.replace(
    "SELECT query_id, series_id, distance, rank::INTEGER AS rank FROM exact WHERE rank <= 10",
    """, truth AS (SELECT query_id, series_id FROM exact WHERE rank <= 10)
SELECT q.id AS query_id,
       (SELECT count(*) FROM truth t JOIN result r USING (query_id, series_id) WHERE t.query_id = q.id)::INTEGER
           AS found,
       (SELECT count(*) FROM truth t JOIN result r USING (query_id, series_id) WHERE t.query_id = q.id)
           / (SELECT count(*) FROM truth t WHERE t.query_id = q.id)::DOUBLE AS recall
FROM searchable q""",
)

_SELF_CTES = """,
self_votes AS (
    SELECT a.id AS series_id, b.id AS neighbor_id, count(*)::BIGINT AS votes
    FROM cells a JOIN cells b ON a.grid_id = b.grid_id AND a.dim_1 = b.dim_1 AND a.dim_2 = b.dim_2
    WHERE a.side = 's' AND b.side = 's' AND a.id <> b.id
    GROUP BY a.id, b.id
),
self_scored AS (
    SELECT v.*, sqrt(list_reduce(list_transform(za.z, lambda x, i: (zb.z[i] - x) * (zb.z[i] - x)),
                                 lambda a, b: a + b)) AS distance
    FROM self_votes v
    JOIN zs za ON za.side = 's' AND za.id = v.series_id
    JOIN zs zb ON zb.side = 's' AND zb.id = v.neighbor_id
    WHERE v.votes > 9
),
self_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY distance, neighbor_id) AS rank FROM self_scored
)"""

SELF_SIMILARITY_SQL = _WITH_SEARCH + _SELF_CTES + """
SELECT series_id, neighbor_id, votes, distance, rank::INTEGER AS rank FROM self_ranked WHERE rank <= 10"""

# Components by reachability: every (node, label) pair of a component, then
# the smallest label per node.  Fine for small test tables only.
_COMPONENTS = """,
edges AS (SELECT a, b FROM links UNION SELECT b AS a, a AS b FROM links),
reach(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON r.node = e.a
),
comp AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)
SELECT node AS series_id, component_id, count(*) OVER (PARTITION BY component_id)::BIGINT AS size FROM comp"""

SIMILARITY_COMPONENTS_SQL = (
    _WITH_SEARCH.replace("WITH ", "WITH RECURSIVE ", 1)
    + _SELF_CTES
    + """,
links AS (SELECT series_id AS a, neighbor_id AS b FROM self_ranked WHERE rank <= 10)"""
    + _COMPONENTS
)

NEAR_DUPLICATE_GROUPS_SQL = (
    _WITH_SEARCH.replace("WITH ", "WITH RECURSIVE ", 1)
    + """,
links AS (
    SELECT x.id AS a, y.id AS b
    FROM zs x JOIN zs y ON x.side = 's' AND y.side = 's' AND x.id < y.id
    WHERE sqrt(list_reduce(list_transform(x.z, lambda v, i: (y.z[i] - v) * (y.z[i] - v)), lambda p, q: p + q))
          <= 0.001
)"""
    + _COMPONENTS.replace("component_id", "group_id")
)

PARSE_MANIFEST_SQL = "WITH " + _INPUTS + """,
sizes AS (SELECT input_name, count(*) AS stored_rows FROM stored_series GROUP BY input_name)
SELECT i.input_name, i.first_line_no, i.times_listed::BIGINT AS times_listed,
       row_number() OVER (ORDER BY i.first_line_no)::BIGINT AS position,
       coalesce(s.stored_rows, 0)::BIGINT AS stored_rows
FROM inputs i LEFT JOIN sizes s USING (input_name)"""

_REASON = """CASE
    WHEN {p} IS NULL THEN 'null_points'
    WHEN len({p}) <> 256 THEN 'wrong_length'
    WHEN NOT list_bool_and(list_transform({p}, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'bad_value'
    WHEN list_min({p}) = list_max({p}) THEN 'constant'
END"""

INVALID_VERSIONS_SQL = """
SELECT * FROM (
    SELECT series_id, input_name, len(points)::INTEGER AS n_points, """ + _REASON.format(p="points") + """ AS reason
    FROM (SELECT DISTINCT series_id, input_name, points FROM stored_series)
)
WHERE reason IS NOT NULL"""

REJECTED_QUERIES_SQL = """
WITH qv AS (
    SELECT query_id, count(*)::BIGINT AS n_rows, count(points) AS n_nonnull,
           count(DISTINCT points) AS n_distinct, min(points) AS points
    FROM query_series GROUP BY query_id
),
r AS (
    SELECT query_id, n_rows AS rows,
           CASE WHEN (n_nonnull > 0 AND n_nonnull < n_rows) OR n_distinct > 1 THEN 'conflicting'
                ELSE """ + _REASON.format(p="points") + """ END AS reason
    FROM qv
)
SELECT * FROM r WHERE reason IS NOT NULL"""

QUERY_REJECTION_SUMMARY_SQL = """
WITH rejected AS (""" + REJECTED_QUERIES_SQL + """),
days AS (SELECT query_id, min(submitted_at)::DATE AS day FROM query_series GROUP BY query_id)
SELECT day, reason, count(reason)::BIGINT AS rejected, max(submitted)::BIGINT AS submitted
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS submitted FROM days LEFT JOIN rejected USING (query_id))
WHERE reason IS NOT NULL GROUP BY day, reason"""

DUPLICATE_IDS_SQL = """
SELECT series_id, count(*)::BIGINT AS rows,
       (count(DISTINCT points) + max(CASE WHEN points IS NULL THEN 1 ELSE 0 END))::BIGINT AS versions,
       count(DISTINCT input_name)::BIGINT AS inputs,
       CASE WHEN count(DISTINCT points) + max(CASE WHEN points IS NULL THEN 1 ELSE 0 END) = 1
            THEN 'repeated' ELSE 'conflicting' END AS status
FROM stored_series GROUP BY series_id HAVING count(*) >= 2"""

INPUT_INVENTORY_SQL = "WITH " + ",".join([_INPUTS, _STORED_VERSIONS]) + """
SELECT s.input_name, count(*)::BIGINT AS rows, count(DISTINCT s.series_id)::BIGINT AS ids,
       count(*) FILTER (WHERE """ + _USABLE.format(p="s.points", n=256) + """)::BIGINT AS usable_rows,
       (SELECT count(*) FROM indexed x WHERE x.input_name = s.input_name)::BIGINT AS indexed,
       (SELECT first_line_no FROM inputs i WHERE i.input_name = s.input_name) AS first_line_no,
       min(s.start_ts) AS min_start, max(s.start_ts) AS max_start
FROM stored_series s GROUP BY s.input_name"""

# Activity curves: cents summed as integers per user and day, cumulated over 30 days.
ACTIVITY_LOOKALIKES_SQL = (
    """
WITH daily AS (
    SELECT user_id, day(ts) AS d, sum(round(value * 100)::BIGINT) AS cents
    FROM events
    WHERE user_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
      AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-01'
    GROUP BY user_id, day(ts)
),
curves AS (
    SELECT u.user_id AS id,
           list((SELECT coalesce(sum(cents), 0) FROM daily x WHERE x.user_id = u.user_id AND x.d <= p) / 100.0
                ORDER BY p)::DOUBLE[] AS pts
    FROM (SELECT DISTINCT user_id FROM daily) u, range(1, 31) r(p)
    GROUP BY u.user_id
),
usable AS (SELECT * FROM curves WHERE list_min(pts) <> list_max(pts)),
all_series AS (
    SELECT CASE WHEN id % 10 = 0 THEN 'q' ELSE 's' END AS side, id, pts FROM usable
),"""
    + _SEEDED_MATRIX.format(seed=42, m=30, n=30)
    + ","
    + _PIPELINE.format(n=30, g="2.0", cutoff=9)
    + """
SELECT * FROM result"""
)

EMBEDDING_NEIGHBOURS_SQL = (
    """
WITH vecs AS (
    SELECT vec_id AS id, list_transform(embedding, lambda x: x::DOUBLE) AS pts FROM embeddings
    WHERE vec_id IS NOT NULL AND """
    + _USABLE.format(p="embedding", n=64)
    + """
),
all_series AS (SELECT CASE WHEN id % 25 = 0 THEN 'q' ELSE 's' END AS side, id, pts FROM vecs),"""
    + _SEEDED_MATRIX.format(seed=42, m=30, n=64)
    + ","
    + _PIPELINE.format(n=64, g="16.0", cutoff=4)
    + """
SELECT * FROM result"""
)

SUPERSEDED_VERSIONS_SQL = "WITH " + ",".join([_INPUTS, _STORED_VERSIONS]) + """,
lost AS (
    SELECT series_id AS id, input_name, list_transform(points, lambda x: x::DOUBLE) AS pts
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY first_line_no) AS rn FROM good_versions)
    WHERE rn > 1
),
all_series AS (
    SELECT 'q' AS side, id, input_name, pts FROM lost
    UNION ALL
    SELECT 's' AS side, id, input_name, pts FROM indexed
),
stats AS (
    SELECT side, id, input_name, pts, mean,
           sqrt(list_reduce(list_transform(pts, lambda x: (x - mean) * (x - mean)), lambda a, b: a + b) / 256) AS std
    FROM (SELECT *, list_reduce(pts, lambda a, b: a + b) / 256 AS mean FROM all_series)
),
zs AS (SELECT *, list_transform(pts, lambda x: (x - mean) / std) AS z FROM stats)
SELECT q.id AS series_id, q.input_name, s.input_name AS indexed_input,
       sqrt(list_reduce(list_transform(q.z, lambda x, i: (s.z[i] - x) * (s.z[i] - x)), lambda a, b: a + b)) AS distance,
       sqrt(list_reduce(list_transform(q.pts, lambda x, i: (s.pts[i] - x) * (s.pts[i] - x)), lambda a, b: a + b))
           AS raw_distance
FROM zs q JOIN zs s ON q.side = 'q' AND s.side = 's' AND q.id = s.id"""

# Cell sizes 2, 4, 8, 16 x thresholds 0.1 .. 1.0: candidates and mean recall@10.
CELL_SIZE_SWEEP_SQL = _WITH_SEARCH + """,
sizes AS (SELECT * FROM (VALUES (2), (4), (8), (16)) s(cell_size)),
sweep_thresholds AS (
    SELECT * FROM (VALUES (0.1, 1), (0.2, 3), (0.3, 4), (0.4, 6), (0.5, 7),
                          (0.6, 9), (0.7, 10), (0.8, 12), (0.9, 13), (1.0, 15)) t(threshold, cutoff)
),
gq AS (
    SELECT s.cell_size, v.side, v.id, v.j,
           trunc(v.v / s.cell_size)::BIGINT - CASE WHEN v.v < 0 THEN 1 ELSE 0 END AS q
    FROM sketch_values v CROSS JOIN sizes s
),
gcells AS (
    SELECT cell_size, side, id, (j // 2)::INTEGER AS grid_id,
           max(CASE WHEN j % 2 = 0 THEN q END) AS dim_1, max(CASE WHEN j % 2 = 1 THEN q END) AS dim_2
    FROM gq GROUP BY cell_size, side, id, j // 2
),
gvotes AS (
    SELECT q.cell_size, q.id AS query_id, s.id AS series_id, count(*) AS votes
    FROM gcells q JOIN gcells s
      ON q.cell_size = s.cell_size AND q.grid_id = s.grid_id AND q.dim_1 = s.dim_1 AND q.dim_2 = s.dim_2
    WHERE q.side = 'q' AND s.side = 's'
    GROUP BY q.cell_size, q.id, s.id
),
gscored AS (
    SELECT v.*, sqrt(list_reduce(list_transform(qz.z, lambda x, i: (sz.z[i] - x) * (sz.z[i] - x)),
                                 lambda a, b: a + b)) AS distance
    FROM gvotes v
    JOIN zs qz ON qz.side = 'q' AND qz.id = v.query_id
    JOIN zs sz ON sz.side = 's' AND sz.id = v.series_id
),
granked AS (
    SELECT v.cell_size, t.threshold, v.query_id, v.series_id,
           row_number() OVER (PARTITION BY v.cell_size, t.threshold, v.query_id ORDER BY v.distance, v.series_id) AS rnk
    FROM gscored v JOIN sweep_thresholds t ON v.votes > t.cutoff
),
all_pairs AS (
    SELECT q.id AS query_id, s.id AS series_id,
           sqrt(list_reduce(list_transform(q.z, lambda x, i: (s.z[i] - x) * (s.z[i] - x)), lambda a, b: a + b))
               AS distance
    FROM zs q JOIN zs s ON q.side = 'q' AND s.side = 's'
),
truth AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, series_id) AS rank FROM all_pairs
    ) WHERE rank <= 10
),
truth_sizes AS (SELECT query_id, count(*) AS n FROM truth GROUP BY query_id),
hits AS (
    SELECT g.cell_size, g.threshold, g.query_id, count(*) AS f
    FROM granked g JOIN truth e ON e.query_id = g.query_id AND e.series_id = g.series_id
    WHERE g.rnk <= 10
    GROUP BY g.cell_size, g.threshold, g.query_id
),
recall_sums AS (
    SELECT h.cell_size, h.threshold, sum(h.f / ts.n) AS rs
    FROM hits h JOIN truth_sizes ts USING (query_id) GROUP BY h.cell_size, h.threshold
),
counts AS (
    SELECT v.cell_size, t.threshold, count(*) AS candidates
    FROM gscored v JOIN sweep_thresholds t ON v.votes > t.cutoff GROUP BY v.cell_size, t.threshold
)
SELECT s.cell_size::INTEGER AS cell_size, t.threshold::DOUBLE AS threshold, t.cutoff::INTEGER AS cutoff,
       coalesce(c.candidates, 0)::BIGINT AS candidates,
       CASE WHEN (SELECT count(*) FROM searchable) = 0 THEN NULL
            ELSE coalesce(r.rs, 0) / (SELECT count(*) FROM searchable) END::DOUBLE AS mean_recall
FROM sizes s CROSS JOIN sweep_thresholds t
LEFT JOIN counts c ON c.cell_size = s.cell_size AND c.threshold = t.threshold
LEFT JOIN recall_sums r ON r.cell_size = s.cell_size AND r.threshold = t.threshold"""

# Each series by its newest usable delivery instead of its first.
REFRESHED_CELLS_SQL = INDEXED_CELLS_SQL.replace("ORDER BY first_line_no) AS rn", "ORDER BY first_line_no DESC) AS rn")

# The nearest other series of each; distances below 0.000001 are rounding.
UNUSUAL_SERIES_SQL = _WITH_SEARCH + """,
pairs AS (
    SELECT a.id, b.id AS neighbor_id,
           sqrt(list_reduce(list_transform(a.z, lambda x, i: (b.z[i] - x) * (b.z[i] - x)), lambda s, t: s + t)) AS exact
    FROM zs a JOIN zs b ON a.side = 's' AND b.side = 's' AND a.id <> b.id
),
nearest AS (
    SELECT id, neighbor_id, CASE WHEN exact < 0.000001 THEN 0.0 ELSE exact END AS distance FROM pairs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY CASE WHEN exact < 0.000001 THEN 0.0 ELSE exact END, neighbor_id) = 1
)
SELECT row_number() OVER (ORDER BY distance DESC, id)::INTEGER AS rank, id AS series_id, neighbor_id, distance
FROM nearest QUALIFY rank <= 100"""

INPUT_NOVELTY_SQL = _WITH_SEARCH + """,
placed AS (SELECT x.id, x.input_name, i.first_line_no FROM indexed x JOIN inputs i USING (input_name)),
known AS (
    SELECT DISTINCT a.id FROM (
        SELECT a.id, b.id AS other FROM cells a
        JOIN cells b ON a.grid_id = b.grid_id AND a.dim_1 = b.dim_1 AND a.dim_2 = b.dim_2 AND a.side = 's' AND b.side = 's'
        GROUP BY a.id, b.id HAVING count(*) > 9
    ) a JOIN placed p ON p.id = a.id JOIN placed e ON e.id = a.other AND e.first_line_no < p.first_line_no
)
SELECT input_name, first_line_no, count(*)::BIGINT AS indexed, count(k.id)::BIGINT AS known, (count(*) - count(k.id)) / count(*) AS novelty
FROM placed p LEFT JOIN known k ON k.id = p.id GROUP BY input_name, first_line_no"""

# Series of every length from 30 up; position i of matrix row j does not depend on the length.
ALL_LENGTHS_SQL = "WITH " + _INPUTS + "," + _STORED_VERSIONS.replace("len(points) = 256", "len(points) >= 30") + """,
zs AS (
    SELECT id, len(pts) AS n, list_transform(pts, lambda x: (x - mean) / std) AS z FROM (
        SELECT id, pts, mean, sqrt(list_reduce(list_transform(pts, lambda x: (x - mean) * (x - mean)), lambda a, b: a + b) / len(pts)) AS std
        FROM (SELECT id, pts, list_reduce(pts, lambda a, b: a + b) / len(pts) AS mean FROM indexed)
    )
),
matrix AS (
    SELECT n, j, list(CASE WHEN substr(md5('42:' || j || ':' || i), 1, 1) < '8' THEN 1.0 ELSE -1.0 END ORDER BY i)::DOUBLE[] AS w
    FROM (SELECT DISTINCT n FROM zs), range(30) a(j), range(n) b(i) GROUP BY n, j
),
coordinates AS (
    SELECT id, n, j, trunc(v / 2.0)::BIGINT - CASE WHEN v < 0 THEN 1 ELSE 0 END AS q FROM (
        SELECT id, zs.n, j, list_reduce(list_transform(z, lambda x, i: x * w[i]), lambda a, b: a + b) AS v FROM zs JOIN matrix m ON zs.n = m.n
    )
)
SELECT id AS series_id, n::INTEGER AS length, (j // 2)::INTEGER AS grid_id,
       max(CASE WHEN j % 2 = 0 THEN q END) AS dim_1, max(CASE WHEN j % 2 = 1 THEN q END) AS dim_2
FROM coordinates GROUP BY id, n, j // 2"""

FORECAST_SQL = _WITH_SEARCH + """,
beginnings AS (
    SELECT *, list_reduce(head, lambda a, b: a + b) / 192 AS level
    FROM (SELECT 's' AS side, id, pts, pts[1:192] AS head FROM indexed
          UNION ALL SELECT 'q', id, pts, pts[1:192] FROM searchable)
    WHERE list_min(head) <> list_max(head)
),
spreads AS (
    SELECT *, sqrt(list_reduce(list_transform(head, lambda x: (x - level) * (x - level)), lambda a, b: a + b) / 192) AS spread
    FROM beginnings
),
shapes AS (SELECT *, list_transform(head, lambda x: (x - level) / spread) AS shape FROM spreads),
distances AS (
    SELECT q.id AS query_id, s.id AS series_id,
           sqrt(list_reduce(list_transform(q.shape, lambda x, i: (s.shape[i] - x) * (s.shape[i] - x)), lambda a, b: a + b)) AS far
    FROM shapes q JOIN shapes s ON q.side = 'q' AND s.side = 's'
),
nearest AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY far, series_id) AS place FROM distances)
SELECT query_id, p::INTEGER AS position, any_value(q.level) + any_value(q.spread) * avg((s.pts[p + 1] - s.level) / s.spread) AS forecast,
       any_value(q.pts[p + 1]) AS actual
FROM nearest n JOIN shapes q ON q.side = 'q' AND q.id = query_id JOIN shapes s ON s.side = 's' AND s.id = series_id, range(192, 256) r(p)
WHERE place <= 10 GROUP BY query_id, p"""
