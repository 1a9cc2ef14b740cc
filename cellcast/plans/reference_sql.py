"""Shared pieces of the reference SQL (DuckDB dialect).

The jobs are Spark plans; the reference SQL states the same results in plain
SQL over the stored tables, registered as views under their names, so the
tests can compare the two.  These pieces are common table expressions used by
several statements.
"""

# Latest version of each card; a null modification time counts as earliest.
CURRENT_CARDS = """
cur AS (
  SELECT id, addresscode, addresstext, applicantlocation, datetime, createddatetime, modifieddatetime
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modifieddatetime DESC NULLS LAST) AS rn
        FROM call_cards) WHERE rn = 1)"""

# Stored grid numbered by minx, then miny.
CELLS = """
cells AS (
  SELECT CAST(row_number() OVER (ORDER BY minx, miny) - 1 AS BIGINT) AS cell_id,
         minx AS min_x, maxx AS max_x, miny AS min_y, maxy AS max_y
  FROM planning_grid)"""

# Distinct coordinate rows with finite coordinates.
POINTS = """
pts AS (
  SELECT DISTINCT id, latitude, longitude FROM card_coordinates
  WHERE isfinite(latitude) AND isfinite(longitude))"""

# Typed incident export rows (see the typing rules of the CSV load).
TYPED_INCIDENTS = r"""
raw AS (
  SELECT NULLIF(trim(latitude), '') AS la, NULLIF(trim(longitude), '') AS lo, NULLIF(trim(id), '') AS i,
         NULLIF(trim(addresstext), '') AS a, NULLIF(trim(createddatetime), '') AS c
  FROM incident_export),
typed AS (
  SELECT TRY_CAST(la AS DOUBLE) AS latitude, TRY_CAST(lo AS DOUBLE) AS longitude, TRY_CAST(i AS BIGINT) AS id,
         a AS addresstext, TRY_CAST(c AS TIMESTAMPTZ) AS createddatetime
  FROM raw
  WHERE regexp_full_match(la, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(la AS DOUBLE))
    AND regexp_full_match(lo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(lo AS DOUBLE))
    AND regexp_full_match(i, '[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL
    AND (c IS NULL
         OR regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+]03')
         OR regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')))"""

# Typed position file rows.
TYPED_POSITIONS = r"""
pos AS (
  SELECT TRY_CAST(trim(_c0) AS DOUBLE) AS x, TRY_CAST(trim(_c1) AS DOUBLE) AS y, _c2 AS call_id, _c3 AS source
  FROM raw_positions
  WHERE regexp_full_match(trim(_c0), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(trim(_c0) AS DOUBLE))
    AND regexp_full_match(trim(_c1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(trim(_c1) AS DOUBLE)))"""


def local_date(col: str) -> str:
    """Calendar date at UTC+03 of an instant, independent of the session zone."""
    return f"(DATE '1970-01-01' + CAST(floor((epoch_us({col}) + 10800000000) / 86400000000) AS INTEGER))"


def hour_floor(col: str) -> str:
    """Instant truncated to the whole hour."""
    return f"to_timestamp(floor(epoch_us({col}) / 3600000000) * 3600)"


def grid_edge(lo: str, hi: str, i: str, n: int) -> str:
    """Edge i of n equal steps from lo to hi, the last edge equal to hi."""
    return f"(CASE WHEN {i} >= {n} THEN {hi} ELSE {lo} + ({hi} - {lo}) * CAST({i} AS DOUBLE) / {float(n)} END)"

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# The boundary layer parsed into one row per vertex of the valid records:
# verts(shape_id, part, ring, seq, x, y) in stored metres, and valid(shape_id,
# layer, record_no, name, population) for records that parse, are not empty,
# and have only closed rings of four or more vertices.
SHAPE_VERTICES = rf"""
s0 AS (SELECT shape_id, regexp_replace(wkt, '^\s+|\s+$', '', 'g') AS w FROM district_shapes),
s1 AS (SELECT shape_id, w,
         CASE WHEN regexp_full_match(upper(w), '(?s)POLYGON\s*\(\s*\(.*\)\s*\)') THEN 'poly'
              WHEN regexp_full_match(upper(w), '(?s)MULTIPOLYGON\s*\(\s*\(\s*\(.*\)\s*\)\s*\)') THEN 'multi'
         END AS kind,
         regexp_extract(w, '(?s)^[A-Za-z]+\s*\((.*)\)$', 1) AS body
       FROM s0 WHERE w IS NOT NULL),
s2 AS (SELECT shape_id, unnest(pl) AS ptxt, unnest(range(len(pl))) AS part
       FROM (SELECT shape_id, CASE kind WHEN 'poly' THEN [body]
                                        ELSE regexp_split_to_array(body, '\)\s*\)\s*,\s*\(\s*\(') END AS pl
             FROM s1 WHERE kind IS NOT NULL)),
s3 AS (SELECT shape_id, part, unnest(rl) AS rtxt, unnest(range(len(rl))) AS ring
       FROM (SELECT shape_id, part,
                    regexp_split_to_array(regexp_replace(ptxt, '^[\s(]+|[\s)]+$', '', 'g'), '\)\s*,\s*\(') AS rl
             FROM s2)),
s4 AS (SELECT shape_id, part, ring, unnest(vl) AS vtxt, unnest(range(len(vl))) AS seq, len(vl) AS n
       FROM (SELECT shape_id, part, ring,
                    regexp_split_to_array(regexp_replace(rtxt, '^\s+|\s+$', '', 'g'), '\s*,\s*') AS vl FROM s3)),
s5 AS (SELECT shape_id, part, ring, seq, n, vtxt,
              TRY_CAST(regexp_split_to_array(vtxt, '\s+')[1] AS DOUBLE) AS x,
              TRY_CAST(regexp_split_to_array(vtxt, '\s+')[2] AS DOUBLE) AS y FROM s4),
bad AS (SELECT DISTINCT shape_id FROM s5
        WHERE NOT regexp_full_match(vtxt, '{_NUM}\s+{_NUM}') OR NOT isfinite(x) OR NOT isfinite(y) OR x IS NULL
           OR y IS NULL OR n < 4),
ends AS (SELECT shape_id, part, ring,
                max(CASE WHEN seq = 0 THEN x END) AS x0, max(CASE WHEN seq = 0 THEN y END) AS y0,
                max(CASE WHEN seq = n - 1 THEN x END) AS xn, max(CASE WHEN seq = n - 1 THEN y END) AS yn
         FROM s5 GROUP BY ALL),
unclosed AS (SELECT DISTINCT shape_id FROM ends WHERE x0 <> xn OR y0 <> yn),
valid AS (SELECT d.shape_id, d.layer, d.record_no, d.name, d.population FROM district_shapes d
          WHERE d.shape_id IN (SELECT shape_id FROM s1 WHERE kind IS NOT NULL)
            AND d.shape_id NOT IN (SELECT shape_id FROM bad)
            AND d.shape_id NOT IN (SELECT shape_id FROM unclosed)),
verts AS (SELECT shape_id, CAST(part AS INT) AS part, CAST(ring AS INT) AS ring, CAST(seq AS INT) AS seq, x, y
          FROM s5 WHERE shape_id IN (SELECT shape_id FROM valid))"""

# Vertices in degrees and the edges of every ring.
SHAPE_EDGES = r"""
dverts AS (SELECT shape_id, part, ring, seq, degrees(x / 6378137.0) AS x, degrees(atan(sinh(y / 6378137.0))) AS y
           FROM verts),
edges AS (SELECT a.shape_id, a.part, a.ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
          FROM dverts a JOIN dverts b
            ON a.shape_id = b.shape_id AND a.part = b.part AND a.ring = b.ring AND b.seq = a.seq + 1),
pbox AS (SELECT shape_id, part, min(x) AS bx0, max(x) AS bx1, min(y) AS by0, max(y) AS by1
         FROM dverts GROUP BY shape_id, part)"""


def point_in_shapes(points: str, px: str, py: str, boundary: bool) -> str:
    """CTE ``hits(shape_id, px, py)``: distinct locations of ``points`` lying in some part of a shape."""
    on_edge = ("((x2 - x1) * (c.py - y1) - (y2 - y1) * (c.px - x1) = 0 AND least(x1, x2) <= c.px "
               "AND c.px <= greatest(x1, x2) AND least(y1, y2) <= c.py AND c.py <= greatest(y1, y2))")
    cross = "((y1 > c.py) <> (y2 > c.py) AND c.px < x1 + (c.py - y1) * (x2 - x1) / (y2 - y1))"
    keep = "on_edge OR inside" if boundary else "NOT on_edge AND inside"
    return f"""
locs AS (SELECT DISTINCT {px} AS px, {py} AS py FROM {points}),
cand AS (SELECT b.shape_id, b.part, l.px, l.py FROM locs l
         JOIN pbox b ON b.bx0 <= l.px AND l.px <= b.bx1 AND b.by0 <= l.py AND l.py <= b.by1),
per_ring AS (SELECT c.shape_id, c.part, e.ring, c.px, c.py,
                    bool_or({on_edge}) AS on_edge,
                    sum(CASE WHEN {cross} THEN 1 ELSE 0 END) % 2 = 1 AS odd
             FROM cand c JOIN edges e ON e.shape_id = c.shape_id AND e.part = c.part
             GROUP BY ALL),
per_part AS (SELECT shape_id, part, px, py, bool_or(on_edge) AS on_edge,
                    bool_or(ring = 0 AND odd) AND NOT bool_or(ring > 0 AND odd) AS inside
             FROM per_ring GROUP BY ALL),
hits AS (SELECT DISTINCT shape_id, px, py FROM per_part WHERE {keep})"""


def point_chunks(points: str, key: str, size: int) -> str:
    """Points (``key``, ``pt``) in sorted lists of at most ``size``."""
    return f"""
SELECT {key}, chunk, list(pt ORDER BY pt) AS points, count(*) AS n_points
FROM (SELECT {key}, pt, (row_number() OVER (PARTITION BY {key} ORDER BY pt) - 1) // {size} AS chunk FROM ({points}))
GROUP BY {key}, chunk
"""
