"""Reference SQL (DuckDB dialect) stating what the core queries return.

Each constant is a complete query over the input tables registered as views
under their own names (trip_legs, zones, leg_points, study_boundary). The
tests run them in DuckDB and compare with the Spark jobs, so the Spark plans
are checked against a second, independently planned engine. The containment
test here is written as plain SQL aggregates over exploded edges rather than
higher-order functions.
"""

from __future__ import annotations

# Valid start-time text, and zone ids written as whole numbers.
_TIME_RE = r"^\s*(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(?:Z|[+-]\d{2}:\d{2})?\s*$"
_ID_RE = r"^\s*([0-9]+)(?:\.0*)?\s*$"

_CTES = rf"""
legs_n AS (
  SELECT *, row_number() OVER (PARTITION BY flow ORDER BY file_name, line_no) AS OBJECTID
  FROM trip_legs),
zu AS (
  SELECT zone_id, layer, CAST(regexp_extract(CentroidID, '{_ID_RE}', 1) AS BIGINT) AS cid, geometry
  FROM zones
  WHERE regexp_matches(coalesce(CentroidID, ''), '{_ID_RE}')
    AND geometry IS NOT NULL AND len(geometry) > 0),
zr AS (SELECT zone_id, unnest(geometry) AS r FROM zu),
zc AS (
  SELECT zone_id,
         CASE WHEN len(r) > 0 AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y)
              THEN list_append(r, r[1]) ELSE r END AS r
  FROM zr),
ze AS (
  SELECT zone_id, r[i].x AS ex1, r[i].y AS ey1, r[i + 1].x AS ex2, r[i + 1].y AS ey2
  FROM zc, LATERAL generate_series(1, len(r) - 1) AS g(i)),
zb AS (
  SELECT zone_id, min(least(ex1, ex2)) AS xmin, max(greatest(ex1, ex2)) AS xmax,
         min(least(ey1, ey2)) AS ymin, max(greatest(ey1, ey2)) AS ymax
  FROM ze GROUP BY zone_id),
pts AS (
  SELECT flow, OBJECTID, 'O' AS side, start_node_lng AS px, start_node_lat AS py FROM legs_n
  UNION ALL
  SELECT flow, OBJECTID, 'D' AS side, end_node_lng AS px, end_node_lat AS py FROM legs_n),
cand AS (
  SELECT p.flow, p.OBJECTID, p.side, p.px, p.py, zb.zone_id
  FROM pts p JOIN zb
    ON p.px > zb.xmin AND p.px < zb.xmax AND p.py > zb.ymin AND p.py < zb.ymax
  WHERE NOT isnan(p.px) AND NOT isnan(p.py)),
hits AS (
  SELECT c.flow, c.OBJECTID, c.side, c.zone_id
  FROM cand c JOIN ze e ON e.zone_id = c.zone_id
  GROUP BY c.flow, c.OBJECTID, c.side, c.zone_id
  HAVING NOT bool_or(
           (e.ex2 - e.ex1) * (c.py - e.ey1) - (e.ey2 - e.ey1) * (c.px - e.ex1) = 0
           AND c.px BETWEEN least(e.ex1, e.ex2) AND greatest(e.ex1, e.ex2)
           AND c.py BETWEEN least(e.ey1, e.ey2) AND greatest(e.ey1, e.ey2))
     AND sum(CASE WHEN (e.ey1 > c.py) <> (e.ey2 > c.py)
                   AND ((e.ey2 > e.ey1 AND (e.ex2 - e.ex1) * (c.py - e.ey1) - (e.ey2 - e.ey1) * (c.px - e.ex1) > 0)
                     OR (e.ey2 < e.ey1 AND (e.ex2 - e.ex1) * (c.py - e.ey1) - (e.ey2 - e.ey1) * (c.px - e.ex1) < 0))
                  THEN 1 ELSE 0 END) % 2 = 1),
zhit AS (SELECT h.flow, h.OBJECTID, h.side, zu.layer, zu.cid FROM hits h JOIN zu USING (zone_id)),
od AS (
  SELECT l.flow, l.OBJECTID, l.leg_id, l.start_time, l.start_node_lat, l.start_node_lng,
         l.end_node_lat, l.end_node_lng, o.cid AS CentroidID_O, d.cid AS CentroidID_D
  FROM legs_n l
  LEFT JOIN zhit o ON o.flow = l.flow AND o.OBJECTID = l.OBJECTID AND o.side = 'O'
       AND o.layer = CASE l.flow WHEN 'ending' THEN 'external' ELSE 'internal' END
  LEFT JOIN zhit d ON d.flow = l.flow AND d.OBJECTID = l.OBJECTID AND d.side = 'D'
       AND d.layer = CASE l.flow WHEN 'starting' THEN 'external' ELSE 'internal' END),
tp AS (
  SELECT start_time, regexp_extract(start_time, '{_TIME_RE}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS m
  FROM (SELECT DISTINCT start_time FROM trip_legs WHERE start_time IS NOT NULL)
  WHERE regexp_matches(start_time, '{_TIME_RE}')),
times AS (
  SELECT start_time,
         try_strptime(m.y || '-' || m.mo || '-' || m.d || ' ' || m.h || ':' || m.mi || ':' || m.s,
                      '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(rpad(m.f, 6, '0')[1:6] AS BIGINT)) AS start_ts
  FROM tp WHERE CAST(m.s AS INT) < 60 AND CAST(m.y AS INT) >= 1),
labels AS (
  SELECT start_time, start_ts, iv AS interval_utc,
         strftime(loc, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN off < 0 THEN '-' ELSE '+' END
           || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':'
           || lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0') AS dt_15,
         strftime(loc2, '%Y-%m-%d') AS local_date
  FROM (
    SELECT *, datediff('minute', iv, loc) AS off FROM (
      SELECT start_time, start_ts, iv,
             timezone('America/Los_Angeles', timezone('UTC', iv)) AS loc,
             timezone('America/Los_Angeles', timezone('UTC', start_ts)) AS loc2
      FROM (SELECT start_time, start_ts,
                   date_trunc('hour', start_ts) + to_minutes(CAST(minute(start_ts) // 15 * 15 AS BIGINT)) AS iv
            FROM times WHERE start_ts IS NOT NULL))))
"""


def _with(body: str) -> str:
    return "WITH " + _CTES.strip() + "\n" + body


def _od(flow: str) -> str:
    return _with(f"""
SELECT OBJECTID, leg_id, start_time, start_node_lat, start_node_lng, end_node_lat, end_node_lng,
       CentroidID_O, CentroidID_D
FROM od WHERE flow = '{flow}'""")


def _matrix(flow: str) -> str:
    return _with(f"""
SELECT o.CentroidID_O, o.CentroidID_D, t.dt_15, count(*) AS count
FROM od o JOIN labels t ON t.start_time = o.start_time
WHERE o.flow = '{flow}' AND o.CentroidID_O IS NOT NULL AND o.CentroidID_D IS NOT NULL
GROUP BY o.CentroidID_O, o.CentroidID_D, t.dt_15""")


OD_INT_INT = _od("internal")
OD_INT_EXT = _od("starting")
OD_EXT_INT = _od("ending")

OD_ALL_FLOWS = _with("""
SELECT flow, OBJECTID, leg_id, start_time, start_node_lat, start_node_lng, end_node_lat,
       end_node_lng, CentroidID_O, CentroidID_D
FROM od""")

MATRIX_15MIN_INT_INT = _matrix("internal")
MATRIX_15MIN_INT_EXT = _matrix("starting")
MATRIX_15MIN_EXT_INT = _matrix("ending")

MATRIX_ALL_FLOWS = _with("""
SELECT o.flow, o.CentroidID_O, o.CentroidID_D, t.dt_15, count(*) AS count
FROM od o JOIN labels t ON t.start_time = o.start_time
WHERE o.CentroidID_O IS NOT NULL AND o.CentroidID_D IS NOT NULL
GROUP BY o.flow, o.CentroidID_O, o.CentroidID_D, t.dt_15""")

OD_COUNTS_DAILY = _with("""
SELECT o.flow, o.CentroidID_O, o.CentroidID_D, t.local_date, count(*) AS count
FROM od o JOIN labels t ON t.start_time = o.start_time
WHERE o.CentroidID_O IS NOT NULL AND o.CentroidID_D IS NOT NULL
GROUP BY o.flow, o.CentroidID_O, o.CentroidID_D, t.local_date""")

LEG_OBJECT_IDS = _with("""
SELECT flow, OBJECTID, file_name, line_no, leg_id FROM legs_n""")

START_TIME_PARSE = _with("""
SELECT d.start_time, t.start_ts, t.start_ts IS NOT NULL AS valid
FROM (SELECT DISTINCT start_time FROM trip_legs WHERE start_time IS NOT NULL) d
LEFT JOIN times t USING (start_time)""")

INTERVAL_LABELS = _with("""
SELECT start_time, interval_utc, dt_15 FROM labels""")

ZONE_ID_COERCION = rf"""
SELECT zone_id, layer, CentroidID AS raw,
       CASE WHEN regexp_matches(coalesce(CentroidID, ''), '{_ID_RE}')
            THEN CAST(regexp_extract(CentroidID, '{_ID_RE}', 1) AS BIGINT) END AS centroid_id,
       regexp_matches(coalesce(CentroidID, ''), '{_ID_RE}') AS valid
FROM zones"""

ENDPOINT_ZONE_MATCHES = _with("""
SELECT h.flow, h.OBJECTID, h.side AS "end", zu.layer, h.zone_id, zu.cid AS centroid_id
FROM hits h JOIN zu USING (zone_id)""")
