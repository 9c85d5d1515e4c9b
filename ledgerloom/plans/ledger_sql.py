"""Reference SQL (DuckDB dialect) for the ledger analytics, carrier-group and statement jobs.

Each constant states, over tables registered under their own names, what the
job of the same name returns with its default parameters (March 2024,
carrier group 'Group A'). Used by the tests as an independent statement of
the rules.
"""

from ledgerloom.plans.finance_sql import CLEAN_SOURCES, RECON_MARCH_2024


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\n\\r\\f\\v\\xa0]+|[ \\t\\n\\r\\f\\v\\xa0]+$', '', 'g')"


_WINDOW = r""",
ym AS (SELECT DISTINCT year, month FROM ledger_clean WHERE status = 'clean' AND year IS NOT NULL),
tw AS (
  SELECT year, months[len(months)] AS partial_month, months[1:len(months) - 1] AS complete_months,
    CAST(len(months) - 1 AS INTEGER) AS num_complete, len(months) - 1 >= 3 AS sufficient
  FROM (SELECT year, list(month ORDER BY month) AS months FROM ym
        WHERE year = (SELECT max(year) FROM ym) GROUP BY year)
),
mt AS (
  SELECT l.entity, l.bu, l.month, sum(l.credit) AS s
  FROM ledger_clean l JOIN tw ON l.year = tw.year WHERE l.status = 'clean' GROUP BY ALL
)
"""

TREND_WINDOW_SQL = CLEAN_SOURCES + _WINDOW + "SELECT * FROM tw"

MONTHLY_PIVOT_SQL = CLEAN_SOURCES + _WINDOW + (
    "SELECT entity, bu, "
    + ", ".join(f"CAST(max(s) FILTER (WHERE month = {m}) AS DECIMAL(28,2)) AS m{m:02d}" for m in range(1, 13))
    + " FROM mt GROUP BY entity, bu"
)

_CLASSIFIED = _WINDOW + r""",
series AS (
  SELECT mt.entity, mt.bu,
    coalesce(list(mt.s ORDER BY mt.month) FILTER (WHERE list_contains(tw.complete_months, mt.month)), []) AS v
  FROM mt, tw WHERE tw.sufficient GROUP BY mt.entity, mt.bu
),
classified AS (
  SELECT entity, bu,
    CASE WHEN len(v) < 3 THEN 'N/A'
         WHEN len(list_filter(d, lambda x: x > 0)) > 0 AND len(list_filter(d, lambda x: x < 0)) > 0 THEN 'MIXED'
         WHEN len(list_filter(d, lambda x: x < 0)) > 0 THEN 'DECREASING'
         WHEN len(list_filter(d, lambda x: x > 0)) > 0 THEN 'INCREASING'
         ELSE 'FLAT' END AS trend,
    CAST(len(v) AS INTEGER) AS n_complete,
    CASE WHEN len(v) >= 3 THEN CAST(v[len(v)] - v[1] AS DECIMAL(28,2)) END AS change,
    CASE WHEN len(v) >= 3 THEN (CASE WHEN v[1] = 0 THEN 0.0
         ELSE round_even(CAST(v[len(v)] - v[1] AS DOUBLE) / CAST(v[1] AS DOUBLE) * 100, 1) END) END AS change_pct
  FROM (SELECT *, list_transform(range(1, greatest(len(v), 2)), lambda i: v[i + 1] - v[i]) AS d FROM series)
)
"""

CLASSIFY_TREND_SQL = CLEAN_SOURCES + _CLASSIFIED + "SELECT * FROM classified"

TOP_TRENDS_SQL = CLEAN_SOURCES + _CLASSIFIED + r"""
SELECT * FROM (
  SELECT trend AS direction,
    CAST(row_number() OVER (PARTITION BY trend
      ORDER BY CASE WHEN trend = 'DECREASING' THEN change ELSE -change END, entity, bu) AS INTEGER) AS rank,
    entity, bu, change, change_pct
  FROM classified WHERE trend IN ('DECREASING', 'INCREASING'))
WHERE rank <= 10
"""

FLAG_ROUND_AMOUNTS_SQL = CLEAN_SOURCES + r"""
SELECT line_id, bu, txn_date, entity, remarks, credit FROM ledger_clean
WHERE status = 'clean' AND year = 2024 AND month = 3 AND credit >= 500
  AND CAST(credit * 100 AS BIGINT) % 50000 = 0
"""

_MATERIALITY = r""",
mat AS (
  SELECT bu, entity, entity_total, bu_total,
    CASE WHEN bu_total <> 0 THEN round_even(CAST(entity_total AS DOUBLE) / CAST(bu_total AS DOUBLE) * 100, 2) END
      AS materiality_pct
  FROM (
    SELECT bu, entity, CAST(sum(credit) AS DECIMAL(28,2)) AS entity_total,
      CAST(sum(sum(credit)) OVER (PARTITION BY bu) AS DECIMAL(28,2)) AS bu_total
    FROM ledger_clean
    WHERE status = 'clean' AND year = 2024 AND month = 3 AND contains(remarks, 'ORIG CO NAME')
    GROUP BY bu, entity)
)
"""

UNIT_MATERIALITY_SQL = CLEAN_SOURCES + _MATERIALITY + "SELECT * FROM mat"

BAND_MATERIALITY_SQL = CLEAN_SOURCES + _MATERIALITY + r"""
SELECT bu, entity, materiality_pct,
  CASE WHEN materiality_pct >= 50 THEN 'dominant' WHEN materiality_pct >= 10 THEN 'notable' ELSE 'low' END AS band
FROM mat
"""

_SECTIONS = f""",
st AS (SELECT path, line_no, line FROM inbox_lines WHERE starts_with(path, 'statements/')),
sections AS (
  SELECT b.path, b.line_no AS header_line, substr({_trim('b.line')}, 3) AS agency
  FROM st a JOIN st b ON b.path = a.path AND b.line_no = a.line_no + 3
  WHERE contains(a.line, '(800) 555-0142') AND starts_with({_trim('b.line')}, '1 ')
)
"""

INDEX_STATEMENT_SECTIONS_SQL = "WITH dummy AS (SELECT 1)" + _SECTIONS + "SELECT * FROM sections"

SPLIT_STATEMENTS_SQL = "WITH dummy AS (SELECT 1)" + _SECTIONS + f""",
ends AS (
  SELECT s.path, s.header_line, s.agency,
    (SELECT min(c.line_no) FROM st c WHERE c.path = s.path AND c.line_no > s.header_line
       AND starts_with({_trim('c.line')}, '(800) 555-0142')) AS end_line
  FROM sections s
)
SELECT e.agency, e.path, e.header_line, l.line_no, l.line
FROM ends e JOIN st l ON l.path = e.path AND l.line_no >= e.header_line
  AND (e.end_line IS NULL OR l.line_no < e.end_line)
"""

DISTINCT_DIMENSIONS_SQL = CLEAN_SOURCES + _SECTIONS + r"""
SELECT DISTINCT 'entity' AS dimension, entity AS value FROM ledger_clean WHERE status = 'clean' AND entity <> ''
UNION SELECT DISTINCT 'bu', bu FROM ledger_clean WHERE status = 'clean'
UNION SELECT DISTINCT 'agency', agency FROM sections
"""

SCAN_QUESTIONS_SQL = f"""
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) AS INTEGER) AS query_id, q AS question
FROM (SELECT path, line_no, {_trim('line')} AS q FROM inbox_lines WHERE starts_with(path, 'questions/'))
WHERE q <> ''
"""

TAG_QUESTIONS_SQL = f"""
SELECT path, line_no, q AS question,
  CASE WHEN regexp_matches(lower(q), 'total|sum|how much|how many|count|which bu|which cg|list|show|highest|lowest|largest|smallest|top|bottom|positive|negative|zero|matched|unmatched|variance|over|under|above|below|ledger|bank|filter|where|rank')
       THEN 'lookup' ELSE 'analysis' END AS intent,
  regexp_matches(lower(q), 'why|reason|cause|explain|where does|what caused|extra row|missing|what is the difference|break down') AS is_why
FROM (SELECT path, line_no, {_trim('line')} AS q FROM inbox_lines WHERE starts_with(path, 'questions/'))
WHERE q <> ''
"""

VALIDATE_CARRIER_GROUPS_SQL = f"""
SELECT group_name, status, n_members, bool_and(status = 'ok') OVER () AS file_valid
FROM (
  SELECT group_name,
    CASE WHEN {_trim('group_name')} = '' THEN 'blank_name' WHEN members IS NULL THEN 'not_a_list'
         WHEN n = 0 THEN 'empty_list' ELSE 'ok' END AS status,
    n AS n_members
  FROM (SELECT group_name, members,
          CAST(coalesce(len(list_distinct(list_filter(list_transform(members, lambda m: {_trim('m')}),
                                                      lambda m: m IS NOT NULL AND m <> ''))), 0) AS INTEGER) AS n
        FROM carrier_groups))
"""

_RESOLVED = f""",
mk AS (
  SELECT DISTINCT {_trim('g.group_name')} AS group_name,
    upper(regexp_replace(coalesce(u.m, ''), '[^A-Za-z0-9]+', '', 'g')) AS member_key
  FROM carrier_groups g, unnest(g.members) AS u(m)
  WHERE {_trim('g.group_name')} <> '' AND g.members IS NOT NULL
),
ei AS (
  SELECT upper(regexp_replace(entity, '[^A-Za-z0-9]+', '', 'g')) AS member_key, max(entity) AS matched_entity
  FROM (SELECT DISTINCT entity FROM ledger_clean WHERE status = 'clean') GROUP BY 1
),
resolved AS (
  SELECT group_name, member_key, matched_entity,
    CASE WHEN bool_and(matched_entity IS NOT NULL) OVER (PARTITION BY group_name) THEN 'all'
         WHEN bool_or(matched_entity IS NOT NULL) OVER (PARTITION BY group_name) THEN 'some' ELSE 'none' END
      AS group_status
  FROM mk LEFT JOIN ei USING (member_key) WHERE member_key <> ''
)
"""

RESOLVE_CARRIER_GROUPS_SQL = CLEAN_SOURCES + _RESOLVED + "SELECT * FROM resolved"

RECONCILE_CARRIER_GROUP_SQL = RECON_MARCH_2024 + _RESOLVED + r"""
SELECT 'Group A' AS group_name, * FROM three_way
WHERE entity IN (SELECT matched_entity FROM resolved WHERE group_name = 'Group A' AND matched_entity IS NOT NULL)
"""

SKIPPED_ENTITIES_SQL = CLEAN_SOURCES + _RESOLVED + r"""
SELECT DISTINCT 'Group A' AS group_name, r.matched_entity AS entity FROM resolved r
WHERE r.group_name = 'Group A' AND r.matched_entity IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger_clean l WHERE l.status = 'clean' AND l.year = 2024 AND l.month = 3
                  AND l.entity = r.matched_entity AND contains(l.remarks, 'ORIG CO NAME'))
"""
