"""Reference SQL (DuckDB dialect) for the finance jobs, used by the tests.

Each constant states what one job returns for March 2024 over tables
registered under their own names. The SQL is written independently of the
Spark plans: scoping uses correlated ``EXISTS`` per entity instead of joins on
pre-aggregated keys, so the two agreeing is a real check.
"""

# Cleaning shared by every finance statement: trim, typed dates and amounts,
# latest ledger export, unit mapping and aliasing.
CLEAN_SOURCES = r"""
WITH
ledger_latest AS (
  SELECT * FROM ledger_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC) = 1
),
ledger_trim AS (
  SELECT *,
    regexp_replace(bu, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g') AS bu_t,
    regexp_replace(regexp_replace(regexp_replace(txn_date, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g'),
      '\s+', ' ', 'g'), '[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(\s*[AaPp][Mm])?(\s*([Zz]|UTC|GMT|[+-]\d{2}:?\d{2}))?$', '') AS d_t,
    regexp_replace(credit, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g') AS c_t
  FROM ledger_latest
),
ledger_typed AS (
  SELECT line_id, exported_at, upper(bu_t) AS bu,
    coalesce(
      CASE WHEN regexp_full_match(d_t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d_t, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(d_t, '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(d_t, '%m/%d/%y') END,
      CASE WHEN regexp_full_match(d_t, '\d{1,2}/\d{1,2}/\d{4}') THEN coalesce(try_strptime(d_t, '%m/%d/%Y'), try_strptime(d_t, '%d/%m/%Y')) END,
      CASE WHEN regexp_full_match(d_t, '\d{8}') THEN try_strptime(d_t, '%Y%m%d') END,
      CASE WHEN regexp_full_match(d_t, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(d_t, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(d_t, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(d_t, '%b %d, %Y') END
    )::DATE AS txn_date,
    coalesce(upper(regexp_replace(entity, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')), '') AS entity,
    coalesce(upper(regexp_replace(remarks, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')), '') AS remarks,
    coalesce(CASE WHEN regexp_full_match(c_t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(c_t AS DECIMAL(18,2)) END,
             0)::DECIMAL(18,2) AS credit,
    txn_type,
    (bu_t IS NULL OR bu_t = '' OR upper(bu_t) = 'NAN') AS missing_bu
  FROM ledger_trim
),
ledger_clean AS (
  SELECT line_id, exported_at, bu, txn_date,
    CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
    entity, remarks, credit, txn_type,
    CASE WHEN missing_bu OR txn_date IS NULL THEN 'rejected' ELSE 'clean' END AS status,
    CASE WHEN missing_bu AND txn_date IS NULL THEN 'Missing BU Unparseable Date'
         WHEN missing_bu THEN 'Missing BU'
         WHEN txn_date IS NULL THEN 'Unparseable Date' END AS drop_reason
  FROM ledger_typed
),
mapping_rows AS (
  SELECT upper(regexp_replace(bu, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')) AS bu,
         regexp_replace(upper(account_name), '[ \t\n\r\f\v\xa0.,\-/&'']', '', 'g') AS account_key
  FROM unit_accounts
  WHERE coalesce(upper(regexp_replace(bu, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')), '') NOT IN ('', 'NAN')
    AND coalesce(upper(regexp_replace(account_name, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')), '') NOT IN ('', 'NAN')
),
unit_map AS (
  SELECT account_key,
    CASE WHEN count(DISTINCT bu) = 1 THEN min(bu) END AS bu,
    CAST(count(DISTINCT bu) AS INTEGER) AS n_units,
    CASE WHEN count(DISTINCT bu) = 1 THEN 'mapped' ELSE 'conflict' END AS status
  FROM mapping_rows GROUP BY account_key
),
bank_one AS (
  SELECT * FROM bank_lines QUALIFY row_number() OVER (PARTITION BY bank_line_id) = 1
),
bank_trim AS (
  SELECT bank_line_id,
    upper(regexp_replace(account_name, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')) AS account_name,
    regexp_replace(regexp_replace(regexp_replace(txn_date, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g'),
      '\s+', ' ', 'g'), '[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(\s*[AaPp][Mm])?(\s*([Zz]|UTC|GMT|[+-]\d{2}:?\d{2}))?$', '') AS d_t,
    coalesce(upper(regexp_replace(remarks, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')), '') AS remarks,
    regexp_replace(credit, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g') AS c_t
  FROM bank_one
),
bank_typed AS (
  SELECT bank_line_id, account_name,
    regexp_replace(account_name, '[ \t\n\r\f\v\xa0.,\-/&'']', '', 'g') AS account_key,
    coalesce(
      CASE WHEN regexp_full_match(d_t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d_t, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(d_t, '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(d_t, '%m/%d/%y') END,
      CASE WHEN regexp_full_match(d_t, '\d{1,2}/\d{1,2}/\d{4}') THEN coalesce(try_strptime(d_t, '%m/%d/%Y'), try_strptime(d_t, '%d/%m/%Y')) END,
      CASE WHEN regexp_full_match(d_t, '\d{8}') THEN try_strptime(d_t, '%Y%m%d') END,
      CASE WHEN regexp_full_match(d_t, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(d_t, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(d_t, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(d_t, '%b %d, %Y') END
    )::DATE AS txn_date,
    remarks,
    coalesce(CASE WHEN regexp_full_match(c_t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(c_t AS DECIMAL(18,2)) END,
             0)::DECIMAL(18,2) AS credit
  FROM bank_trim
),
bank_clean AS (
  SELECT b.bank_line_id, b.account_name, b.account_key,
    CASE WHEN st = 'clean' THEN m.bu END AS bu,
    b.txn_date, CAST(year(b.txn_date) AS INTEGER) AS year, CAST(month(b.txn_date) AS INTEGER) AS month,
    b.remarks, b.credit, st AS status
  FROM (
    SELECT bt.*, CASE
      WHEN bt.account_name IS NULL OR bt.account_name = '' OR bt.txn_date IS NULL THEN 'missing'
      WHEN bt.credit = 0 THEN 'zero'
      WHEN position('CASH CONCENTRATION' IN upper(bt.remarks)) > 0 THEN 'noise'
      WHEN NOT EXISTS (SELECT 1 FROM unit_map u WHERE u.account_key = bt.account_key AND u.status = 'mapped') THEN 'unmapped'
      ELSE 'clean' END AS st
    FROM bank_typed bt
  ) b
  LEFT JOIN unit_map m ON m.account_key = b.account_key AND m.status = 'mapped'
),
alias_map AS (
  SELECT upper(regexp_replace(alias, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')) AS alias_key, min(bu) AS target
  FROM unit_aliases GROUP BY 1
),
dep_trim AS (
  SELECT d.deposit_id,
    coalesce(a.target, upper(regexp_replace(d.bu, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g'))) AS bu,
    regexp_replace(regexp_replace(regexp_replace(d.deposit_date, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g'),
      '\s+', ' ', 'g'), '[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(\s*[AaPp][Mm])?(\s*([Zz]|UTC|GMT|[+-]\d{2}:?\d{2}))?$', '') AS d_t,
    regexp_replace(d.amount, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g') AS c_t,
    coalesce(upper(regexp_replace(d.notes, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g')), '') AS remarks
  FROM deposit_lines d
  LEFT JOIN alias_map a ON a.alias_key = upper(regexp_replace(d.bu, '^[ \t\n\r\f\v\xa0]+|[ \t\n\r\f\v\xa0]+$', '', 'g'))
),
dep_typed AS (
  SELECT deposit_id, bu,
    coalesce(
      CASE WHEN regexp_full_match(d_t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d_t, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(d_t, '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(d_t, '%m/%d/%y') END,
      CASE WHEN regexp_full_match(d_t, '\d{1,2}/\d{1,2}/\d{4}') THEN coalesce(try_strptime(d_t, '%m/%d/%Y'), try_strptime(d_t, '%d/%m/%Y')) END,
      CASE WHEN regexp_full_match(d_t, '\d{8}') THEN try_strptime(d_t, '%Y%m%d') END,
      CASE WHEN regexp_full_match(d_t, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(d_t, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(d_t, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(d_t, '%b %d, %Y') END
    )::DATE AS deposit_date,
    coalesce(CASE WHEN regexp_full_match(c_t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(c_t AS DECIMAL(18,2)) END,
             0)::DECIMAL(18,2) AS amount,
    remarks
  FROM dep_trim
),
deposits_clean AS (
  SELECT deposit_id, bu, deposit_date,
    CAST(year(deposit_date) AS INTEGER) AS year, CAST(month(deposit_date) AS INTEGER) AS month,
    amount, remarks,
    CASE WHEN bu IS NULL OR bu = '' OR bu = 'NAN' OR deposit_date IS NULL THEN 'missing'
         WHEN position('ORIG CO NAME' IN remarks) = 0 THEN 'no_token'
         ELSE 'clean' END AS status
  FROM dep_typed
)
"""

# Two-way and three-way scoping for one month, stated per entity.
RECON_MARCH_2024 = CLEAN_SOURCES + r""",
L AS (
  SELECT * FROM ledger_clean
  WHERE status = 'clean' AND year = 2024 AND month = 3 AND position('ORIG CO NAME' IN remarks) > 0 AND entity <> ''
),
Bs AS (
  SELECT * FROM bank_clean
  WHERE status = 'clean' AND year = 2024 AND month = 3 AND position('ORIG CO NAME' IN remarks) > 0
),
Ds AS (
  SELECT * FROM deposits_clean
  WHERE status = 'clean' AND year = 2024 AND month = 3 AND position('ORIG CO NAME' IN remarks) > 0
),
ents AS (SELECT DISTINCT entity FROM L),
led_tot AS (SELECT entity, bu, remarks, sum(credit) AS t FROM L GROUP BY ALL),
bank_tot AS (
  SELECT e.entity, b.bu, b.remarks, sum(b.credit) AS t
  FROM ents e, Bs b
  WHERE EXISTS (SELECT 1 FROM L WHERE L.entity = e.entity AND L.bu = b.bu)
    AND EXISTS (SELECT 1 FROM L WHERE L.entity = e.entity AND L.remarks = b.remarks)
  GROUP BY ALL
),
dep_tot AS (
  SELECT e.entity, d.bu, d.remarks, sum(d.amount) AS t
  FROM ents e, Ds d
  WHERE EXISTS (SELECT 1 FROM L WHERE L.entity = e.entity AND L.bu = d.bu)
    AND EXISTS (SELECT 1 FROM L WHERE L.entity = e.entity AND L.remarks = d.remarks)
  GROUP BY ALL
),
keys2 AS (SELECT entity, bu, remarks FROM led_tot UNION SELECT entity, bu, remarks FROM bank_tot),
keys3 AS (SELECT entity, bu, remarks FROM keys2 UNION SELECT entity, bu, remarks FROM dep_tot),
two_way AS (
  SELECT k.entity, 2024 AS year, 3 AS month, k.bu, k.remarks,
    CAST(coalesce(l.t, 0) AS DECIMAL(28,2)) AS ledger_total,
    CAST(coalesce(b.t, 0) AS DECIMAL(28,2)) AS bank_total,
    CAST(coalesce(l.t, 0) - coalesce(b.t, 0) AS DECIMAL(28,2)) AS variance
  FROM keys2 k
  LEFT JOIN led_tot l USING (entity, bu, remarks)
  LEFT JOIN bank_tot b USING (entity, bu, remarks)
),
three_way AS (
  SELECT k.entity, 2024 AS year, 3 AS month, k.bu, k.remarks,
    CAST(coalesce(l.t, 0) AS DECIMAL(28,2)) AS ledger_total,
    CAST(coalesce(b.t, 0) AS DECIMAL(28,2)) AS bank_total,
    CAST(coalesce(d.t, 0) AS DECIMAL(28,2)) AS deposits_total,
    CASE WHEN coalesce(l.t, 0) = coalesce(b.t, 0) AND coalesce(b.t, 0) = coalesce(d.t, 0)
         THEN 'Match' ELSE 'Mismatch' END AS result
  FROM keys3 k
  LEFT JOIN led_tot l USING (entity, bu, remarks)
  LEFT JOIN bank_tot b USING (entity, bu, remarks)
  LEFT JOIN dep_tot d USING (entity, bu, remarks)
)
"""

LOAD_LEDGER_EXPORTS_SQL = CLEAN_SOURCES + "SELECT * FROM ledger_clean"

UNIT_MAPPING_SQL = CLEAN_SOURCES + "SELECT account_key, bu, n_units, status FROM unit_map"

LOAD_BANK_STATEMENTS_SQL = CLEAN_SOURCES + "SELECT * FROM bank_clean"

LOAD_DEPOSITS_SQL = CLEAN_SOURCES + "SELECT * FROM deposits_clean"

INGEST_HEALTH_SQL = CLEAN_SOURCES + """
SELECT 'ledger' AS source, count(*) AS found, count(*) FILTER (WHERE status = 'clean') AS ingested,
       count(*) FILTER (WHERE status <> 'clean') AS skipped FROM ledger_clean
UNION ALL
SELECT 'bank', count(*), count(*) FILTER (WHERE status = 'clean'),
       count(*) FILTER (WHERE status IN ('missing', 'zero', 'noise', 'unmapped')) FROM bank_clean
UNION ALL
SELECT 'deposits', count(*), count(*) FILTER (WHERE status = 'clean'),
       count(*) FILTER (WHERE status <> 'clean') FROM deposits_clean
"""

MAPPING_COVERAGE_SQL = CLEAN_SOURCES + """
SELECT mapped, unmapped,
  CASE WHEN mapped + unmapped = 0 THEN 0.0 ELSE mapped::DOUBLE / (mapped + unmapped)::DOUBLE * 100.0 END AS coverage_pct
FROM (SELECT count(*) FILTER (WHERE status = 'clean') AS mapped,
             count(*) FILTER (WHERE status = 'unmapped') AS unmapped FROM bank_clean)
"""

LEDGER_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM ledger_lines),
g AS (
  SELECT line_id,
    count(DISTINCT exported_at) AS n_versions,
    count(DISTINCT {'bu': bu, 'txn_date': txn_date, 'entity': entity, 'remarks': remarks, 'credit': credit,
                    'txn_type': txn_type, 'class_name': class_name}) AS n_contents,
    min(exported_at) AS first_exported_at, max(exported_at) AS latest_exported_at
  FROM v GROUP BY line_id
)
SELECT g.line_id, CAST(g.n_versions AS INTEGER) AS n_versions, g.first_exported_at, g.latest_exported_at,
  f.bu AS first_bu, l.bu AS latest_bu, f.credit AS first_credit, l.credit AS latest_credit
FROM g
JOIN (SELECT DISTINCT line_id, exported_at, bu, credit FROM v) f
  ON f.line_id = g.line_id AND f.exported_at = g.first_exported_at
JOIN (SELECT DISTINCT line_id, exported_at, bu, credit FROM v) l
  ON l.line_id = g.line_id AND l.exported_at = g.latest_exported_at
WHERE g.n_versions >= 2 AND g.n_contents >= 2
"""

RECONCILE_LEDGER_BANK_SQL = RECON_MARCH_2024 + "SELECT * FROM two_way"

RECONCILE_THREE_WAY_SQL = RECON_MARCH_2024 + "SELECT * FROM three_way"

MISMATCHED_RECON_VIEW_SQL = RECON_MARCH_2024 + """
SELECT entity, bu, remarks, ledger_total, bank_total, deposits_total,
  CAST(ledger_total - bank_total AS DECIMAL(28,2)) AS variance, result
FROM three_way WHERE result = 'Mismatch'
"""

GROUPS_OVER_THRESHOLD_SQL = RECON_MARCH_2024 + """
SELECT entity, bu, remarks, ledger_total, bank_total, variance, CAST(abs(variance) AS DECIMAL(28,2)) AS abs_variance
FROM two_way WHERE abs(variance) > 1000.00
"""

ONE_SIDED_GROUPS_SQL = RECON_MARCH_2024 + """
SELECT entity, bu, remarks, 'bank_only' AS side, ledger_total, bank_total, variance FROM two_way WHERE ledger_total = 0
UNION ALL
SELECT entity, bu, remarks, 'ledger_only', ledger_total, bank_total, variance FROM two_way WHERE bank_total = 0
"""

TOP_VARIANCES_SQL = RECON_MARCH_2024 + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(variance) DESC, entity, bu, remarks) AS INTEGER) AS rank,
    entity, bu, remarks, ledger_total, bank_total, variance
  FROM two_way) WHERE rank <= 5
"""

RECON_TOTALS_SQL = RECON_MARCH_2024 + """
SELECT a.ledger_total, a.bank_total, a.deposits_total,
  CASE WHEN a.bank_total = 0 THEN 0.0 ELSE a.deposits_total::DOUBLE / a.bank_total::DOUBLE * 100.0 END AS coverage_pct,
  a.match_count, a.mismatch_count,
  CASE WHEN a.match_count + a.mismatch_count = 0 THEN 0.0
       ELSE a.match_count::DOUBLE / (a.match_count + a.mismatch_count)::DOUBLE * 100.0 END AS match_pct,
  b.total_variance,
  CASE WHEN b.ledger_total = 0 THEN 0.0 ELSE b.total_variance::DOUBLE / b.ledger_total::DOUBLE * 100.0 END AS variance_pct
FROM (
  SELECT CAST(coalesce(sum(ledger_total), 0) AS DECIMAL(28,2)) AS ledger_total,
         CAST(coalesce(sum(bank_total), 0) AS DECIMAL(28,2)) AS bank_total,
         CAST(coalesce(sum(deposits_total), 0) AS DECIMAL(28,2)) AS deposits_total,
         count(*) FILTER (WHERE result = 'Match') AS match_count,
         count(*) FILTER (WHERE result = 'Mismatch') AS mismatch_count
  FROM three_way) a,
 (SELECT CAST(coalesce(sum(variance), 0) AS DECIMAL(28,2)) AS total_variance,
         CAST(coalesce(sum(ledger_total), 0) AS DECIMAL(28,2)) AS ledger_total
  FROM two_way) b
"""

RECON_MATCH_RATES_SQL = RECON_MARCH_2024 + """
SELECT eligible AS eligible_groups, matched AS matched_groups, mismatched AS mismatched_groups,
  CASE WHEN eligible = 0 THEN 0.0 ELSE matched::DOUBLE / eligible::DOUBLE * 100.0 END AS match_rate,
  mismatched AS variance_groups,
  CASE WHEN eligible = 0 THEN 0.0 ELSE 100.0 - matched::DOUBLE / eligible::DOUBLE * 100.0 END AS variance_rate
FROM (
  SELECT count(*) FILTER (WHERE abs(ledger_total) + abs(bank_total) + abs(deposits_total) <> 0) AS eligible,
         count(*) FILTER (WHERE abs(ledger_total) + abs(bank_total) + abs(deposits_total) <> 0 AND result = 'Match') AS matched,
         count(*) FILTER (WHERE abs(ledger_total) + abs(bank_total) + abs(deposits_total) <> 0 AND result = 'Mismatch') AS mismatched
  FROM three_way)
"""

RECON_DIGEST_SQL = RECON_MARCH_2024 + """
SELECT ledger_total, bank_total, total_variance,
  CASE WHEN ledger_total = 0 THEN 0.0 ELSE total_variance::DOUBLE / ledger_total::DOUBLE * 100.0 END AS variance_pct,
  n_groups, n_matched, n_varying, n_bank_only, n_ledger_only
FROM (
  SELECT CAST(coalesce(sum(ledger_total), 0) AS DECIMAL(28,2)) AS ledger_total,
         CAST(coalesce(sum(bank_total), 0) AS DECIMAL(28,2)) AS bank_total,
         CAST(coalesce(sum(variance), 0) AS DECIMAL(28,2)) AS total_variance,
         count(*) AS n_groups,
         count(*) FILTER (WHERE variance = 0) AS n_matched,
         count(*) FILTER (WHERE variance <> 0) AS n_varying,
         count(*) FILTER (WHERE ledger_total = 0) AS n_bank_only,
         count(*) FILTER (WHERE bank_total = 0) AS n_ledger_only
  FROM two_way)
"""

RECONCILE_ALL_PERIODS_SQL = CLEAN_SOURCES + r""",
L AS (SELECT * FROM ledger_clean WHERE status = 'clean' AND year IS NOT NULL
        AND position('ORIG CO NAME' IN remarks) > 0 AND entity <> ''),
Bs AS (SELECT * FROM bank_clean WHERE status = 'clean' AND year IS NOT NULL AND position('ORIG CO NAME' IN remarks) > 0),
Ds AS (SELECT * FROM deposits_clean WHERE status = 'clean' AND year IS NOT NULL AND position('ORIG CO NAME' IN remarks) > 0),
ents AS (SELECT DISTINCT year, month, entity FROM L),
led_tot AS (SELECT year, month, entity, bu, remarks, sum(credit) AS t FROM L GROUP BY ALL),
bank_tot AS (
  SELECT e.year, e.month, e.entity, b.bu, b.remarks, sum(b.credit) AS t
  FROM ents e JOIN Bs b ON b.year = e.year AND b.month = e.month
  WHERE EXISTS (SELECT 1 FROM L WHERE L.year = e.year AND L.month = e.month AND L.entity = e.entity AND L.bu = b.bu)
    AND EXISTS (SELECT 1 FROM L WHERE L.year = e.year AND L.month = e.month AND L.entity = e.entity AND L.remarks = b.remarks)
  GROUP BY ALL
),
dep_tot AS (
  SELECT e.year, e.month, e.entity, d.bu, d.remarks, sum(d.amount) AS t
  FROM ents e JOIN Ds d ON d.year = e.year AND d.month = e.month
  WHERE EXISTS (SELECT 1 FROM L WHERE L.year = e.year AND L.month = e.month AND L.entity = e.entity AND L.bu = d.bu)
    AND EXISTS (SELECT 1 FROM L WHERE L.year = e.year AND L.month = e.month AND L.entity = e.entity AND L.remarks = d.remarks)
  GROUP BY ALL
),
keys AS (SELECT year, month, entity, bu, remarks FROM led_tot
         UNION SELECT year, month, entity, bu, remarks FROM bank_tot
         UNION SELECT year, month, entity, bu, remarks FROM dep_tot)
SELECT k.entity, k.year, k.month, k.bu, k.remarks,
  CAST(coalesce(l.t, 0) AS DECIMAL(28,2)) AS ledger_total,
  CAST(coalesce(b.t, 0) AS DECIMAL(28,2)) AS bank_total,
  CAST(coalesce(d.t, 0) AS DECIMAL(28,2)) AS deposits_total,
  CASE WHEN coalesce(l.t, 0) = coalesce(b.t, 0) AND coalesce(b.t, 0) = coalesce(d.t, 0) THEN 'Match' ELSE 'Mismatch' END AS result
FROM keys k
LEFT JOIN led_tot l USING (year, month, entity, bu, remarks)
LEFT JOIN bank_tot b USING (year, month, entity, bu, remarks)
LEFT JOIN dep_tot d USING (year, month, entity, bu, remarks)
"""

DRILL_DOWN_TRANSACTIONS_SQL = RECON_MARCH_2024 + r""",
q AS (
  SELECT row_number() OVER (ORDER BY entity, bu, remarks) AS question_id,
    'Why is ' || bu || ' off for ' || regexp_extract(remarks, 'ORIG CO NAME:[^A-Za-z0-9]*([A-Za-z0-9]+)', 1) || '?'
      AS question
  FROM two_way WHERE variance <> 0
),
rb AS (
  SELECT q.question_id, min(t.bu) AS r_bu FROM q, (SELECT DISTINCT bu FROM two_way) t
  WHERE contains(upper(q.question), upper(t.bu)) GROUP BY 1
),
rr AS (
  SELECT q.question_id, min(t.remarks) AS r_rem FROM q, (SELECT DISTINCT remarks FROM two_way) t
  WHERE EXISTS (
    SELECT 1 FROM unnest(regexp_extract_all(upper(t.remarks), '[A-Za-z0-9]+')) AS u(w)
    WHERE length(w) > 3 AND w NOT IN ('ORIG', 'NAME')
      AND list_contains(regexp_extract_all(upper(q.question), '[A-Za-z0-9]+'), w))
  GROUP BY 1
),
res AS (
  SELECT q.question_id, rb.r_bu, rr.r_rem FROM q LEFT JOIN rb USING (question_id) LEFT JOIN rr USING (question_id)
  WHERE rb.r_bu IS NOT NULL OR rr.r_rem IS NOT NULL
),
lines AS (
  SELECT 'ledger' AS side, line_id, bu, remarks, txn_date, credit FROM ledger_clean
  WHERE status = 'clean' AND year = 2024 AND month = 3 AND contains(remarks, 'ORIG CO NAME')
  UNION ALL
  SELECT 'bank', bank_line_id, bu, remarks, txn_date, credit FROM bank_clean
  WHERE status = 'clean' AND year = 2024 AND month = 3 AND contains(remarks, 'ORIG CO NAME')
)
SELECT res.question_id, l.side, l.line_id, l.bu, l.remarks, l.txn_date, l.credit
FROM res JOIN lines l ON (res.r_bu IS NULL OR l.bu = res.r_bu) AND (res.r_rem IS NULL OR l.remarks = res.r_rem)
"""
