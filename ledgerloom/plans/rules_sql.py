"""Reference SQL (DuckDB dialect) for the rule-matching jobs, used by the tests.

Matches every raw bank and ledger line against every rule directly, without
the pre-aggregation of the Spark plan.
"""


def _t(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\n\\r\\f\\v\\xa0]+|[ \\t\\n\\r\\f\\v\\xa0]+$', '', 'g')"


def _amount(x: str) -> str:
    t = _t(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST({t} AS DECIMAL(18,2)) "
        f"WHEN regexp_full_match({t}, '[+-]?\\d{{1,3}}(,\\d{{3}})+(\\.\\d*)?') "
        f"THEN TRY_CAST(replace({t}, ',', '') AS DECIMAL(18,2)) END, 0)"
    )


_RULES = f"""
WITH rules AS (
  SELECT line_no AS rule_id,
    {', '.join(f"coalesce({_t(f'string_split(line, \',\')[{i}]')}, '') AS f{i}" for i in range(1, 7))}
  FROM match_rules WHERE {_t('line')} <> ''
),
bank AS (
  SELECT upper(coalesce(account_name, '')) AS acct, upper(coalesce(remarks, '')) AS rem, {_amount('credit')} AS credit
  FROM (SELECT * FROM bank_lines QUALIFY row_number() OVER (PARTITION BY bank_line_id) = 1)
),
led AS (
  SELECT upper(coalesce(class_name, '')) AS cls, upper(coalesce(entity, '')) AS ent, txn_type, {_amount('credit')} AS credit
  FROM (SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC) = 1)
),
bt AS (
  SELECT r.rule_id,
    sum(CASE WHEN r.f2 <> '' AND contains(b.rem, upper(r.f2)) THEN b.credit ELSE 0 END) AS s1,
    sum(CASE WHEN r.f3 <> '' AND contains(b.rem, upper(r.f3)) THEN b.credit ELSE 0 END) AS s2,
    sum(CASE WHEN r.f4 <> '' AND contains(b.rem, upper(r.f4)) THEN b.credit ELSE 0 END) AS s3
  FROM rules r JOIN bank b ON contains(b.acct, upper(r.f1)) GROUP BY r.rule_id
),
lt AS (
  SELECT r.rule_id,
    sum(CASE WHEN l.txn_type = 'Cash Receipt' THEN l.credit ELSE 0 END) AS cash,
    sum(CASE WHEN l.txn_type = 'Journal' THEN l.credit ELSE 0 END) AS journal,
    sum(l.credit) AS total
  FROM rules r JOIN led l ON contains(l.cls, upper(r.f5)) AND contains(l.ent, upper(r.f6)) GROUP BY r.rule_id
),
rr AS (
  SELECT CAST(r.rule_id AS INTEGER) AS rule_id, upper(r.f5) AS bu, upper(r.f6) AS carrier,
    CAST(coalesce(bt.s1, 0) AS DECIMAL(28,2)) AS slot1_total, CAST(coalesce(bt.s2, 0) AS DECIMAL(28,2)) AS slot2_total,
    CAST(coalesce(bt.s3, 0) AS DECIMAL(28,2)) AS slot3_total,
    CAST(coalesce(bt.s1, 0) + coalesce(bt.s2, 0) + coalesce(bt.s3, 0) AS DECIMAL(28,2)) AS bank_total,
    CAST(coalesce(lt.cash, 0) AS DECIMAL(28,2)) AS cash_total, CAST(coalesce(lt.journal, 0) AS DECIMAL(28,2)) AS journal_total,
    CAST(coalesce(lt.total, 0) AS DECIMAL(28,2)) AS ledger_total,
    CAST(coalesce(lt.total, 0) - (coalesce(bt.s1, 0) + coalesce(bt.s2, 0) + coalesce(bt.s3, 0)) AS DECIMAL(28,2)) AS difference
  FROM rules r LEFT JOIN bt USING (rule_id) LEFT JOIN lt USING (rule_id)
)
"""

RULE_RECONCILE_SQL = _RULES + "SELECT * FROM rr"

MERGE_RULE_ACCOUNTS_SQL = _RULES + """
SELECT bu, carrier, CAST(count(*) AS INTEGER) AS n_rules,
  CAST(sum(slot1_total) AS DECIMAL(28,2)) AS slot1_total, CAST(sum(slot2_total) AS DECIMAL(28,2)) AS slot2_total,
  CAST(sum(slot3_total) AS DECIMAL(28,2)) AS slot3_total, CAST(sum(bank_total) AS DECIMAL(28,2)) AS bank_total,
  arg_min(cash_total, rule_id) AS cash_total, arg_min(journal_total, rule_id) AS journal_total,
  arg_min(ledger_total, rule_id) AS ledger_total,
  CAST(arg_min(ledger_total, rule_id) - sum(bank_total) AS DECIMAL(28,2)) AS difference
FROM rr GROUP BY bu, carrier
"""

RULE_RUN_COUNTS_SQL = f"""
SELECT (SELECT count(DISTINCT bank_line_id) FROM bank_lines) AS bank_rows,
  (SELECT count(DISTINCT line_id) FROM ledger_lines) AS ledger_rows,
  (SELECT count(*) FROM match_rules WHERE {_t('line')} <> '') AS rule_count
"""
