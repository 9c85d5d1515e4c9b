"""Reference SQL (DuckDB dialect) for the review verdict job, used by the tests."""

REVIEW_VERDICTS_SQL = r"""
SELECT output_id, run_id, iteration,
  CASE WHEN (contains(t, 'critical') AND NOT contains(t, 'no critical'))
         OR (contains(t, 'major') AND NOT contains(t, 'no major'))
         OR contains(t, '- bug') OR contains(t, '- error') THEN 'FAIL'
       WHEN regexp_matches(t, 'no issues|looks good|well written|clean code|no bugs|no errors found|no critical|overall good|no major issues|passes review|code is correct')
         THEN 'PASS'
       ELSE 'FAIL' END AS verdict
FROM (SELECT output_id, run_id, iteration, lower(text) AS t FROM agent_outputs WHERE kind = 'review')
"""
