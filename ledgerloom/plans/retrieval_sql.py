"""Reference SQL (DuckDB dialect) for the retrieval jobs, used by the tests.

Chunks are cut from each document's fully joined text here (the Spark job
never builds that string), BM25 is summed per chunk directly, and exact
neighbours come from an all-pairs self join, so each statement is an
independent check. Scores are ranked after rounding to 9 places in both.
"""

from ledgerloom.plans.ledger_sql import SCAN_QUESTIONS_SQL

_WS = r"[\t\n\v\f\r \x1c-\x1f\x85\xa0]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_CHUNKS = f"""
pg AS (SELECT DISTINCT doc_id, page_no, text FROM pdf_pages WHERE text IS NOT NULL AND text <> ''),
docs AS (SELECT doc_id, string_agg(text, chr(10) ORDER BY page_no) AS full_text FROM pg GROUP BY doc_id),
pieces AS (
  SELECT doc_id, CAST(i AS INTEGER) AS chunk_no, {_strip('substr(full_text, CAST(i * 700 + 1 AS BIGINT), 700)')} AS text
  FROM docs, range(0, CAST(ceil(length(full_text) / 700.0) AS BIGINT)) AS r(i)
),
chunks AS (SELECT * FROM pieces WHERE text <> '')
"""

CHUNK_DOCUMENTS_SQL = "WITH" + _CHUNKS + "SELECT * FROM chunks"

_POSTINGS = f""",
toks AS (
  SELECT doc_id, chunk_no, list_filter(regexp_split_to_array(lower(text), '{_WS}+'), lambda t: t <> '') AS tk
  FROM chunks
),
terms AS (SELECT doc_id, chunk_no, CAST(len(tk) AS INTEGER) AS chunk_len, unnest(tk) AS term FROM toks),
postings AS (
  SELECT term, doc_id, chunk_no, tf, chunk_len, count(*) OVER (PARTITION BY term) AS df
  FROM (SELECT term, doc_id, chunk_no, CAST(count(*) AS INTEGER) AS tf, chunk_len FROM terms GROUP BY ALL)
)
"""

BUILD_RETRIEVAL_INDEX_SQL = "WITH" + _CHUNKS + _POSTINGS + "SELECT * FROM postings"

_QUESTIONS = "questions AS (" + SCAN_QUESTIONS_SQL + ")"

_KEYWORDS = f""",
{_QUESTIONS},
keywords AS (
  SELECT path, query_id,
    list_filter(list_transform(list_filter(regexp_split_to_array(question, '{_WS}+'), lambda w: w <> ''),
                               lambda w: lower(w)),
                lambda w: length(w) > 3 AND NOT list_contains(
                  ['what', 'the', 'for', 'and', 'per', 'date', 'all', 'years', 'is', 'in', 'on', 'to', 'of',
                   'with', 'by'], w)) AS keywords
  FROM questions
)
"""

QUERY_KEYWORDS_SQL = "WITH dummy AS (SELECT 1)" + _KEYWORDS + "SELECT * FROM keywords"

_BM25 = _POSTINGS + _KEYWORDS + r""",
n AS (SELECT count(*)::DOUBLE AS n_chunks, avg(len(tk)) AS avgdl FROM toks),
idf_raw AS (SELECT term, ln((n.n_chunks - df + 0.5) / (df + 0.5)) AS idf FROM (SELECT DISTINCT term, df FROM postings), n),
idf AS (SELECT term, CASE WHEN idf < 0 THEN 0.25 * (SELECT avg(idf) FROM idf_raw) ELSE idf END AS idf FROM idf_raw),
qterms AS (SELECT path, query_id, unnest(keywords) AS term FROM keywords),
scored AS (
  SELECT q.path, q.query_id, p.doc_id, p.chunk_no,
    sum(i.idf * p.tf * 2.5 / (p.tf + 1.5 * (1 - 0.75 + 0.75 * p.chunk_len / n.avgdl))) AS score
  FROM qterms q JOIN postings p ON p.term = q.term JOIN idf i ON i.term = q.term, n
  GROUP BY ALL
),
bm25 AS (
  SELECT * FROM (
    SELECT path, query_id,
      CAST(row_number() OVER (PARTITION BY path, query_id ORDER BY round(score, 9) DESC, doc_id, chunk_no) AS INTEGER)
        AS rank, doc_id, chunk_no, score
    FROM scored)
  WHERE rank <= 50
)
"""

BM25_TOP_K_SQL = "WITH" + _CHUNKS + _BM25 + "SELECT * FROM bm25"

ASSEMBLE_CONTEXT_SQL = "WITH" + _CHUNKS + _BM25 + r"""
SELECT b.path, b.query_id, CAST(count(*) AS INTEGER) AS n_chunks,
  string_agg(c.text, chr(10) || chr(10) ORDER BY b.rank) AS context,
  list(left(c.text, 300) ORDER BY b.rank)[1:3] AS preview
FROM bm25 b JOIN chunks c USING (doc_id, chunk_no)
WHERE b.rank <= 6
GROUP BY b.path, b.query_id
"""

KNN_EXACT_SQL = r"""
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
),
pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id,
    list_sum(list_transform(list_zip(a.e, b.e), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS dist
  FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)
)
SELECT vec_id, rank, neighbor_id, dist FROM (
  SELECT vec_id, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY dist, neighbor_id) AS INTEGER) AS rank,
    neighbor_id, dist FROM pairs)
WHERE rank <= 10
"""
