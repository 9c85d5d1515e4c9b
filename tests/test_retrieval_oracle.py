"""Retrieval jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from ledgerloom.plans import retrieval as J
from ledgerloom.plans import retrieval_sql as Q
from tests.oracle import assert_same

CASES = [
    (J.chunk_documents, Q.CHUNK_DOCUMENTS_SQL),
    (J.build_retrieval_index, Q.BUILD_RETRIEVAL_INDEX_SQL),
    (J.query_keywords, Q.QUERY_KEYWORDS_SQL),
    (J.bm25_top_k, Q.BM25_TOP_K_SQL),
    (J.assemble_context, Q.ASSEMBLE_CONTEXT_SQL),
    (J.knn_exact, Q.KNN_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
