"""Connected components of made-up links."""

from __future__ import annotations

from ledgerloom.llm import components as C
from ledgerloom.llm.frames import stored


def test_links_between_joined_nodes_are_dropped(spark, monkeypatch):
    # All pairs of two groups, a chain and a node linked to itself.
    pairs = [(a, b) for lo in (0, 100) for a in range(lo, lo + 40) for b in range(a + 1, lo + 40)]
    links = stored(spark.createDataFrame([*pairs, *((i + 1, i) for i in range(200, 230)), (300, 300)], "a long, b long"))
    expected = {i: i // 100 * 100 for i in [*range(40), *range(100, 140), *range(200, 231), 300]}
    assert C.few_links(links)[1] == 39 + 39 + 30 + 1
    assert {r.node: r.component for r in C.components(links).collect()} == expected
    monkeypatch.setattr(C, "TASK_LINKS", 100)
    assert C.few_links(links)[1] < links.count() / 2
    assert {r.node: r.component for r in C.components(links).collect()} == expected
