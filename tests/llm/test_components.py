"""Connected components of awkward graphs."""

from __future__ import annotations

from hornero.llm.components import connected_components


def test_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    rows = [*chain, *star, (5, 5), (9, 8), (8, 9), (8, 9), (300, 9)]
    links = spark.createDataFrame(rows, "a long, b long")
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {8: 8, 9: 8, 300: 8}
    assert found == expected


def test_no_links(spark):
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
