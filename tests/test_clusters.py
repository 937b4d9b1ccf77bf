"""Components of long chains."""

from __future__ import annotations

from stagehand.operators.clusters import components_of_links


def test_a_long_chain_is_one_component(spark):
    links = [(i * 7919 % 1000, (i + 1) * 7919 % 1000) for i in range(999)] + [(2000, 2000), (3001, 3000)]
    got = {r.id: r.component for r in components_of_links(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1000)} | {2000: 2000, 3000: 3000, 3001: 3000}
