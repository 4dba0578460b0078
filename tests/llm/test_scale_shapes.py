"""Hot keys: links around one node, and one text copied many times. All rows are made up."""

from __future__ import annotations

from emporium.llm.components import connected_components
from emporium.llm.repeats import remove_repeats


def test_stars_and_paths_become_components(spark):
    star = [(5000, node) for node in range(100, 1100)]
    path = [(node, node + 1) for node in range(2000, 2060)]
    links = spark.createDataFrame([*star, *path, (7, 7), (100, 5000)], "x long, y long")
    found = {r.node: r.component for r in connected_components(links, "test-links").collect()}
    expected = {node: 100 for node in (*range(100, 1100), 5000)} | {node: 2000 for node in range(2000, 2061)}
    assert found == expected


def test_copies_of_a_text_are_reduced_and_no_table_is_left(spark):
    text = " ".join(f"w{i}" for i in range(100))
    before = {t.name for t in spark.catalog.listTables()}
    docs = spark.createDataFrame([(i, text) for i in range(500)] + [(500, "alone")], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in remove_repeats(docs.repartition(4)).collect()}
    assert found == {i: (len(text), "") for i in range(500)} | {500: (0, "alone")}
    assert {t.name for t in spark.catalog.listTables()} == before
