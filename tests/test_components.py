"""Connected components equal those found by plain search."""

from __future__ import annotations

import random

import pytest

from orderhouse.operators import components
from orderhouse.operators.components import connected_components


def plain(edges):
    head = {}

    def find(v):
        while head.setdefault(v, v) != v:
            v = head[v]
        return v

    for a, b in edges:
        head[find(a)] = find(b)
    groups = {}
    for v in list(head):
        groups.setdefault(find(v), set()).add(v)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("task_edges", [10**6, 30])
def test_components_of_chains_stars_and_loops(spark, task_edges):
    numbers = random.Random(5)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(100)] + [(5000, 5000)]
    edges += [(numbers.randrange(2000, 2200), numbers.randrange(2000, 2200)) for _ in range(90)]
    rows = [*edges, *edges[:5], (None, 3), (4, None)]
    table = spark.createDataFrame(rows, "x long, y long")
    groups = {}
    for row in connected_components(table, "x", "y", task_edges).collect():
        groups.setdefault(row.component, set()).add(row.vertex)
    assert all(name in members for name, members in groups.items())
    assert sorted(map(sorted, groups.values())) == plain(edges)


def test_one_task_gets_no_lone_vertices(spark, monkeypatch):
    finish = components._finish

    def finish_few(batches):
        batches = list(batches)
        if sum(batch.num_rows for batch in batches) > 2:
            raise ValueError("too many edges")
        return finish(batches)

    monkeypatch.setattr(components, "_finish", finish_few)
    edges = [(i, i) for i in range(500)] + [(7, 8), (8, 900)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert sorted(r.vertex for r in found) == [*range(500), 900]
    assert len({r.component for r in found}) == 499


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0
