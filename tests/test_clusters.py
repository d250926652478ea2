"""Product clusters against plain Python on small graphs, and their laws on an export."""

import itertools
import random
import tempfile

import pytest

from cartwise.operators import clusters as cl

PAIRS = "prod_a bigint, prod_b bigint, co_orders bigint, orders_a bigint, orders_b bigint, total_orders bigint, lift double"


def pairs(spark, links):
    return spark.createDataFrame([(a, b, 60, 100, 100, 1000, float(w)) for (a, b), w in links.items()], PAIRS)


def plain_modularity(links, group):
    total = sum(links.values())
    inside = sum(w for (a, b), w in links.items() if group[a] == group[b])
    degree = {}
    for (a, b), w in links.items():
        for product in (a, b):
            degree[group[product]] = degree.get(group[product], 0) + w
    return inside / total - sum((d / (2 * total)) ** 2 for d in degree.values())


def connected(links, members):
    seen, todo = set(), [min(members)]
    while todo:
        node = todo.pop()
        if node not in seen:
            seen.add(node)
            todo += [b if a == node else a for a, b in links if node in (a, b) and {a, b} <= members]
    return seen == members


def check_laws(links, rows, aisle):
    group = {r.product_id: r.cluster_id for r in rows}
    assert len(group) == len(rows) and set(group) == {p for link in links for p in link}
    for name in set(group.values()):
        members = {p for p, g in group.items() if g == name}
        assert name == min(members) and connected(links, members)
        assert {r.cluster_size for r in rows if r.cluster_id == name} == {len(members)}
    score = plain_modularity(links, group)
    assert score >= plain_modularity(links, aisle) - 1e-6
    return score


def test_planted_groups_are_found(spark):
    # Three groups of five, all linked inside, with one weak link between neighbouring groups.
    sets = [range(1, 6), range(6, 11), range(11, 16)]
    links = {pair: 3 for s in sets for pair in itertools.combinations(s, 2)} | {(5, 6): 1.1, (10, 11): 1.1}
    products = spark.createDataFrame([(p, p % 2) for p in range(1, 20)], "product_id bigint, aisle_id bigint")
    rows = cl.product_clusters(pairs(spark, links), products, tempfile.mkdtemp(prefix="clusters-")).collect()
    assert {r.product_id: r.cluster_id for r in rows} == {p: min(s) for s in sets for p in s}


def test_laws_hold_when_aisles_are_the_better_start(spark, monkeypatch):
    # Random links; the first attempt is made to return single products, so that the aisles win.
    rng = random.Random(3)
    aisle = {p: p % 3 for p in range(24)}
    links = {(a, b): rng.uniform(1.1, 4) for a, b in itertools.combinations(range(24), 2)
             if rng.random() < (0.4 if aisle[a] == aisle[b] else 0.05)}
    products = spark.createDataFrame(list(aisle.items()), "product_id bigint, aisle_id bigint")
    merge, calls = cl.merge_groups, []

    def lazy_first(links, groups, work_dir, by_chance=1.0):
        calls.append(by_chance)
        return groups if len(calls) == 1 else merge(links, groups, work_dir, by_chance)

    monkeypatch.setattr(cl, "merge_groups", lazy_first)
    rows = cl.product_clusters(pairs(spark, links), products, tempfile.mkdtemp(prefix="clusters-")).collect()
    assert calls == [1.0, 0.0, 1.0]
    assert check_laws(links, rows, aisle) > 0
    group = spark.createDataFrame([(r.product_id, r.cluster_id) for r in rows], "product_id bigint, cluster_id bigint")
    found = cl.modularity(cl.weighted_links(pairs(spark, links)), group)
    assert found == pytest.approx(plain_modularity(links, {r.product_id: r.cluster_id for r in rows}), abs=1e-6)


def test_no_links_give_no_clusters(spark):
    products = spark.createDataFrame([(1, 1)], "product_id bigint, aisle_id bigint")
    assert cl.product_clusters(spark.createDataFrame([], PAIRS), products, tempfile.mkdtemp(prefix="clusters-")).isEmpty()
