"""Reporting-line walks and the copying check against brute-force versions."""

import itertools
import random

from pyspark.sql import functions as F

from sqlmarker.operators import hierarchy


def _brute_depth(edges):
    out = {}
    for e in edges:
        seen, cur, depth = set(), e, 0
        while True:
            if cur in seen or cur not in edges:
                out[e] = (None, None)
                break
            seen.add(cur)
            boss = edges[cur]
            if boss is None:
                out[e] = (depth, cur)
                break
            cur, depth = boss, depth + 1
    return out


def _brute_team(edges):
    team = {e: set() for e in edges}
    for e in edges:
        seen, cur = set(), edges[e]
        while cur is not None and cur in edges and cur not in seen:
            seen.add(cur)
            if cur != e:
                team[cur].add(e)
            cur = edges[cur]
    return team


def _random_org(seed, n=40):
    rng = random.Random(seed)
    edges = {1: None}
    for e in range(2, n + 1):
        edges[e] = rng.choice([None, 999] + list(range(1, e)) + [rng.randint(1, n)] * 3)
    return edges


def test_depth_and_team_match_brute_force(spark):
    for seed in range(3):
        edges = _random_org(seed)
        employees = spark.createDataFrame(list(edges.items()), "employee_id bigint, reports_to bigint")
        got = {r.employee_id: (r.depth, r.top_id) for r in hierarchy.employee_reporting_depth(employees).collect()}
        assert got == _brute_depth(edges)
        orders = spark.createDataFrame(
            [(i, (i % len(edges)) + 1) for i in range(200)] + [(0, 1), (0, 1)], "order_id bigint, employee_id bigint"
        )
        sizes = {r.employee_id: r for r in hierarchy.employee_team_sizes(employees, orders).collect()}
        team = _brute_team(edges)
        own = {}
        for oid, emp in set((i, (i % len(edges)) + 1) for i in range(200)) | {(0, 1)}:
            own.setdefault(emp, set()).add(oid)
        for e in edges:
            assert sizes[e].direct == sum(1 for x, b in edges.items() if b == e)
            assert sizes[e].team == len(team[e])
            members = team[e] | {e}
            assert sizes[e].team_orders == len(set().union(*[own.get(m, set()) for m in members]))


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def _shingle_set(text):
    words = text.lower().split()
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}
