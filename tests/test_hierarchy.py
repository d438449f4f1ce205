"""Pointer jumping agrees with walking each chain step by step."""

import random

from storelens.operators.hierarchy import resolve_tops


def brute_force(parents):
    out = {}
    for node in parents:
        seen, cur, steps = [node], node, 0
        while parents.get(cur) is not None and parents[cur] not in seen:
            cur = parents[cur]
            seen.append(cur)
            steps += 1
        if parents.get(cur) is not None:  # looped: the loop's smallest node
            loop = seen[seen.index(parents[cur]):]
            top = min(loop)
            out[node] = (top, seen.index(top))
        else:
            out[node] = (cur, steps)
    return out


def test_chains_and_loops(spark):
    rnd = random.Random(3)
    parents = {f"N{i:03d}": (f"N{rnd.randrange(i):03d}" if i and rnd.random() < 0.8 else None) for i in range(120)}
    # A loop and a chain leading into it.
    parents.update({"L1": "L2", "L2": "L3", "L3": "L1", "M1": "L2", "M0": "M1"})
    df = spark.createDataFrame(list(parents.items()), "node string, parent string")
    got = {r.node: (r.top, r.depth) for r in resolve_tops(df).collect()}
    assert got == brute_force(parents)


def test_loops_of_any_length(spark):
    parents = {}
    for n in (1, 2, 3, 4, 8):
        parents.update({f"{n}-{i}": f"{n}-{(i + 1) % n}" for i in range(n)})
        parents.update({f"{n}-in": f"{n}-{n - 1}", f"{n}-far": f"{n}-in"})
    df = spark.createDataFrame(list(parents.items()), "node string, parent string")
    assert {r.node: (r.top, r.depth) for r in resolve_tops(df).collect()} == brute_force(parents)
