"""Vector codes against a brute-force version of the same algorithm."""

import hashlib
import math

import numpy as np
import pytest

from headcount.llm.vector_codes import EntryTree, encode_vectors, label_errors, squared_distances

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, parts=8, entries=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks' digest, with Python integers."""
    rows = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [nearest(cut(v, p), book)[1] for _, v in rows]
            books[p] = [[sum(x) // len(mine) for x in zip(*mine)] if (mine := [cut(v, p) for (_, v), n in zip(rows, near) if n == k]) else e
                        for k, e in enumerate(book)]
    found = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in rows}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def vectors(seed=1, n=90, width=16, scale=1.0):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.normal(size=width).astype(np.float32) * scale], int(rng.integers(3))) for i in range(n)]
    rows[5] = (5, rows[4][1], None)  # a copy, and a vector without a label
    return rows + [(n, None, 1), (n + 1, [None] + [0.1] * (width - 1), 1), (n + 2, [float("nan")] * width, None), (n + 3, [float("inf")] * width, 2), (n + 4, [], 0)]


@pytest.mark.parametrize("scale", [0.1, 2e4])
def test_codes_equal_brute_force(spark, scale):
    rows = vectors(scale=scale)
    wanted, digest = brute_force(rows)
    found = label_errors(encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == wanted and {r.codebooks_sha256 for r in found} == {digest}
    labels = {i: label for i, _, label in rows}
    assert {r.vec_id: r.label_error for r in found} == {i: sum(e for j, (_, e) in wanted.items() if labels[j] == labels[i]) for i in wanted}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(3, [1.0] * 8, 1), (1, [1.0] * 8, 1), (2, [0.5] * 16, 1)], SCHEMA)
    assert {r.vec_id: (r.code, r.error) for r in encode_vectors(few).collect()} == {3: ("00" * 8, 0), 1: ("00" * 8, 0)}
    assert encode_vectors(few.where("vec_id > 9")).collect() == []


def test_tree_finds_the_lowest_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (2, 5, 4000):  # small spreads are full of ties and equal entries
        entries, parts = rng.integers(-spread, spread, (60, 4)), rng.integers(-spread, spread, (500, 4))
        all_ = squared_distances(parts, entries)
        best, distance = EntryTree(entries).nearest(parts)
        assert (best == all_.argmin(1)).all() and (distance == all_.min(1)).all()


def test_tree_leaves_out_far_subtrees(monkeypatch):
    """Entries in far clusters are not compared with every query."""
    import headcount.llm.vector_codes as vc

    rng = np.random.default_rng(4)
    entries = (rng.integers(0, 4, (64, 1)) * 10_000 + rng.integers(0, 50, (64, 4)))
    compared = []
    exact = vc.squared_distances
    tree = EntryTree(entries)
    monkeypatch.setattr(vc, "squared_distances", lambda p, e: compared.append(len(p) * len(e)) or exact(p, e))
    tree.nearest(entries[rng.integers(0, 64, 1000)] + 1)
    assert sum(compared) < 0.6 * 64 * 1000
