"""Similar documents against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from bosun.llm import similar


def _sets(text, n):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def _groups(rows, n, percent):
    sets = [_sets(t, n) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old = root[i]
                root = [root[j] if r == old else r for r in root]
    least = {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            least[r] = min(doc_id, least.get(r, doc_id))
    return sorted(((d, len(s), least.get(r) if s else d) for (d, _), s, r in zip(rows, sets, root)), key=str)


def _texts(rng, count):
    """Made-up texts: families of edited copies around many unrelated ones, some very short."""
    words = [f"w{i}" for i in range(400)]
    out = []
    while len(out) < count:
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 4, 5, 8, 20, 60, 150, 400]))]
        out.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    return out


@pytest.mark.parametrize("n,percent,part_bytes,part_texts", [(4, 85, 8 << 20, 20_000), (5, 80, 3000, 20_000), (4, 85, 8 << 20, 2)])
def test_groups_match_comparison_of_all_pairs(spark, monkeypatch, n, percent, part_bytes, part_texts):
    monkeypatch.setattr(similar, "PART_BYTES", part_bytes)
    monkeypatch.setattr(similar, "PART_TEXTS", part_texts)
    rng = random.Random(n)
    rows = [(i, t) for i, t in enumerate(_texts(rng, 400))]
    rows += [(900, None), (901, ""), (902, "  "), (None, rows[5][1]), (5, rows[5][1]), (903, "é É x y z"), (903, "w1 w2")]
    rng.shuffle(rows)
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int").repartition(5)
    got = [tuple(r) for r in similar.similar_documents(documents, n, percent).collect()]
    assert sorted(got, key=str) == _groups(rows, n, percent)


def test_crowded_signatures_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar, "PART_TEXTS", 20)
    links = similar._possible_links

    def watched(batches, percent):
        def seen():
            met = Counter()
            for batch in batches:
                met.update(batch.column("signature").to_pylist())
                yield batch
            assert max(met.values(), default=0) < 100
        return links(seen(), percent)
    monkeypatch.setattr(similar, "_possible_links", watched)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i % 200] + [f"x{i}"] + base[i % 200 + 1:])) for i in range(300)]
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(got) == 300 and {r["component_id"] for r in got} == {0}


def test_no_documents(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (1, 4, 7, 12, 13, 40, 100, 333, 1500):
        for _ in range(40):
            a = rng.integers(0, 2**63, size).astype(np.uint64)
            gone = rng.integers(0, int(size * 0.15 / 1.85) + 1)
            b = np.concatenate([a[gone:], rng.integers(0, 2**63, gone).astype(np.uint64)])
            if rng.random() < 0.5:
                b = a[int(size * 0.15):]
            if len(np.intersect1d(a, b)) < 0.85 * len(np.union1d(a, b)):
                continue
            found, of = similar.signatures(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, len(a), len(a) + len(b)]), 85)
            assert set(found[of == 0]) & set(found[of == 1])


def test_sets_have_fewer_signatures_than_members():
    members = np.sort(np.random.default_rng(5).integers(0, 2**63, 1000).astype(np.uint64))
    for percent, most in ((80, 401), (85, 301)):
        found, _ = similar.signatures(members, np.array([0, 1000]), percent)
        assert 0 < len(found) <= most
