"""Source targets, words taken and shard sizes against independent computations."""

import random
from collections import defaultdict

import pytest

from tidewatch.llm.mixing import mix_sources
from tidewatch.llm.sharding import assign_shards


def level_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets as the level at which weighted shares, cut off at ``most``, add up to the whole."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(weight[s] * level, most * sizes[s]) for s in order)
        low, high = (level, high) if total < share * sum(sizes.values()) else (low, level)
    return {s: min(weight[s] * low, most * sizes[s]) for s in order}


def made_up_documents(spark):
    """Invented texts: one source holds most, one very little, some rows repeat."""
    rng, rows = random.Random(6), []
    for source, n in {"big": 1500, "a small one": 12, "Medium": 300, "é": 150, None: 90}.items():
        rows += [(len(rows) + i, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 60))), source) for i in range(n)]
    rows += [(9000 + i, rows[3][1], "big") for i in range(100)] + [(9999, None, "big")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_meet_their_targets(spark):
    mix = mix_sources(made_up_documents(spark)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mix:
        assert r.size == len((r.text or "").split()) and r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = level_targets(sizes)
    assert target == pytest.approx(want)
    assert any(want[s] == 2 * sizes[s] for s in want) and any(want[s] < 2 * sizes[s] for s in want)
    for source, words in taken.items():
        assert abs(words - want[source]) <= 60  # one document's length


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = assign_shards(made_up_documents(spark), 8).collect()
    sizes, places, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        sizes[r.shard] += r.size
        places[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(shards) == 1 for shards in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 8 and max(sizes.values()) < 1.01 * sum(sizes.values()) / 8
