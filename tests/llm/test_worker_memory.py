"""What a Python worker keeps after a task must stay small, as several workers share one executor."""

import numpy as np
import pyarrow as pa

from tidewatch.llm import toxicity, words


def test_powers_of_long_texts_are_not_kept(monkeypatch):
    monkeypatch.setattr(words, "_POWERS", {})
    long = words.Words(pa.array(["word " * 400_000, "word word"]))
    assert len(set(long.hashes.tolist())) == 1
    assert sum(p.nbytes for p in words._POWERS.values()) < 10_000_000


def test_known_words_are_bounded(monkeypatch):
    monkeypatch.setattr(toxicity, "KEPT", 10)
    known = toxicity._Known(np.arange(toxicity.BUCKETS, dtype=np.float32))
    first = [known[f"w{i}"] for i in range(50)]
    assert len(known) <= 10
    assert [known[f"w{i}"] for i in range(50)] == first
