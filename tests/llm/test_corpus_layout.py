"""Token counts, packing, mixing and shards against plain recomputations."""

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from tidewatch.llm.mixing import mix_sources, mixed_documents
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.sharding import assign_shards
from tidewatch.llm.tokens import count_tokens

TEXTS = [None, "", " ", "a  b\n\nc ", "It's 12 o'clock, ÉTÉ <|endoftext|> ok", "word " * 5000, "word " * 5000,
         *(f"Some text number {i} " * (i % 70 + 1) for i in range(200))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, 1), (9, TEXTS[9], "s0", 1)],
                                 "doc_id long, text string, source string, size int").repartition(3)


def library(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    file = Tokenizer.from_file(path)
    return path, lambda t: file.encode(t or "", add_special_tokens=False).ids


def test_token_counts(docs):
    path, ids = library("word_bpe_49k.json")
    for r in count_tokens(docs, path).collect():
        assert (r.n_tokens, r.n_bytes) == (len(ids(r.text)), len((r.text or "").encode()))


def test_packing_round_trip(docs):
    path, ids = library("byte_bpe_50k.json")
    pieces, filled = pack_documents(docs, path, 256).collect(), defaultdict(list)
    for p in pieces:
        if p.doc_id is not None:
            whole = np.array([*ids(TEXTS[p.doc_id]), 0], "<u4")
            assert p.ids_crc32 == crc32(whole[p.start:p.start + p.length].tobytes())
        filled[p.sequence_id].append((p.offset, p.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(filled) <= 1.02 * sum(p.length for p in pieces) / 256 + 1
    assert pack_documents(docs.where("doc_id < 0"), path).count() == 0


def test_mix_and_shards(docs):
    mix = mix_sources(docs).collect()
    assert sorted(map(tuple, mix), key=repr) == sorted(map(tuple, mix_sources(docs).collect()), key=repr)
    assert all(r.taken == r.copies * r.size <= 2 * r.size for r in mix)
    most = max(r.size for r in mix)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= most
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.copies for r in mix)
    out = assign_shards(docs, 4).collect()
    assert len(out) == len(mix) and len({(r.text or "", r.shard) for r in out}) == len({r.text or "" for r in out})
    for shard, n in Counter(r.shard for r in out).items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    assert assign_shards(docs.where("doc_id < 0"), 4).count() == 0
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
