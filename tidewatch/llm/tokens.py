"""Token counts by byte-pair merging, without making token ids."""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import without
from tidewatch.session import ship_package

ADDED = ("n_bytes", "n_tokens", "over_limit")

# Entries that a worker keeps at most of words and of their pieces.
KEPT = 1_000_000


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left once no adjacent pair has a rank.

    The pair of lowest rank merges first, the leftmost among equals. A heap
    holds the pairs and linked neighbours stand for the word; an entry whose
    pair has changed since it was pushed is passed over.
    """
    count = len(symbols)
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    end = count
    while heap:
        _, i, (left, right) = heappop(heap)
        j = after[i]
        if j == end or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], symbols[j] = left + right, ""
        count -= 1
        k = after[i] = after[j]
        if k != end:
            before[k] = i
            pair = (symbols[i], symbols[k])
            if pair in ranks:
                heappush(heap, (ranks[pair], i, pair))
        h = before[i]
        if h >= 0:
            pair = (symbols[h], symbols[i])
            if pair in ranks:
                heappush(heap, (ranks[pair], h, pair))
    return count


class _Counts(dict):
    """Tokens of each stretch between blanks, worked out when first met."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.ending = spec["model"].get("end_of_word_suffix") or ""
        whole = Tokenizer.from_file(path)
        self.normalize = whole.normalizer.normalize_str if whole.normalizer else str
        self.split = whole.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.pieces: dict[str, int] = {}

    def __missing__(self, stretch: str) -> int:
        found = self.special.findall(stretch) if self.special else []
        total = len(found)
        for part in self.special.split(stretch) if found else [stretch]:
            for piece, _ in self.split(self.normalize(part)) if part else []:
                n = self.pieces.get(piece)
                if n is None:
                    n = merged_length([*piece[:-1], piece[-1] + self.ending], self.ranks)
                    if len(self.pieces) >= KEPT:
                        self.pieces.clear()
                    self.pieces[piece] = n
                total += n
        if len(self) >= KEPT:
            self.clear()
        self[stretch] = total
        return total


_COUNTS: dict[str, _Counts] = {}


def text_tokens(text: str, path: str) -> int:
    """Tokens of one text under the byte-pair vocabulary in ``path``."""
    if path not in _COUNTS:
        _COUNTS[path] = _Counts(path)
    return sum(map(_COUNTS[path].__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer`` is a byte-pair vocabulary in the JSON format of the
    ``tokenizers`` library, at the same path on every executor, whose pieces
    never reach across a blank. Its own rules normalize and split the text;
    no special tokens are added, and special strings in a text count as one.
    Each piece counts its symbols minus the merges they allow.

    Returns the columns of ``docs`` (``text`` is needed) and ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens); null text counts
    as empty. Input columns named like an added one are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([text_tokens(t, tokenizer) if t else 0 for t in texts], dtype="int64")

    return (without(docs, ADDED)
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("n_tokens", tokens("text"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
