"""Token ids of whole texts."""

from __future__ import annotations

import json
from collections.abc import Callable

# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_symbols() -> dict[str, int]:
    """Character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _ranked(spec: dict) -> Callable[[str], list[int]] | None:
    """A faster encoder with the same ids, if the vocabulary's ids follow its merges."""
    import tiktoken

    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or model["type"] != "BPE"
            or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")):
        return None
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {k: v for k, v in model["vocab"].items() if k not in special}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    if any(vocab.get("".join(pair)) != 256 + i for i, pair in enumerate(pairs)):
        return None
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items()}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: (fast.encode(text, allowed_special="all")
                         if any(mark in text for mark in special) else fast.encode_ordinary(text))


_ENCODERS: dict[str, Callable[[str], list[int]]] = {}


def text_ids(text: str, path: str) -> list[int]:
    """Ids of ``text`` as the ``tokenizers`` library gives them for the file ``path``.

    No special tokens are added; special strings in the text are single tokens.
    """
    if path not in _ENCODERS:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            fast = _ranked(json.load(file))
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        _ENCODERS[path] = fast or (lambda t: library.encode(t, add_special_tokens=False).ids)
    return _ENCODERS[path](text)
