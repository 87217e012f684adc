"""Token ids of whole texts, equal to those of the tokenizers library.

``TokenEncoder`` reads a tokenizer file of the tokenizers library. For the two
common kinds, byte-level BPE with the GPT-2 split and BPE with word ends (the
CLIP split), it builds the same vocabulary as tiktoken ranks, which encodes
several times faster; ids are the same because in such files a merge's place
in the list is also the order of its id. Texts with characters on which the two
libraries' Unicode tables may differ, and all other kinds of file, go through
the tokenizers library itself.

Special strings inside a text become their special id, the library's default.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np

#: The split patterns of the two kinds of tokenizer file, as these files state them.
GPT2_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLIP_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

#: Letters, digits, punctuation and white space on which both libraries agree, in composed form:
#: ASCII, Latin-1, Latin Extended, Greek and Cyrillic letters, common typographic marks.
_PLAIN = re.compile("[^\t\n\r -~¡-¬®-±´-¸º»¿-įĲ-\u0239\u023b-\u023d\u023f-ʯΑ-ΡΤ-Ωα-ρτ-ωА-џ–—‘’“”•…€]")
_LETTERS = "a-zªµºß-öø-ʯα-ρτ-ωа-џ"
#: The CLIP split for lower-cased texts of these characters alone.
_CLIP_PLAIN = re.compile(f"[{_LETTERS}]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\\s0-9{_LETTERS}]+")
_WORD_END = "\x01"
_WORDS_KEPT = 200_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenEncoder:
    """Encodes texts with one tokenizer file; build one per Python worker."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, self.specials))) if self.specials else None
        self._words: _Words | None = None
        self._fast = None
        self._prepare(spec)

    def _prepare(self, spec: dict) -> None:
        import tiktoken
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        if model.get("type") != "BPE" or model.get("unk_token") or model.get("dropout"):
            return
        word_end = model.get("end_of_word_suffix") or ""
        steps = [(p.get("type"), (p.get("pattern") or {}).get("Regex")) for p in pre.get("pretokenizers", [])]
        if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] \
                and not word_end and spec["normalizer"] is None:
            pattern = GPT2_SPLIT
        elif steps == [("Split", CLIP_SPLIT), ("ByteLevel", None)] and word_end:
            pattern = rf"[^{_WORD_END}]+{_WORD_END}"
        else:
            return
        symbols, special = _byte_symbols(), set(self.specials)
        ranks = {}
        for token, i in model["vocab"].items():
            if token in special:
                continue
            body, end = (token[:-len(word_end)], _WORD_END) if word_end and token.endswith(word_end) else (token, "")
            ranks[bytes(symbols[c] for c in body) + end.encode()] = i
        self._fast = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        if word_end:
            self._words = _Words(self._fast)

    @property
    def vocabulary_size(self) -> int:
        return self.library.get_vocab_size(with_added_tokens=True)

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self._fast is None or _PLAIN.search(text) or (self._special and self._special.search(text)):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        if self._words is None:
            return np.frombuffer(array("I", self._fast.encode_ordinary(text)), "<u4")
        return np.frombuffer(b"".join(map(self._words.__getitem__, _CLIP_PLAIN.findall(text.lower()))), "<u4")


class _Words(dict):
    """Ids of single words as bytes; keeps the first ones met, up to a fixed number."""

    def __init__(self, encoding):
        super().__init__()
        self._encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(word + _WORD_END)).tobytes()
        if len(self) < _WORDS_KEPT:
            self[word] = ids
        return ids
