"""Token ids of a lower-casing word vocabulary, for a whole chunk of texts in one call.

Such a tokenizer lower-cases a text, drops its white space and splits it into runs of letters,
single digits, runs of other characters and English contractions; every word is merged on its own,
with a mark at its end.  Here numpy finds the ends of the words of many texts at once, a zero byte
stands for the mark, and the byte-pair merges are left to a faster library.  Texts with characters
that Unicode composition or case rules may change in other ways go to the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_SPACE, _LETTER, _NUMBER, _OTHER, _TEXT_END, _ODD = range(6)
_BETWEEN = "\x01"  # stands between the texts of a chunk
# Latin, Greek, Cyrillic, common punctuation, the euro sign, ideographs and Hangul syllables.
_PLAIN = [(0x20, 0x250), (0x370, 0x530), (0x2010, 0x2028), (0x20AC, 0x20AD), (0x4E00, 0x9FA6), (0xAC00, 0xD7A4)]
# What both libraries must agree on before the faster one is trusted with a file.
_SAMPLES = ["It's 2024's Übung: they'll re-read 'tis (don't)!\t\n ''s x'rest", "a b  C'D 12,5 % ¿qué? çà «œuvre» ½", "안녕 Привет Σας 漢字…"]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each character of the basic plane: its kind, and its lower case."""
    kinds, lower = np.full(1 << 16, _ODD, np.uint8), np.arange(1 << 16, dtype=np.uint32)
    for first, last in _PLAIN:
        for code in range(first, last):
            char, small = chr(code), chr(code).lower()
            group = unicodedata.category(char)
            if group[0] in "LNPSZ" and len(small) == 1 and unicodedata.normalize("NFC", char) == char:
                kinds[code] = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}.get(group[0], _OTHER)
                lower[code] = ord(small)
    kinds[[9, 10, 11, 12, 13]] = _SPACE
    kinds[ord(_BETWEEN)] = _TEXT_END
    return kinds, lower


_KINDS, _LOWER = _tables()


def _with_word_ends(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The characters without white space, and a zero after each word."""
    following = np.append(kinds[1:], _SPACE)
    ends = ((kinds != following) | (kinds == _NUMBER) | (kinds == _TEXT_END)) & (kinds != _SPACE)
    marks = np.flatnonzero((codes == ord("'")) & (following == _LETTER))
    marks = marks[(marks == 0) | (kinds[marks - 1] != _OTHER)]
    one, two = codes[marks + 1], codes[np.minimum(marks + 2, len(codes) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    ends[marks[short | long]] = False
    ends[marks[short] + 1] = True
    ends[marks[long] + 2] = True
    times = (kinds != _SPACE).astype(np.int64) + ends
    out = np.repeat(codes, times)
    out[np.cumsum(times)[ends] - 1] = 0
    return out


class WordIds:
    """The tokenizer of a .json file of this kind; ``encode`` gives the ids of many texts."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.special = [_BETWEEN, *(x["content"] for x in stored["added_tokens"])]
        self.fast = self._faster(stored)
        if self.fast and any(self._encode_plain([x], 0)[0].tolist()[:-1] != self._ids(x) for x in _SAMPLES):
            self.fast = None

    def _faster(self, stored: dict) -> tiktoken.Encoding | None:
        """The same merges for the faster library.  The file spells each byte as one printable
        character: printable ones as themselves, the others from U+0100 on, in order."""
        ending = stored["model"].get("end_of_word_suffix")
        if not ending:
            return None
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {}
        for token, number in stored["model"]["vocab"].items():
            core = token.removesuffix(ending)
            ranks[bytes(spelled[c] for c in core) + b"\0" * (core != token)] = number
        if _BETWEEN.encode() + b"\0" not in ranks or len(ranks) != len(stored["model"]["vocab"]):
            return None
        self.text_end = ranks[_BETWEEN.encode() + b"\0"]
        return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        return self.exact.encode(text, add_special_tokens=False).ids

    def _encode_plain(self, texts: list[str], last: int) -> list[np.ndarray]:
        codes = np.frombuffer((_BETWEEN.join(texts) + _BETWEEN).encode("utf-32-le"), "<u4")
        kinds = _KINDS[np.minimum(codes, 0xFFFF)]
        odd = np.flatnonzero(kinds == _ODD)
        if len(odd):
            firsts = np.cumsum([0] + [len(x) + 1 for x in texts])
            return self._encode_some(texts, np.unique(np.searchsorted(firsts, odd, "right") - 1).tolist(), last)
        ids = self.fast.encode_to_numpy(_with_word_ends(_LOWER[codes], kinds).tobytes().decode("utf-32-le")).astype("<u4")
        ends = np.flatnonzero(ids == self.text_end)
        ids[ends] = last
        return np.split(ids, ends[:-1] + 1)

    def encode(self, texts: list[str], last: int) -> list[np.ndarray]:
        """The ids of each text, then the id ``last``, as unsigned 32-bit numbers.  Special tokens
        written inside a text count as the tokenizer counts them by default."""
        if not texts:
            return []
        if self.fast is None:
            return [np.array([*self._ids(x), last], "<u4") for x in texts]
        return self._encode_some(texts, [k for k, x in enumerate(texts) if any(s in x for s in self.special)], last)

    def _encode_some(self, texts: list[str], exact: list[int], last: int) -> list[np.ndarray]:
        """``encode`` with the tokenizer itself for the texts at the places ``exact``."""
        plain = list(texts)
        for k in exact:
            plain[k] = ""
        out = self._encode_plain(plain, last)
        for k in exact:
            out[k] = np.array([*self._ids(texts[k]), last], "<u4")
        return out


@lru_cache(maxsize=2)
def load(path: str) -> WordIds:
    return WordIds(path)
