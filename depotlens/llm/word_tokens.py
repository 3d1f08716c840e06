"""Token ids of whole texts from a tokenizers file, encoding each distinct word once."""

from __future__ import annotations

import functools
import json
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from depotlens.llm.arrow_text import NOT_SPACE, ragged, slices_by_bytes, utf8, words

MEMO_WORDS = 1 << 19
BATCH_BYTES = 1 << 20
# Words of Latin letters, digits and signs, without control characters, other spaces or the start of a special token.
_PLAIN = regex.compile(r"(?:(?!<\|)[\x21-\x7E\xA1-\xFF])+")
# Bytes by kind: letters, digits, signs, and the rest, whose characters only the tokenizer's pattern can tell apart.
_LETTER, _DIGIT, _SIGN, _REST = 1, 2, 3, 0
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x80:] = _REST


def _pattern_cuts(raw: np.ndarray) -> np.ndarray:
    """Between which bytes the tokenizer's pattern surely ends a match: where letters, digits and signs meet.

    Not after an apostrophe, which may take the next letters with it, and not beside characters of unclear kind."""
    kind = _KIND[raw]
    latin = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7))
    kind[latin] = kind[latin + 1] = _LETTER
    return (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (raw[:-1] != 0x27)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level models write for each byte."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return {b: chr(b) if b in kept else chr(next(spare)) for b in range(256)}


class WordTokens:
    """Encodes text columns with a tokenizer.

    Where the tokenizer lower-cases, drops white space and splits words by a pattern, no token crosses a space.  Then words
    are looked up in a memo and only new ones are encoded.  Any other tokenizer gets the whole texts."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.by_word = ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and len(splits) == 2
                        and splits[0].get("behavior") == "Removed" and splits[0].get("invert") is True
                        and splits[1].get("type") == "ByteLevel" and not spec.get("post_processor")
                        and all(not t["content"].isspace() and t["content"].startswith("<|") for t in spec["added_tokens"]))
        if self.by_word:
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
            self.letters = _byte_letters()
            self.words: dict[bytes, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        tokenize = self.tokenizer.model.tokenize
        if word.isalpha() and word.islower():
            return array("I", [t.id for t in tokenize(word.decode())]).tobytes()
        text = word.decode()
        if text.isalpha() and max(text) < "\u0100":
            return array("I", [t.id for t in tokenize(text.lower().encode().decode("latin-1").translate(self.letters))]).tobytes()
        if not _PLAIN.fullmatch(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        parts = self.pattern.findall(text.lower())
        return array("I", [t.id for p in parts for t in tokenize(p.encode().decode("latin-1").translate(self.letters))]).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the number of ids of each text."""
        if not self.by_word:
            rows = utf8(column)[1]
            texts, coded = column.fill_null("").to_pylist(), []
            for a, b in slices_by_bytes(rows, BATCH_BYTES):
                coded += [e.ids for e in self.tokenizer.encode_batch(texts[a:b], add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(coded), np.uint32), np.array([len(c) for c in coded], np.int64)
        special = b"<|" in utf8(column)[0].tobytes()  # such tokens are looked for in words as they stand
        found, before = words(column, NOT_SPACE, lower=not special, cuts=None if special else _pattern_cuts)
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        coded = []
        for word in found.dictionary.to_pylist():
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = self._word(word)
            coded.append(ids)
        size = np.array([len(c) >> 2 for c in coded], np.int64)
        flat, at = np.frombuffer(b"".join(coded), np.uint32), np.cumsum(size) - size
        which = found.indices.to_numpy()
        each = size[which]
        done = np.concatenate([[0], np.cumsum(each)])
        return flat[ragged(at[which], each)], np.diff(done[before])


@functools.lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """One encoder, with its memo, per worker process and tokenizer."""
    return WordTokens(definition)
