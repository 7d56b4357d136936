"""Subword ids of whole texts from public tokenizer files."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from orderlens.llm.words import MEMO_WORDS

LONGEST_KEPT = 64


class WordBpe(dict):
    """Ids of a lower-casing word-level BPE file as little-endian unsigned 32-bit integers, by word.

    Such a file drops white space before it cuts words, so the ids of a text are
    those of its words in turn, and each distinct word is cut once. Words are
    split by the file's own pattern and cut by its own model.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = {token["content"]: token["id"].to_bytes(4, "little") for token in parts["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        if not word.isprintable():
            # Control signs and letters newer than Python's own are left to the library.
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        # Letter by letter, as the file's normaliser does: no form depends on the letters around it.
        plain = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        ids = [token.id for piece in self.pattern.findall(plain)
               for token in self.model.tokenize(piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters))]
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; the file's added tokens are found as they are written."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return b"".join(self.added.get(part) or self.encode(part) for part in self.added_pattern.split(text))
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + n) for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The file's ids, loaded once per Python worker."""
    return WordBpe(path)
