"""Byte-level BPE as a pair of streaming transducers.

The encoder takes a text in pieces and gives a token's id as soon as no later
text can change it; the decoder takes ids in pieces and gives text as soon as
its bytes are whole characters. Both keep a bounded amount of text, whatever
the length of a document or of a single word.

How far a later byte can reach back follows from the merge list alone. Compare
a text that ends with one that goes on. Both are cut alike up to some frontier,
which starts at the end. A merge (x, y) moves the frontier back over x if it
joins an x before the frontier with a y behind it in one text only. That y then
begins with the x of the merge that moved the frontier there, and merges apply
in the order of the list. So one pass over the list finds the longest chain of
such moves: the lookahead, in bytes, behind which every token is final.
"""

from __future__ import annotations

import codecs
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from orderlens.llm.subwords import LONGEST_KEPT, byte_letters
from orderlens.llm.words import MEMO_WORDS

SLICE = 1 << 16
"""Characters or ids that go through a transducer at a time."""

LONG_RUN = 1024
"""Characters from which an unfinished word is encoded before its end is known."""

NO_MERGE = (1 << 62, -1)
"""Stands behind every merge of a list."""

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
"""Words of byte-level BPE files; L and N stand for the classes of letters and digits."""


class MergeList(dict):
    """A byte-level BPE file. As a dictionary: ids of short words, little-endian unsigned 32-bit, filled on first use."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        ids, merges = parts["model"]["vocab"], [tuple(m) for m in parts["model"]["merges"]]
        letters = byte_letters()
        byte_of = {letter: b for b, letter in letters.items()}
        self.byte_ids = [ids[letters[b]] for b in range(256)]
        self.bytes_of = {id_: bytes(map(byte_of.__getitem__, token)) for token, id_ in ids.items()}
        self.merges = {(ids[x], ids[y]): (rank, ids[x + y]) for rank, (x, y) in enumerate(merges)}
        self.lookahead = sufficient_lookahead([(ids[x], ids[y], ids[x + y]) for x, y in merges], self.bytes_of)
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.bytes_of |= {id_: content.encode() for content, id_ in self.added.items()}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(SPLIT.replace("{L}+", r"\p{L}+").replace("{N}+", r"\p{N}+").replace("{L}{N}", r"\p{L}\p{N}"))
        self.unknown = unknown_letters()

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_KEPT:
            stream = WordStream(self)
            return stream.feed(word.encode()) + stream.finish()
        if len(self) >= MEMO_WORDS:
            self.clear()
        found = self[word] = packed(self.merge_short(word.encode()))
        return found

    @cached_property
    def classes(self) -> tuple[str, str]:
        """Letters and digits without those that the tokenizer library does not know."""
        unknown = "".join(map(regex.escape, sorted(self.unknown)))
        return rf"[\p{{L}}--[{unknown}]]", rf"[\p{{N}}--[{unknown}]]"

    @cached_property
    def careful_words(self) -> regex.Pattern:
        letters, digits = self.classes
        others = rf"[^\s{letters}{digits}]"
        return regex.compile(SPLIT.replace(r"[^\s{L}{N}]", others).replace("{L}", letters).replace("{N}", digits), regex.V1)

    @cached_property
    def runs(self) -> list[regex.Pattern]:
        """What goes on in an unfinished word, by the kind of its last character. White space leaves its last one to the next word."""
        letters, digits = self.classes
        return [regex.compile(p, regex.V1) for p in (rf"{letters}+", rf"{digits}+", rf"[^\s{letters}{digits}]+", r"\s*(?=\s)")]

    def split(self, text: str) -> list[str]:
        """The words of a text; together they are the text."""
        known = text.isascii() or self.unknown.isdisjoint(text)
        return (self.words if known else self.careful_words).findall(text)

    def merge_short(self, word: bytes) -> list[int]:
        """As :meth:`merge`, faster for words of a few letters and slower for long ones."""
        ids = [self.byte_ids[b] for b in word]
        while len(ids) > 1:
            found = list(map(self.merges.get, zip(ids, ids[1:]), repeat(NO_MERGE)))
            first = min(found)
            if first is NO_MERGE:
                break
            at = found.index(first)
            ids[at:at + 2] = first[1:]
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: the first merge of the list applies first, and each from left to right."""
        ids = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], at, *pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            _, joined, at, left, right = heapq.heappop(queue)
            other = after[at]
            if ids[at] != left or other >= len(ids) or ids[other] != right:
                continue
            ids[at], ids[other], after[at] = joined, -1, after[other]
            if after[at] < len(ids):
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < len(ids):
                    pair = ids[first], ids[after[first]]
                    if pair in self.merges:
                        heapq.heappush(queue, (*self.merges[pair], first, *pair))
        return [id_ for id_ in ids if id_ >= 0]


def sufficient_lookahead(merges: list[tuple[int, int, int]], bytes_of: dict[int, bytes]) -> int:
    """Bytes behind a token after which no later byte can change it; ``merges`` are (left, right, joined) in order."""
    left_part, moved = {}, {}
    for left, right, joined in merges:
        if joined in left_part or any(len(bytes_of[part]) > 1 and part not in left_part for part in (left, right)):
            raise ValueError("every merge must join tokens that are bytes or made by earlier merges, and make a new one")
        chain, start = moved.get(right, 0), right
        while start in left_part:
            start = left_part[start]
            chain = max(chain, moved.get(start, 0))
        moved[left] = max(moved.get(left, 0), len(bytes_of[left]) + chain)
        left_part[joined] = left
    return max(moved.values(), default=0)


def unknown_letters() -> frozenset[str]:
    """Letters and digits too new for the tokenizer library, which splits them like signs."""
    recent = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    probes = {c: f" {c}a" for c in regex.findall(r"\p{L}", recent)} | {c: f" {c}1" for c in regex.findall(r"\p{N}", recent)}
    text = "".join(probes.values())
    found = {text[start:stop] for _, (start, stop) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)}
    return frozenset(c for c, probe in probes.items() if probe not in found)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordStream:
    """Encodes one word, however long: a token is given once the lookahead lies behind it."""

    def __init__(self, merges: MergeList):
        self.merges, self.rest = merges, b""

    def feed(self, part: bytes) -> bytes:
        merges, found, at = self.merges, [], 0
        word = self.rest + part
        block = 4 * merges.lookahead + LONG_RUN
        while len(word) - at > block:
            stop = at + block - merges.lookahead
            for id_ in merges.merge(word[at:at + block]):
                if at + len(merges.bytes_of[id_]) > stop:
                    break
                found.append(id_)
                at += len(merges.bytes_of[id_])
        self.rest = word[at:]
        return packed(found)

    def finish(self) -> bytes:
        word, self.rest = self.rest, b""
        return packed(self.merges.merge(word))


class Encoder:
    """Encodes a text that comes in pieces; ``feed`` and ``finish`` give the ids that are final by then."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.tail = ""       # may begin an added token
        self.held = ""       # may belong to an unfinished word
        self.run = None      # what goes on in a long unfinished word
        self.word = WordStream(merges)

    def feed(self, text: str) -> bytes:
        out, text, at = [], self.tail + text, 0
        for match in self.merges.added_pattern.finditer(text):
            out += [self._words(text[at:match.start()]), self._end(), packed([self.merges.added[match[0]]])]
            at = match.end()
        keep = max(at, len(text) - max(map(len, self.merges.added), default=1) + 1)
        self.tail = text[keep:]
        return b"".join(out) + self._words(text[at:keep])

    def finish(self) -> bytes:
        text, self.tail = self.tail, ""
        return self._words(text) + self._end()

    def _words(self, text: str) -> bytes:
        """Ids of the words that further text can't change. That takes two characters behind a word, as in ``'re``."""
        out, text = b"", self.held + text
        if self.run:
            match = self.run.match(text)
            stop = match.end() if match else 0
            out, text = self.word.feed(text[:stop].encode()), text[stop:]
            if not text or self.run is self.merges.runs[3] and text.isspace():
                self.held = text
                return out
            out, self.run = out + self.word.finish(), None
        words, open_ = self.merges.split(text), 0
        last = words[-1] if words else ""
        while words and open_ < 2:
            open_ += len(words.pop())
        self.held = text[len(text) - open_:]
        out += b"".join(map(self.merges.__getitem__, words))
        if open_ > LONG_RUN and open_ == len(last):
            self.run = next(run for run in self.merges.runs if run.match(last[-1] * 2))
            stop = open_ - (self.run is self.merges.runs[3])
            out, self.held = out + self.word.feed(last[:stop].encode()), last[stop:]
        return out

    def _end(self) -> bytes:
        """Ids of what is left where a text or a stretch before an added token ends."""
        text, run, self.held, self.run = self.held, self.run, "", None
        if run:
            return self.word.feed(text.encode()) + self.word.finish()
        return b"".join(map(self.merges.__getitem__, self.merges.split(text)))


class Decoder:
    """Turns ids that come in pieces into text; bytes that are no character become U+FFFD, unknown ids nothing."""

    def __init__(self, merges: MergeList):
        self.bytes_of, self.state = merges.bytes_of, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.state.decode(b"".join([self.bytes_of.get(id_, b"") for id_ in ids]))

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


@lru_cache(maxsize=2)
def merge_list(path: str) -> MergeList:
    """The file's merges, loaded once per Python worker."""
    return MergeList(path)


def encode_text(text: str | None, merges: MergeList) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit integers; none for a null text."""
    encoder, text = Encoder(merges), text or ""
    return b"".join([encoder.feed(text[at:at + SLICE]) for at in range(0, len(text), SLICE)]) + encoder.finish()


def decode_ids(ids: np.ndarray, merges: MergeList) -> str:
    decoder = Decoder(merges)
    return "".join([decoder.feed(ids[at:at + SLICE].tolist()) for at in range(0, len(ids), SLICE)]) + decoder.finish()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` (an array of integers) of every row, by a byte-level BPE file.

    Ids are those of the tokenizers library, with the file's added tokens found
    in the text and none put around it. A null or empty text has no ids. Rows
    without ``doc_id`` and repeated rows stay; an empty table gives no rows.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merge_list(tokenizer_file)
        for batch in batches:
            found = [encode_text(text.as_py(), merges) for text in batch.column("text")]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, text`` of every row of ``doc_id, ids``; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merge_list(tokenizer_file)
        for batch in batches:
            texts = [decode_ids(ids.values.to_numpy() if ids.is_valid else np.empty(0, int), merges) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
