"""Stretches of text that repeat with a fixed period, found by recompression.

The words of many documents form one sequence, with a separator of its own
after each. Recompression shortens it step by step: runs of one symbol become a
single symbol with a count, then the alphabet is split at random and each pair
from the first part to the second becomes one symbol. What is equal in the text
stays equal in nearly all symbols, so the steps form a grammar on which the
common extension of two places is read off in logarithmic time.

A stretch that repeats a period p at least four times holds two words p apart
on a grid of every 3p-th word. So all places of these grids, n/3p for each p,
are extended both ways, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 1 << 18
"""Words of short documents that are searched together."""

PLACES = 1 << 21
"""Grid places that are extended at a time."""

LEAST_REPEATS, LEAST_WORDS = 4, 6


class Grammar:
    """Nodes of all levels in one numbering, the words first. Neighbours of a level have neighbouring numbers.

    The first and the last word must occur once each, so that no extension passes them.
    """

    def __init__(self, words: np.ndarray, seed: int = 0):
        rng, level = np.random.default_rng(seed), words
        one = np.ones(len(words), int)
        self.parts = [(words, one, -one, one, np.zeros(len(words), bool))]
        self.parents, self.size = [], 0
        while len(level) > 1:
            starts = np.flatnonzero(np.r_[True, level[1:] != level[:-1]])
            if len(starts) < len(level):
                level = self._add(level, starts, blocks=True)
            if len(level) > 1:
                second = rng.integers(0, 2, level.max() + 1, dtype=bool)[level]
                starts = np.flatnonzero(~np.r_[False, second[1:] & ~second[:-1]])
                if len(starts) < len(level):
                    level = self._add(level, starts, blocks=False)
        self.parents.append(np.full(len(level), -1))
        self.symbol, self.length, self.child, self.count, block = map(np.concatenate, zip(*self.parts))
        self.parent = np.concatenate(self.parents)
        self.in_block = (self.parent >= 0) & block[self.parent]
        inner = np.arange(len(self.parent))
        self.edge = {1: (self.parent >= 0) & (self.child[self.parent] == inner),
                     -1: (self.parent >= 0) & (self.child[self.parent] + self.count[self.parent] - 1 == inner)}

    def _add(self, level: np.ndarray, starts: np.ndarray, blocks: bool) -> np.ndarray:
        """Join the symbols of ``level`` from each start to the next; equal groups get the same new symbol."""
        counts = np.diff(np.r_[starts, len(level)])
        tail = counts if blocks else np.where(counts > 1, level[np.minimum(starts + 1, len(level) - 1)] + 1, 0)
        _, symbols = np.unique(level[starts] * (tail.max() + 1) + tail, return_inverse=True)
        lengths = np.add.reduceat(self.parts[-1][1], starts)
        self.parents.append(self.size + len(level) + np.repeat(np.arange(len(starts)), counts))
        self.parts.append((symbols, lengths, self.size + starts, counts, np.full(len(starts), blocks)))
        self.size += len(level)
        return symbols

    def left_in_parent(self, node: np.ndarray, step: int) -> np.ndarray:
        """Nodes from ``node`` to the end of its parent, itself included."""
        first = self.child[self.parent[node]]
        return first + self.count[self.parent[node]] - node if step > 0 else node - first + 1

    def common(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from places ``left`` and ``right`` on, forwards (``step`` 1) or backwards (-1)."""
        found, at, edge = np.zeros(len(left), int), np.arange(len(left)), self.edge[step]
        while len(at):
            equal = self.symbol[left] == self.symbol[right]
            # Equal nodes are passed, within two blocks of one symbol as many as both have left.
            a, b, same = left[equal], right[equal], at[equal]
            hop = np.where(self.in_block[a], np.minimum(self.left_in_parent(a, step), self.left_in_parent(b, step)), 1)
            found[same] += hop * self.length[a]
            a, b = a + step * hop, b + step * hop
            # Where both now lead their parents, the parents are next. Unequal nodes are compared one level below.
            up = edge[a] & edge[b]
            a, b = np.where(up, self.parent[a], a), np.where(up, self.parent[b], b)
            below = ~equal & (self.child[left] >= 0)
            c, d, others = left[below], right[below], at[below]
            c, d = self.child[c], self.child[d]
            if step < 0:
                c, d = c + self.count[left[below]] - 1, d + self.count[right[below]] - 1
            left, right, at = np.r_[a, c], np.r_[b, d], np.r_[same, others]
        return found


def ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, … below each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def grid_places(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try, for texts of ``sizes`` words that start at ``first``."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_REPEATS, 0)
    text, period = np.repeat(np.arange(len(sizes)), periods), ranges(periods) + 1
    step = (LEAST_REPEATS - 1) * period
    counts = -(-(sizes[text] - period) // step)
    block = np.cumsum(counts) // PLACES
    for rows in np.split(np.arange(len(counts)), np.flatnonzero(np.diff(block)) + 1):
        n = counts[rows]
        yield np.repeat(first[text[rows]], n) + ranges(n) * np.repeat(step[rows], n), np.repeat(period[rows], n)


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs in texts of word numbers, in order of text, start and period."""
    sizes = np.array([len(t) for t in texts], int)
    first = np.cumsum(sizes + 1) - sizes
    separators = max((int(t.max()) for t in texts if len(t)), default=0) + 1 + np.arange(len(texts) + 1)
    words = np.concatenate([separators[:1], *(part for t, s in zip(texts, separators[1:]) for part in (t, [s]))]).astype(int)
    grammar, found = Grammar(words), [np.empty((0, 3), int)]
    for place, period in grid_places(first, sizes):
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        start = place - grammar.common(place - 1, place + period - 1, -1)
        length = place + period + grammar.common(place, place + period, 1) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.unique(np.stack([start, length, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also has the multiples of its smallest period.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)]] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    return np.column_stack([text, runs[:, 0] - first[text], runs[:, 1:]])


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, of each run only its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, int)
        np.add.at(change, runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, runs[:, 1] + runs[:, 2], -1)
        words = [word for word, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]
    return b" ".join(words).decode()


RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row.

    Words are what ASCII white space separates, as written. A run is a stretch
    of at least six words that repeats its smallest period at least four times
    and can't be made longer. ``runs`` lists ``start`` (from 0), ``length`` and
    ``period`` by start, then period. ``collapsed`` is the text without what the
    runs repeat, its words joined by one space. Null and empty texts have no runs and
    an empty ``collapsed``. Rows without ``doc_id`` and repeated rows stay; an
    empty table gives no rows. Columns other than ``doc_id`` and ``text`` are
    ignored. Memory grows with the longest text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, waiting, numbers, size = 0, [], {}, 0
            for stop, text in enumerate(batch.column("text"), 1):
                words = (text.as_py() or "").encode().split()
                waiting.append((words, np.array([numbers.setdefault(w, len(numbers)) for w in words], int)))
                size += len(words)
                if size >= BATCH_WORDS or stop == len(batch):
                    yield described(batch.column("doc_id")[at:stop], waiting)
                    at, waiting, numbers, size = stop, [], {}, 0

    def described(ids: pa.Array, texts: list[tuple[list[bytes], np.ndarray]]) -> pa.RecordBatch:
        runs = find_runs([numbers for _, numbers in texts])
        ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        collapsed = [without_repeats(words, runs[a:b]) for (words, _), a, b in zip(texts, ends, ends[1:])]
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(RUNS))
        return pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(ends.astype("i4"), rows), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and checksums of all runs and of the collapsed text.

    The run with the greatest ratio of length to period counts; ties go to the
    smallest start, then period. Its four columns are null where there is no run.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
