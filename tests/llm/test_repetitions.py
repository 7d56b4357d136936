"""Periodic runs against a search of every period. All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from orderlens.llm.repetitions import find_runs, periodic_runs, run_digests


def every_run(words):
    """Runs by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def invented(rng):
    letters = rng.choice([1, 2, 3, 50])
    words = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        words += [rng.randrange(letters) for _ in range(rng.randint(1, 8))] * rng.randint(1, 9)
    return words


def test_runs_of_random_texts():
    rng = random.Random(7)
    for _ in range(60):
        texts = [invented(rng) for _ in range(rng.randint(1, 6))]
        expected = [[i, *run] for i, words in enumerate(texts) for run in every_run(words)]
        assert find_runs([np.array(t, int) for t in texts]).tolist() == expected


def test_one_word_without_end():
    assert find_runs([np.zeros(50_000, int)]).tolist() == [[0, 0, 50_000, 1]]


def test_documents_with_odd_rows(spark):
    repeated = "x y " * 5 + "z z z z z z"
    rows = [(2**60 + 1, repeated, "c"), (None, repeated, "c"), (2, None, "c"), (3, "", "c"), (4, "a\x0bb  c d", "c"), (4, "q " * 5, "c")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, collapsed string"))
    runs = [(0, 10, 2), (10, 6, 1)]
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str) == sorted(
        [(2**60 + 1, runs, "x y z"), (None, runs, "x y z"), (2, [], ""), (3, [], ""), (4, [], "a b c d"), (4, [], "q q q q q")], key=str)

    digests = {r.doc_id: r for r in run_digests(found).collect()}
    best = digests[2**60 + 1]
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (2, 10, 6, 1, 6000)
    assert best.runs_sha256 == hashlib.sha256(b"0,10,2\n10,6,1\n").hexdigest()
    assert best.collapsed_sha256 == hashlib.sha256(b"x y z").hexdigest()
    assert digests[2].start is None and digests[2].runs_sha256 == digests[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
