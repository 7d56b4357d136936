"""Corpus operators against brute-force versions, round trips and held-out accuracy; all rows are made up for the tests."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, keep_known_languages
from orderlens.llm.archives import read_archives, write_archives
from orderlens.llm.components import connected_components
from orderlens.llm.language_id import learn_prototypes, predict_language
from orderlens.llm.mixing import cumulative_poisson, mix_sources
from orderlens.llm.packing import first_fit_decreasing, pack_documents
from orderlens.llm.sharding import shard_documents
from orderlens.llm.text_dedup import near_duplicates
from orderlens.llm.token_counts import WORD_START, TokenTrie, count_tokens
from orderlens.llm.vector_dedup import near_duplicate_vectors

SYLLABLES = {"aa": "ba be bi bo bu da de di do du ka ke ki ko ku".split(), "zz": "szu rza czy prze kry wzo tru dlo gny mro".split()}
DOCS = "doc_id long, text string, lang string, source string, family int, rank int, word string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages, copies, near copies, nulls, blanks, a very long text, and columns with clashing names."""
    rng = random.Random(5)
    rows = [(i, invented(rng, ("aa", "zz")[i % 2], rng.randint(1, 120)), ("aa", "zz")[i % 2], "large" if i % 3 else "small") for i in range(120)]
    base = invented(rng, "aa", 100)
    rows += [(200 + i, base, "aa", "large") for i in range(12)]
    rows += [(300 + i, base + " " + invented(rng, "aa", i), "aa", "large") for i in range(1, 25)]
    rows += [(400, None, "aa", None), (401, "", None, "small"), (402, " \n\t", "zz", "small"), (403, "12 34 !?", "aa", "small"),
             (404, "ÉÉ İ ΣΑΣ don't", None, "small"), (405, invented(rng, "zz", 9000), "zz", "large"), (406, "x" * 50_000, "aa", "large"),
             (None, base, None, None), (None, None, None, None)]
    return spark.createDataFrame([(*row, 1, 2, "w") for row in rows], DOCS).repartition(5).cache()


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_components(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long"), "a", "b").collect()}
    pairs = [p for p in pairs if p[0] != p[1]]
    assert found == components({x for p in pairs for x in p}, pairs)


@pytest.mark.parametrize("size, hundredths", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, size, hundredths):
    sets = {}
    for row in docs.where("doc_id IS NOT NULL").collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= hundredths * len(sets[a] | sets[b])]
    root = components(sets, linked)
    rows = near_duplicates(docs, size, hundredths).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_copies_without_an_id_are_dropped(spark):
    rng = random.Random(3)
    first, second, third = (invented(rng, "aa", 100) for _ in range(3))
    rows = [(7, first), (3, first + " ba"), (None, first), (None, second), (None, second + " ba"), (9, third), (9, first)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, first + " ba"), (0, second), (9, third)])


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(int(i), (centres[i % 40] + rng.normal(size=16) * 0.12 * (i % 3)).tolist(), int(i % 40 % 3)) for i in range(400)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0][1], None), (905, [], 1)]
    rows = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([v[1] for v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (np.arange(400)[:, None] % 40 % 3 == np.arange(400) % 40 % 3) & ~np.eye(400, dtype=bool)
    root = components(range(400), list(zip(*(a.tolist() for a in np.nonzero(near)))))
    assert [(rows[i].n_links, rows[i].component_id) for i in range(400)] == [(int(near[i].sum()), root[i]) for i in range(400)]
    assert all(rows[v[0]].n_links == 0 and rows[v[0]].kept for v in odd)


def test_packing_holds_every_token_once(docs):
    model = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = Counter((r.doc_id, tuple(model.encode(r.text or "", add_special_tokens=False).ids + [2])) for r in docs.collect() if r.doc_id is not None)
    pieces = [r for r in pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=256).collect()]
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id is not None:
            assert len(texts.setdefault(p.doc_id, [])) == p.start
            texts[p.doc_id] += ids
    assert Counter((i, tuple(ids)) for i, ids in texts.items()) == want
    for places in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(places)))
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(places)] and ends[-1] <= 256


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = sorted((random.Random(2).randint(1, 60) for _ in range(200)), reverse=True)
    room = [100] * len(lengths)
    for length, (bin_, offset) in zip(lengths, first_fit_decreasing(lengths, 100)):
        assert bin_ == next(i for i, free in enumerate(room) if free >= length) and offset == 100 - room[bin_]
        room[bin_] -= length


def test_archives_round_trip(spark):
    html = ["<p>" + "é" * 80, "<p>" + "é" * 80, "short", "short", None, "", "a\r\n\r\nb" * 40]
    pages = spark.createDataFrame([(i, f"http://x.test/{i}\n" if i else None, h) for i, h in enumerate(html)] + [(None, None, html[0])],
                                  "page_id long, url string, html string")
    manifest = write_archives(pages)
    rows = {r.page_id: r for r in read_archives(manifest).collect()}
    assert len(rows) == 8 and {i for i, r in rows.items() if r.record_type == "revisit"} == {1} and rows[1].refers_to == 0
    assert [bytes(rows[i].payload).decode() for i in range(7) if i != 1] == [h or "" for i, h in enumerate(html) if i != 1]
    assert rows[1].payload_digest == rows[0].payload_digest and rows[1].payload_bytes == len(html[1].encode())
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_token_trie_matches_all_cuts():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.9, "aba": -5.0, WORD_START: -1.0, WORD_START + "a": -2.2}

    def cuts(text):
        if not text:
            yield 0.0, 0
        for end in range(1, len(text) + 1):
            if text[:end] in scores:
                yield from ((scores[text[:end]] + s, n + 1) for s, n in cuts(text[end:]))

    trie = TokenTrie(scores)
    words = {"".join(w) for n in range(1, 8) for w in itertools.product("ab", repeat=n)}
    trie.insert(words)
    for word in words:
        best = max(s for s, _ in cuts(WORD_START + word))
        assert trie[word] in {n for s, n in cuts(WORD_START + word) if math.isclose(s, best)}


def test_token_counts_of_odd_texts(docs):
    rows = {r.doc_id: r for r in count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert rows[400].n_tokens == rows[401].n_tokens == rows[402].n_tokens == 0 and rows[405].n_words == 9000
    assert len({rows[i].n_tokens for i in range(200, 212)}) == 1


def test_mixture_follows_the_weights(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 5.0)], "source string, weight double")
    found = {r[0]: r[1] for r in mix_sources(many, weights).groupBy("source").count().collect()}
    assert set(found) == {"a", "b"} and all(abs(n - 10_000) < 500 for n in found.values())
    assert math.isclose(cumulative_poisson(3.0)[2], math.exp(-3) * (1 + 3 + 4.5))
    null_only = spark.createDataFrame([(None, 1.0)], "source string, weight double")
    assert {r.source for r in mix_sources(docs, null_only, total=50).collect()} == {None}
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_languages_of_held_out_texts(docs):
    learned = learn_prototypes(docs.where("doc_id % 3 != 1"))
    rows = {r.doc_id: r for r in predict_language(docs, learned).collect() if r.doc_id is not None}
    held_out = [rows[i] for i in range(120) if i % 3 == 1 and len(rows[i].text) > 30]
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.95 * len(held_out)
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (400, 401, 402, 403))
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_unlabelled_documents_with_letters_are_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    want = [r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")]
    assert Counter(r.doc_id for r in kept.collect()) == Counter(want)


def test_shards_have_near_equal_bytes(spark, docs):
    even = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50 + 1).cast("int")).alias("text"), F.lit("aa").alias("lang"))
    rows = shard_documents(even, shards=7).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.text_crc32 == zlib.crc32(b"x" * (r.size - 8))
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) < 250
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs, shards=3).count() == docs.count() and shard_documents(docs.limit(0), shards=3).count() == 0
