"""Large ids beside null ones, columns with clashing names, and odd signs. All rows are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import balance_sources, drop_near_duplicates, pack_sequences
from orderlens.llm.archives import read_archives, write_archives
from orderlens.llm.language_id import learn_prototypes, predict_language
from orderlens.llm.mixing import mix_sources, tempered_weights
from orderlens.llm.subwords import word_bpe

LARGE = 2**60 + 1


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(LARGE, "one two three four five six"), (LARGE + 1, "one two three four five six"), (None, "seven eight"), (3, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def test_large_page_ids_stay_exact(spark):
    pages = spark.createDataFrame([(LARGE, "u", "x" * 200), (LARGE + 1, "u", "x" * 200), (None, None, None)], "page_id long, url string, html string")
    found = {(r.page_id, r.record_type, r.refers_to) for r in read_archives(write_archives(pages.coalesce(1))).collect()}
    assert found == {(LARGE, "response", None), (LARGE + 1, "revisit", LARGE), (None, "response", None)}


def test_columns_of_any_name_stay(docs):
    named = docs.withColumns({"source": F.lit("s"), "lang": F.lit("aa")} | {
        c: F.lit(7) for c in ("copies_drawn", "mixed_place", "mixed_source", "mixed_chances", "language_prediction", "row_number")})
    mixed = mix_sources(named, tempered_weights(named), total=40)
    assert mixed.columns == [*named.columns, "copy"] and {r.mixed_source for r in mixed.collect()} == {7}
    predicted = predict_language(named, learn_prototypes(named))
    assert predicted.columns == [*named.columns, "lang_pred", "score"] and {r.language_prediction for r in predicted.collect()} == {7}
    kept = drop_near_duplicates(docs.sparkSession, named, "")
    assert kept.columns == named.columns and {(r.doc_id, r.row_number) for r in kept.collect()} == {(LARGE, 7), (None, 7), (3, 7)}
    assert balance_sources(docs.sparkSession, kept, "").columns == named.columns


def test_pipeline_stages_on_an_empty_table(spark, docs):
    empty = docs.withColumns({"source": F.lit("s"), "lang": F.lit("aa")}).where("false")
    assert [stage(spark, empty, "").count() for stage in (drop_near_duplicates, balance_sources, pack_sequences)] == [0, 0, 0]


def test_word_ids_of_odd_signs():
    path = tokenizer("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), word_bpe(path)
    texts = [f"a{chr(c)}b {chr(c)} 1{chr(c)}" for c in range(128)]
    texts += ["a<|endoftext|>b", "a <|ENDOFTEXT|> b", "<|start<|endoftext|><|startoftext|>", "İ ΣΑΣ\U00010940 ࢏1"]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
