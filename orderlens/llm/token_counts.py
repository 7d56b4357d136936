"""Unigram token counts of whole texts, by dynamic programming over a trie.

The distinct pre-tokens (words) of a batch of texts are inserted in a trie. A
node stands for a prefix, and its forward score is the best log-probability of
any way to cut that prefix into vocabulary pieces. The score is computed once
per node, so words that begin alike share the work. The node where a word ends
stores how many tokens the best cut has; a text's count is the sum over its words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import map_rows
from orderlens.llm.words import MEMO_WORDS

WORD_START = "▁"
TEXTS = 500
"""Texts whose words are inserted together."""
BRANCH_LETTERS = 64
"""Letters of a word that stay in the trie; later ones are scored by the same steps."""


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability by piece of a sentencepiece file.

    The file orders its pieces by merge, which is close to their order by
    frequency; Zipf's law turns the rank into a probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class TokenTrie(dict):
    """Token count by word.

    A node is ``(score, tokens, open)``: the best score of its prefix and the
    tokens of that cut, and the pieces that have begun in the prefix and may go
    on, each with the score and tokens before it. New words are inserted in
    sorted order, so each prefix is met once and only the branch in hand is kept.
    """

    def __init__(self, scores: dict[str, float]):
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.pieces: dict = {}
        for piece, score in scores.items():
            at = self.pieces
            for letter in piece:
                at = at.setdefault(letter, {})
            at[""] = score
        self.root = self.follow((0.0, 0, []), WORD_START)

    def follow(self, node: tuple, letter: str) -> tuple:
        """The node of ``node``'s prefix and one more letter.

        A letter that no piece covers is written as its UTF-8 bytes, one token
        each. Equal scores go to the cut with the longest last piece.
        """
        before, count, begun = node
        size = len(letter.encode("utf-8", "surrogatepass"))
        best, tokens, going_on = before + size * self.unknown, count + size, []
        for piece, score, n in [*begun, (self.pieces, before, count)]:
            if longer := piece.get(letter):
                going_on.append((longer, score, n))
                if "" in longer and score + longer[""] > best:
                    best, tokens = score + longer[""], n + 1
        return best, tokens, going_on

    def insert(self, words: set[str]) -> None:
        """Store the token counts of these words at least."""
        if len(self) + len(words) > MEMO_WORDS:
            self.clear()
        branch, last = [self.root], ""
        for word in sorted(words - self.keys()):
            shared = len(commonprefix((last, word[:BRANCH_LETTERS])))
            del branch[shared + 1:]
            for letter in word[shared:BRANCH_LETTERS]:
                branch.append(self.follow(branch[-1], letter))
            node, last = branch[-1], word[:BRANCH_LETTERS]
            for letter in word[BRANCH_LETTERS:]:
                node = self.follow(node, letter)
            self[word] = node[1]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_tokens, longest_word_tokens``.

    Words are split at white space and scored with a leading word mark. Null
    and blank texts have no words and no tokens. Repeated rows and rows without
    ``doc_id`` are counted like any other; an empty table gives no rows. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TokenTrie(piece_scores(model_file))
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                if at % TEXTS == 0:
                    trie.insert({w for t in batch["text"][at:at + TEXTS] for w in (t or "").split()})
                words = Counter((text or "").split())
                tokens = [trie[w] for w in words]
                rows.append((words.total(), sum(map(int.__mul__, tokens, words.values())), max(tokens, default=0)))
            table = pd.DataFrame(rows, columns=["n_words", "n_tokens", "longest_word_tokens"])
            yield table.assign(doc_id=batch["doc_id"].to_numpy())

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), count,
                    "doc_id long, n_words long, n_tokens long, longest_word_tokens long").select(
        "doc_id", "n_words", "n_tokens", "longest_word_tokens")
