"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound by
multiplying its letters' vectors, each permuted (rotated) by its place, and a
text's profile is the bundle (sum) of its n-grams. A language's prototype is
the bundle of its training texts' unit profiles, less the mean over languages,
which holds what all languages share. A text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from orderlens.llm.frames import free_name

DIMENSIONS = 512
UNKNOWN = "und"
SHARPNESS = 20.0
"""Scale of cosines before they are turned into shares that add up to one."""
BITS = 21
"""Bits of a code point; three of them make the number of an n-gram."""


@lru_cache
def is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters(text: str) -> np.ndarray:
    """Code points of the letters of ``text`` in lower case, with one 0 for each gap between words and at both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate([[0], np.where(is_letter()[codes], codes, 0), [0]])
    return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]


@F.pandas_udf(BooleanType())
def has_letter(texts: pd.Series) -> pd.Series:
    """Whether each text has a letter; false for null texts."""
    return texts.map(lambda text: bool(text) and bool(letters(text).any())).astype(bool)


class Profiles:
    """Profiles of texts; the vectors of the n-grams met last are kept."""

    def __init__(self, dimensions: int = DIMENSIONS, memory: int = 20_000):
        self.memory = memory
        self.letter: dict[int, np.ndarray] = {}
        self.place: dict[int, int] = {}
        self.vectors = np.empty((memory, dimensions), np.float32)

    def letter_vector(self, code: int) -> np.ndarray:
        if code not in self.letter:
            self.letter[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), self.vectors.shape[1])
        return self.letter[code]

    def places(self, grams: list[int]) -> list[int]:
        """Rows of ``vectors`` that hold these n-grams, at most ``memory`` of them."""
        fresh = [g for g in grams if g not in self.place]
        if len(self.place) + len(fresh) > self.memory:
            self.place.clear()
            fresh = grams
        for gram in fresh:
            codes = [gram >> 2 * BITS, gram >> BITS & (1 << BITS) - 1, gram & (1 << BITS) - 1]
            self.vectors[len(self.place)] = np.prod(
                [np.roll(self.letter_vector(c), place) for place, c in enumerate(codes)], axis=0)
            self.place[gram] = len(self.place)
        return [self.place[g] for g in grams]

    def of(self, text: str | None) -> np.ndarray | None:
        """Unit profile of a text, or None if it has no letter."""
        codes = letters(text) if text else np.zeros(1, np.int64)
        if not codes.any():
            return None
        grams, counts = np.unique((codes[:-2] << 2 * BITS) | (codes[1:-1] << BITS) | codes[2:], return_counts=True)
        total = np.zeros(self.vectors.shape[1], np.float32)
        for start in range(0, len(grams), self.memory):
            part = slice(start, start + self.memory)
            total += counts[part].astype(np.float32) @ self.vectors[self.places(grams[part].tolist())]
        return total / max(np.linalg.norm(total), 1e-9)


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype by language, from all rows of ``docs`` that have a ``lang`` and a letter in ``text``.

    Each task bundles its texts by language; the bundles are added up by
    dimension, so only one vector per language reaches the driver.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (profile := profiles.of(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
        yield pd.DataFrame({"lang": list(sums), "bundle": list(sums.values())})

    bundles = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInPandas(
        bundle, "lang string, bundle array<double>")
    rows = (bundles.select("lang", F.posexplode("bundle").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("x")).collect())
    unit = {r["lang"]: np.array([x["x"] for x in r["x"]]) for r in rows}
    unit = {lang: x / max(np.linalg.norm(x), 1e-9) for lang, x in unit.items()}
    shared = np.mean(list(unit.values()), axis=0) if len(unit) > 1 else 0
    return {lang: (x - shared) / max(np.linalg.norm(x - shared), 1e-9) for lang, x in unit.items()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: Column | str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its share of the similarity to all languages (0 to 1).

    Null texts, texts without a letter, and all texts if there are no
    prototypes get ``und`` with score 0. Only the text is looked at. Ties go to
    the language that comes first in sorted order. Columns of ``docs`` named
    like the two new ones are replaced.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), -1)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiles = Profiles()
        for batch in batches:
            out = []
            for value in batch:
                profile = profiles.of(value) if names else None
                if profile is None:
                    out.append((UNKNOWN, 0.0))
                else:
                    cosines = matrix @ profile
                    share = np.exp(SHARPNESS * (cosines - cosines.max()))
                    out.append((names[int(share.argmax())], float(1 / share.sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found = free_name(docs, "language_prediction")
    return docs.withColumn(found, predict(text)).withColumns({c: F.col(f"{found}.{c}") for c in ("lang_pred", "score")}).drop(found)
