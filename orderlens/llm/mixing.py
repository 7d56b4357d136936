"""Mix sources to target weights by Poisson replication.

A source's mean repetition is its target share of the mixture over its share of
the corpus. Each document draws how often it appears from a Poisson
distribution with that mean, by inverting it at a value hashed from the
document, so the draw needs no state and is the same on every run. Copies are
then dealt to random places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import free_name
from orderlens.llm.sharding import unit_hash
from orderlens.session import cut_lineage


def cumulative_poisson(mean: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... until it is 1 to double precision."""
    if mean <= 0:
        return [1.0]
    k = np.arange(int(mean + 12 * np.sqrt(mean) + 40))
    log_factorial = np.cumsum(np.log(np.maximum(k, 1)))
    return np.cumsum(np.exp(k * np.log(mean) - mean - log_factorial)).tolist()


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``(source, weight)``: each source's number of documents to the power ``exponent``, which lifts small sources."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, total: int | None = None, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` repeated and shuffled so that sources have their target ``weights``.

    ``weights`` holds ``source`` (null is a source like others) and ``weight``;
    sources that it lacks, or gives no positive weight, are left out. The
    mixture has ``total`` rows in the mean, by default as many as ``docs``.
    ``copy`` numbers the appearances of a row from 1; a column of that name in
    ``docs`` is replaced, all others stay as they are. Rows that are equal in
    ``doc_id`` and ``text`` are drawn alike. An empty table gives no rows.
    """
    sizes = docs.groupBy(F.col("source").alias("mixed_source")).agg(F.count("*").alias("rows"))
    weights = weights.where("weight > 0").groupBy(F.col("source").alias("mixed_source")).agg(F.sum("weight").alias("weight"))
    sizes = cut_lineage(sizes.alias("s").join(weights.alias("w"), F.expr("s.mixed_source <=> w.mixed_source")).select(
        "s.mixed_source", "rows", "weight"), "source-sizes")
    weight_sum = sizes.agg(F.sum("weight")).first()[0] or 1.0
    total = docs.count() if total is None else total

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mean = batch["weight"] / weight_sum * total / batch["rows"]
            yield pd.DataFrame({"mixed_source": batch["mixed_source"], "mixed_chances": mean.map(cumulative_poisson)})

    source_type = docs.schema["source"].dataType.simpleString()
    chances = cut_lineage(sizes.mapInPandas(invert, f"mixed_source {source_type}, mixed_chances array<double>"), "chances")
    chances = chances.toDF(*(free_name(docs, c) for c in chances.columns))
    draw = unit_hash(F.lit(seed), "doc_id", "text")
    copies = F.size(F.filter(chances.columns[1], lambda p: p <= draw))
    drawn, place = free_name(docs, "copies_drawn"), free_name(docs, "mixed_place")
    mixed = docs.join(chances, docs["source"].eqNullSafe(F.col(chances.columns[0]))).withColumn(drawn, copies)
    mixed = mixed.where(F.col(drawn) > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(drawn))))
    mixed = mixed.drop(*chances.columns, drawn).withColumn(
        place, F.xxhash64(F.lit(seed + 1), "doc_id", F.coalesce("text", F.lit("")), "copy"))
    return mixed.repartition(place).sortWithinPartitions(place).drop(place)
