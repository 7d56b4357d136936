"""Near-duplicate embeddings: randomly rotated binary codes with correction factors.

A random rotation turns each unit vector into its signs, one bit a dimension,
and stores how well the signs stand for the vector (the correction factor).
From the signs of one vector and the other vector itself follows an unbiased
estimate of their inner product with a confidence bound. Only pairs whose
bound reaches the threshold are computed exactly, in double precision.

The same kind of signs, from further rotations, deals vectors out to buckets:
similar vectors agree on most signs. As many bucket tables are used as the
stated miss rate asks for. A bucket above one tile is split into blocks, which
meet in pairs, so no task holds a whole hot bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.text_dedup import smallest_reachable
from orderlens.session import cut_lineage

MISS_RATE = 1e-5
BUCKET_VECTORS = 256
BLOCK_VECTORS = 1024
CONFIDENCE = 4.0
"""Half-width of the confidence interval, in the units of the estimate's error bound."""


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng([dimensions, seed]).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def table_shape(largest_group: int, cosine: float, miss_rate: float = MISS_RATE) -> tuple[int, int]:
    """Signs per bucket key and number of tables for groups of up to ``largest_group`` vectors."""
    signs = min(24, max(0, math.ceil(math.log2(max(1, largest_group) / BUCKET_VECTORS))))
    together = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(miss_rate) / math.log(1 - together))


def bucket_keys(vectors: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """One key a table for each unit vector, from the signs of rotated coordinates."""
    dimensions = vectors.shape[1]
    turns = math.ceil(signs * tables / dimensions)
    bits = np.hstack([np.zeros((len(vectors), 0), bool), *(vectors @ rotation(dimensions, 1 + t) > 0 for t in range(turns))])
    return bits[:, :signs * tables].reshape(len(vectors), tables, signs) @ (1 << np.arange(signs, dtype=np.int64))


def similar_pairs(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Matrix of which unit vectors have an inner product of at least ``cosine``."""
    count, dimensions = vectors.shape
    turned = vectors @ rotation(dimensions, 0)
    code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dimensions)
    factor = (code * turned).sum(axis=1)
    estimate = (code @ turned.T) / factor[:, None]
    bound = CONFIDENCE * np.sqrt((1 - np.minimum(factor, 1)**2) / factor**2 / max(1, dimensions - 1))
    rows, columns = np.nonzero(np.triu(estimate + bound[:, None] >= cosine, 1))
    similar = np.zeros((count, count), bool)
    for start in range(0, len(rows), 100_000):
        a, b = rows[start:start + 100_000], columns[start:start + 100_000]
        near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
        similar[a[near], b[near]] = similar[b[near], a[near]] = True
    return similar


def compare_tile(tile: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of one pair of blocks: the linked copies of each vector, and the smallest id it reaches."""
    tile = tile.sort_values("vec_id", ignore_index=True)
    vectors = np.stack(tile["embedding"]).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similar = similar_pairs(vectors, cosine)
    root = smallest_reachable(similar)
    # A pair counts in the first table where it shares a bucket, and where its two blocks meet.
    a, b = np.nonzero(similar)
    keys, table = np.stack(tile["keys"]), int(tile["table"].iloc[0])
    first = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    block, i, j = tile["block"].to_numpy(), tile["i"].iloc[0], tile["j"].iloc[0]
    first &= (i == j) | (block[a] != block[b])
    links = np.bincount(a[first], weights=tile["copies"].to_numpy()[b[first]], minlength=len(tile))
    return pd.DataFrame({"vec_id": tile["vec_id"], "links": links.astype(np.int64), "root": tile["vec_id"].to_numpy()[root]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked when their ``label`` is equal and not null, they
    have the same length, and their cosine in double precision is at least
    ``cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks that vector. A linked pair right at the threshold is missed
    with a probability of at most ``MISS_RATE``.

    Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing, and so do rows without ``vec_id``. Repeated rows count as
    linked copies of each other. Columns other than ``vec_id``, ``embedding``
    and ``label`` are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Equal vectors are one from here on; x + 0.0 makes the two zeros equal.
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))
    copies = cut_lineage(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    largest = copies.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, tables = table_shape(largest, cosine)

    def with_keys(batches):
        for batch in batches:
            keys = np.empty(len(batch), object)
            for length, part in batch.groupby(batch["embedding"].map(len)).indices.items():
                unit = np.stack(batch["embedding"].to_numpy()[part])
                found = bucket_keys(unit / np.linalg.norm(unit, axis=1, keepdims=True), signs, tables)
                for at, key in zip(part, found):
                    keys[at] = key
            yield batch.assign(keys=keys)

    keyed = copies.mapInPandas(with_keys, copies.schema.simpleString()[7:-1].replace(":", " ") + ", keys array<bigint>")
    placed = keyed.select("*", F.size("embedding").alias("length"), F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "length", "table", "key"]
    sizes = placed.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"), F.count("*").alias("members"))
    block = F.pmod(F.xxhash64("vec_id"), "blocks")
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    tiles = (placed.join(sizes.where("members > 1"), bucket).withColumn("block", block)
             .select("*", F.inline(meetings)))
    found = cut_lineage(tiles.groupBy(*bucket, "i", "j").applyInPandas(
        lambda tile: compare_tile(tile, cosine), "vec_id long, links long, root long"), "vector-links")

    linked = connected_components(found, "vec_id", "root").withColumnRenamed("id", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = copies.join(counts, "vec_id", "left").join(linked, "vec_id", "left").select(
        "label", "embedding", F.lit(True).alias("usable"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("root"))
    return rows.join(classes, ["label", "embedding", "usable"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("root", "vec_id")).alias("kept"))
