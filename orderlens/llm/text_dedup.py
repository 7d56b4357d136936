"""Near-duplicate documents: circulant MinHash, banding, and exact checks on full shingle sets.

1. Every text becomes its set of word shingles and a signature. Two
   permutations give all signature coordinates: the first scatters shingles
   over a ring of positions, the second is read from each position onwards,
   so coordinate k is the second permutation shifted by k. Texts with equal
   sets are one *class* from here on, however many copies there are.
2. Signatures are cut into bands. Classes that share a band with the smallest
   id of its bucket, directly or through others, form a *family*: linked
   texts are in one family (but for the stated miss rate), unlinked ones may be.
3. The texts of each family are compared exactly, in tiles of bounded size.
   A family above one tile is split into blocks. Its smallest member visits all
   blocks; members that stay apart from it then visit all blocks as well.
4. Components of the confirmed links give every document its class id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.frames import map_rows
from orderlens.llm.words import WordHashes, mixed, shingles
from orderlens.session import cut_lineage

COORDINATES = 128
RING = 1 << 20
MISS_RATE = 1e-6
BLOCK_DOCUMENTS = 400
BLOCK_SHINGLES = 1_000_000


def band_rows(similarity: float, coordinates: int = COORDINATES, miss_rate: float = MISS_RATE) -> int:
    """Most rows a band can have so that a pair at ``similarity`` shares no band with at most ``miss_rate``."""
    fitting = [r for r in range(1, 17) if (1 - similarity**r) ** (coordinates // r) <= miss_rate]
    if not fitting:
        raise ValueError(f"{coordinates} coordinates are too few for similarity {similarity}")
    return max(fitting)


class CirculantMinHash:
    """Signatures of shingle sets from one permutation and its circular shifts."""

    def __init__(self, coordinates: int = COORDINATES, ring: int = RING, seed: int = 17):
        ranks = np.random.default_rng(seed).permutation(ring).astype(np.uint32)
        around = np.concatenate([ranks, ranks[:coordinates]])
        self.ring, self.shifted = ring, np.lib.stride_tricks.sliding_window_view(around, coordinates)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        at = (mixed(hashes ^ np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.ring)).astype(np.int64)
        return np.min([self.shifted[at[i:i + 4096]].min(axis=0) for i in range(0, len(at), 4096)], axis=0)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    bands = signature[:len(signature) // rows * rows].reshape(-1, rows).astype(np.uint64)
    key = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, k] + np.uint64(1))
    return key.view(np.int64)


def shingle_signatures(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per document: ``n_shingles``, a 128-bit fingerprint of its shingle set, and its band keys."""
    rows = band_rows(similarity)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        minhash, hashes = CirculantMinHash(), WordHashes()
        for batch in batches:
            out = []
            for text in batch["text"]:
                found = shingles(text, size, hashes)
                if len(found):
                    prints = (int(mixed(found).sum().view(np.int64)), int(mixed(~found).sum().view(np.int64)))
                    out.append((len(found), *prints, band_keys(minhash.signature(found), rows)))
                else:
                    out.append((0, 0, 0, []))
            table = pd.DataFrame(out, columns=["n_shingles", "set_a", "set_b", "bands"])
            yield table.assign(doc_id=batch["doc_id"].to_numpy())

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), sign, "n_shingles long, set_a long, set_b long, bands array<long>, doc_id long")


def linked_pairs(sets: list[np.ndarray], hundredths: int) -> np.ndarray:
    """Matrix of which sets have 100 * intersection >= ``hundredths`` * union."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), np.int64), max(1, 4_000_000 // len(sets))
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += np.rint(part @ part.T).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= hundredths * (sizes[:, None] + sizes[None, :] - common)


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest index reachable from it."""
    label = np.arange(len(linked))
    while True:
        nearest = np.where(linked, label[None, :], len(linked)).min(axis=1)
        nearest = np.minimum(label, nearest)
        nearest = nearest[nearest]
        if np.array_equal(nearest, label):
            return label
        label = nearest


def confirmed_links(tiles: DataFrame, size: int, hundredths: int, tasks: int) -> DataFrame:
    """Links ``(a, b)`` that join what is linked within each tile ``(family, i, j)`` of texts."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hashes, out = WordHashes(), []
        for _, tile in group.groupby(["family", "i", "j"]):
            tile = tile.drop_duplicates("doc_id").sort_values("doc_id")
            if len(tile) > 1:
                ids = tile["doc_id"].to_numpy()
                root = smallest_reachable(linked_pairs([shingles(t, size, hashes) for t in tile["text"]], hundredths))
                moved = root != np.arange(len(ids))
                out.append(pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    task = F.pmod(F.xxhash64("family", "i", "j"), F.lit(tasks))
    return tiles.withColumn("task", task).groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, hundredths: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when ``100 * intersection >= hundredths * union`` of
    their sets of distinct ``size``-word shingles. ``component_id`` is the
    smallest ``doc_id`` reachable over links, itself included, and ``kept``
    marks that document.

    Null texts and texts without words have no shingles and link with nothing.
    Repeated rows each get the same result. Rows without ``doc_id`` follow the
    documents with an equal set, and are kept only if there is none. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    signed = cut_lineage(shingle_signatures(docs, size, hundredths / 100), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    classes = cut_lineage(classes, "classes")

    placed = classes.where("class_id IS NOT NULL").select("class_id", F.explode("bands").alias("band"))
    buckets = placed.groupBy("band").agg(F.min("class_id").alias("first_id"), F.count("*").alias("members"))
    shared = placed.join(buckets.where("members > 1").drop("members"), "band").select("class_id", "first_id")
    families = connected_components(shared, "class_id", "first_id")

    members = classes.join(families.withColumnRenamed("id", "class_id"), "class_id").select(
        "class_id", "n", F.col("component").alias("family"))
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    members = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        members.withColumnRenamed("class_id", "doc_id"), "doc_id")
    texts = cut_lineage(texts, "family-texts")
    total = texts.agg(F.sum("n")).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, total // (BLOCK_SHINGLES // 2))

    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = texts.withColumn("i", F.explode(F.when(F.col("doc_id") == F.col("family"), everywhere).otherwise(
        F.array("block")))).withColumn("j", F.lit(-1).cast("long"))
    links = cut_lineage(confirmed_links(first.select("family", "i", "j", "doc_id", "text"), size, hundredths, tasks),
                        "confirmed")
    apart = (texts.where("blocks > 1").drop("text")
             .join(connected_components(links, "a", "b").withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .where(F.coalesce("component", "doc_id") != F.col("family")).select("doc_id", "family"))
    apart = cut_lineage(apart, "apart")
    if not apart.isEmpty():
        groups = apart.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("groups"))
        large = texts.where("blocks > 1").join(groups, "family")
        visitors = (large.join(apart.select("doc_id"), "doc_id")
                    .withColumn("j", F.pmod(F.xxhash64("doc_id"), "groups")).withColumn("i", F.explode(everywhere)))
        hosts = large.withColumn("i", F.col("block")).withColumn(
            "j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
        wanted = ["family", "i", "j", "doc_id", "text"]
        more = confirmed_links(hosts.select(wanted).unionByName(visitors.select(wanted)), size, hundredths, tasks)
        links = cut_lineage(links.unionByName(more), "confirmed")

    linked = connected_components(links, "a", "b").withColumnRenamed("id", "class_id")
    classes = classes.select("set_a", "set_b", "class_id").join(linked, "class_id", "left").select(
        "set_a", "set_b", F.lit(True).alias("classed"), F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("classed"), F.col("component")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(classes, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
