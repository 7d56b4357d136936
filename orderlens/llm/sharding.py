"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits all rows at the weighted median of their widest dimension, then
each half likewise, until every leaf holds the target bytes of one shard. So a
shard's documents are alike in their metadata. Medians come from histograms
over all rows, narrowed until the cut is within the tolerance; only the
histograms reach the driver. A finished tree is a column expression: rows are
dealt to shards without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

BINS = 2048
TOLERANCE = 0.0005
"""Bytes by which a cut may miss the median, as a share of one shard."""
SLOT_ROWS = 20_000
GROUP, ROW = 2.0**-16, 2.0**-34
"""Room that a coordinate leaves to tell texts, and rows with equal texts, apart."""


@dataclass
class Part:
    """A node of the tree: a leaf while ``below`` is None."""

    shards: int
    first: int = 0
    axis: str = ""
    cut: float = 0.0
    below: Part | None = None
    above: Part | None = None

    def column(self) -> Column:
        """The number of the first shard in each row's leaf."""
        if self.below is None:
            return F.lit(self.first)
        return F.when(F.col(self.axis) < self.cut, self.below.column()).otherwise(self.above.column())


def unit_hash(*columns: Column | str) -> Column:
    """Evenly spread value from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(2.0**53)


def weighted_cuts(points: DataFrame, axes: dict[int, str], goals: dict[int, float], slack: float) -> dict[int, float]:
    """For each ``leaf`` in ``axes``, the value of its axis below which about ``goals`` bytes lie."""
    low, high, under = ({first: x for first in axes} for x in (0.0, 2.0, 0.0))
    cuts: dict[int, float] = {}
    while len(cuts) < len(axes):
        open_ = [first for first in axes if first not in cuts]
        at = F.coalesce(*(F.when(F.col("leaf").isin([f for f in open_ if axes[f] == a]), F.col(a)) for a in set(axes.values())))
        by_leaf = lambda values: F.element_at(F.lit([values.get(f, 0.0) for f in range(max(open_) + 1)]), F.col("leaf") + 1)
        bin_ = F.floor((at - by_leaf(low)) * BINS / by_leaf({f: high[f] - low[f] for f in open_}))
        rows = (points.where(F.col("leaf").isin(open_)).select("leaf", bin_.alias("bin"), "bytes")
                .where(F.col("bin").between(0, BINS - 1)).groupBy("leaf", "bin")
                .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).toPandas())
        for first in open_:
            own, weights, held = rows[rows["leaf"] == first], np.zeros(BINS), np.zeros(BINS, np.int64)
            weights[own["bin"]], held[own["bin"]] = own["bytes"], own["rows"]
            total = under[first] + np.cumsum(weights)
            bin_at = min(int(np.searchsorted(total, goals[first])), BINS - 1)
            width = (high[first] - low[first]) / BINS
            start_at, before = low[first] + bin_at * width, total[bin_at] - weights[bin_at]
            if weights[bin_at] <= slack or held[bin_at] == 1 or width < 2.0**-50:
                cuts[first] = start_at if goals[first] - before < total[bin_at] - goals[first] else start_at + width
            low[first], high[first], under[first] = start_at, start_at + width, before
    return cuts


def grow_tree(points: DataFrame, axes: list[str], shards: int) -> Part:
    """Tree with ``shards`` leaves over ``points``, which has ``bytes`` and the ``axes``, values from 0 up to 2."""
    root = Part(shards)
    leaves = [root]
    while leaves := [part for part in leaves if part.shards > 1]:
        dealt = points.withColumn("leaf", root.column())
        spans = dealt.groupBy("leaf").agg(F.sum("bytes").alias("bytes"), *(
            (F.max(a) - F.min(a)).alias(a) for a in axes)).collect()
        spans = {row["leaf"]: row for row in spans}
        widest = {p.first: max(axes, key=lambda a: spans[p.first][a]) for p in leaves if p.first in spans}
        goals = {p.first: spans[p.first]["bytes"] * (p.shards // 2) / p.shards for p in leaves if p.first in spans}
        slack = TOLERANCE * sum(row["bytes"] for row in spans.values()) / shards
        cuts = weighted_cuts(dealt, widest, goals, slack)
        for part in leaves:
            half = part.shards // 2
            part.axis, part.cut = widest.get(part.first, axes[0]), cuts.get(part.first, 1.0)
            part.below, part.above = Part(half, part.first), Part(part.shards - half, part.first + half)
        leaves = [half for part in leaves for half in (part.below, part.above)]
    return root


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    Give the number of shards, or the bytes one shard should hold. ``size`` is
    the text's UTF-8 bytes plus 8 for the id. Dimensions are the logarithm of
    the size and the language. Documents with equal texts have equal places
    but for a last digit, so a group of copies is split only where it is too
    heavy for a cut beside it. ``slot`` numbers a shard's rows from 0 without gaps.

    Null texts are empty; null ids, null languages and repeated rows are dealt
    out like any other rows. An empty table gives no rows. Columns other than
    ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    points = docs.select(F.col("doc_id").cast("long"), "lang", (F.octet_length(text) + F.lit(8)).cast("long").alias("bytes"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    apart = GROUP * unit_hash("text_crc32") + ROW * unit_hash("doc_id")
    points = cut_lineage(points.select(
        "doc_id", "bytes", "text_crc32", (F.log2("bytes") / 64 + apart).alias("by_size"),
        (F.when(F.col("lang").isNull(), 0.0).otherwise(unit_hash("lang")) + apart).alias("by_language")), "points")
    rows, total = points.agg(F.count("*"), F.sum("bytes")).first()
    if shards is None:
        shards = max(1, round((total or 0) / target_bytes))
    placed = points.withColumn("shard", grow_tree(points, ["by_size", "by_language"], shards).column())

    batches = max(1, rows // (shards * SLOT_ROWS))
    placed = placed.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(batches)))
    counts = placed.groupBy("shard", "batch").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "batch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "batch").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "batch"]).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"))
