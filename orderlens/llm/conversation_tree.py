"""The tree of common beginnings of conversations, also of those that go on from another one.

A conversation may be a fork: it takes its first turns from a base conversation
and goes on with its own. Forks are never written out. Every stored turn gets
the fingerprint of its conversation up to there, a polynomial over the turns'
hashes. Fingerprints compose: that of a fork follows from the base's at the
fork and the own turns' behind it. So each beginning is a few numbers and a
reference to its last turn, and equal ones meet in one group.

Groups are checked, not trusted: stored turns of one hash must have the same
role and text, and the beginnings of a group must end in the same turn. As their
parents form one group too, they are then equal from the first turn on. If two
different turns ever met, all is done again with other hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_566_083_941, 742_938_285)
"""One number of a fingerprint for each base."""

KEY = ["depth", "f0", "f1", "f2"]
PARENT = ["g0", "g1", "g2"]

BLOCK = 4096
"""Turns of one conversation that are summed in one place."""

LISTED = 10_000
"""Successive conversation ids whose list is put together in one place."""


def power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents below 2**32."""
    result = F.lit(1).cast("long")
    for bit in range(32):
        result = result * F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, pow(base, 1 << bit, PRIME)).otherwise(1) % PRIME
    return result


def running_totals(rows: DataFrame, block: str, order: str, sums: dict[str, Column], backwards: bool = False) -> DataFrame:
    """Add running sums over each conversation in the order of ``order``.

    ``block`` cuts long conversations: each block is summed on its own, and the
    totals of the blocks before it are added.
    """
    place, blocks = (F.col(order).desc(), F.col(block).desc()) if backwards else (F.col(order), F.col(block))
    inside = Window.partitionBy("conv_id", block).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy(blocks).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", block).agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    carried = totals.select("conv_id", block, *(F.sum(name).over(before).alias(f"_{name}") for name in sums)).where(
        F.col(f"_{next(iter(sums))}").isNotNull())
    return rows.withColumns({name: F.sum(value).over(inside) for name, value in sums.items()}).join(
        carried, ["conv_id", block], "left").withColumns(
        {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}).drop(*(f"_{name}" for name in sums))


def hashed_turns(conversations: DataFrame, seed: int) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.struct(role.alias("role"), text.alias("text")).alias("said"),
        F.xxhash64(F.lit(2 * seed), role, text).alias("a"), F.xxhash64(F.lit(2 * seed + 1), text, role).alias("b"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, a, b, words`` of every turn, with the sums ``s`` up to it and its own terms ``t``."""
    order = ["conv_id", "turn", "a", "b"]
    rows = turns.select(*order, F.regexp_count("said.text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "turns")
    rows = running_totals(rows, "part", "row", {"place": F.lit(1)})
    rows = rows.select("conv_id", "place", "a", "b", "words", F.expr(f"place div {BLOCK}").alias("block"), *(
        (F.pmod(F.xxhash64("a", "b", F.lit(k)), F.lit(PRIME)) * power(base, F.col("place")) % PRIME).alias(f"t{k}")
        for k, base in enumerate(BASES)))
    rows = running_totals(rows, "block", "place", {f"s{k}": F.col(f"t{k}") for k in range(len(BASES))})
    return cut_lineage(rows.drop("block"), "fingerprints")


def composed(conv_ids: DataFrame, forks: DataFrame, turns: DataFrame) -> DataFrame:
    """How each conversation follows from its base and its own turns.

    ``shared`` turns come from the base and ``length`` turns are there in all.
    The fingerprint at an own turn is ``factor * s + add``.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("own"))
    forks = forks.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.min(F.struct(F.col("base_id").cast("long").alias("base_id"), F.col("head").cast("long").alias("head"))).alias("fork"))
    rows = conv_ids.join(lengths, "conv_id").join(forks, "conv_id", "left").select(
        "conv_id", "own", "fork.base_id", F.greatest(F.coalesce("fork.head", F.lit(0)), F.lit(0)).alias("head"))
    rows = rows.join(lengths.toDF("base_id", "base_length"), "base_id", "left").select(
        "conv_id", "base_id", "head", F.least("head", F.coalesce("base_length", F.lit(0))).alias("shared"),
        F.greatest(F.col("own") - F.col("head"), F.lit(0)).alias("own"))
    for side, names in (("base", ["base_id", "shared"]), ("cut", ["conv_id", "head"])):
        rows = rows.join(turns.select(F.col("conv_id").alias(names[0]), F.col("place").alias(names[1]),
                                      *(F.col(f"s{k}").alias(f"{side}{k}") for k in range(len(BASES)))), names, "left")
    for k, base in enumerate(BASES):
        factor = power(pow(base, -1, PRIME), F.col("head") - F.col("shared"))
        rows = rows.withColumn(f"factor{k}", factor).withColumn(f"add{k}", F.pmod(
            F.coalesce(f"base{k}", F.lit(0)) - F.col(f"factor{k}") * (F.coalesce(f"cut{k}", F.lit(0)) % PRIME) % PRIME, F.lit(PRIME)))
    return cut_lineage(rows.withColumn("length", F.col("shared") + F.col("own")), "composed")


def beginnings(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """One row per conversation and depth, the empty beginning included: fingerprint ``f``, the parent's ``g``, and the last turn."""
    def rows(joined: DataFrame, depth: Column, fingerprint) -> DataFrame:
        ends = {f"f{k}": fingerprint(k, F.col(f"s{k}")) for k in range(len(BASES))}
        starts = {f"g{k}": fingerprint(k, F.col(f"s{k}") - F.col(f"t{k}")) for k in range(len(BASES))}
        return joined.select("conv_id", depth.cast("long").alias("depth"), *(c.alias(name) for name, c in (ends | starts).items()),
                             "a", "b", "words", (depth == F.col("length")).alias("ends"))

    own = rows(turns.join(convs, "conv_id").where("place > head"), F.col("place") - F.col("head") + F.col("shared"),
               lambda k, s: (F.col(f"factor{k}") * (s % PRIME) + F.col(f"add{k}")) % PRIME)
    taken = convs.where("shared > 0").select("conv_id", "base_id", "length", F.explode(F.sequence(F.lit(1).cast("long"), "shared")).alias("place"))
    taken = rows(taken.join(turns.withColumnRenamed("conv_id", "base_id"), ["base_id", "place"]), F.col("place"), lambda k, s: s % PRIME)
    empty = convs.select("conv_id", "length", *(F.lit(0).alias(c) for c in ("a", "b", "words")),
                         *(F.lit(0).alias(f"{c}{k}") for c in "st" for k in range(len(BASES))))
    return own.unionByName(taken).unionByName(rows(empty, F.lit(0), lambda k, s: s.cast("long")))


def listed_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` of each ``KEY``, read in order and never held as a whole."""
    lists = ends.groupBy(*KEY, F.floor(F.col("conv_id") / LISTED).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for *row, ids in batch[[*KEY, "ids"]].itertuples(index=False, name=None):
                if row == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append([*key, state.hexdigest()])
                key, state = row, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key:
            yield pd.DataFrame([[*key, state.hexdigest()]], columns=[*KEY, "ends_sha256"])

    return lists.repartition(*KEY).sortWithinPartitions(*KEY, "span").mapInPandas(
        digest, ", ".join(f"{c} long" for c in KEY) + ", ends_sha256 string")


def differ(*columns: str) -> Sequence[Column]:
    return [(F.min(c) != F.max(c)).alias(f"{c}_differs") for c in columns]


def prefix_tree(conversations: DataFrame, forks: DataFrame, seed: int = 0) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    ``conversations`` has ``conv_id, turn, role, text``. Turns are ordered by
    ``turn``, null first; repeated numbers by a hash of role and text. Null role or
    text counts as empty. ``forks`` has ``conv_id, base_id, head``: that
    conversation is the first ``head`` turns of ``base_id``, as stored, then its own
    after its first ``head``. A base that is short or absent gives what it has.
    Conversations without a fork are as stored; of several forks of one, the
    smallest holds. Rows without ``conv_id`` are left out, repeated rows are turns
    of their own, other columns are ignored, and an empty table gives no rows.

    Members of a row are the conversations that start with it. ``conv_id`` is the smallest
    member and, with ``depth``, names the row; ``parent_conv_id`` names the row one
    turn shorter. ``n_convs`` counts members, ``n_children`` rows one turn longer, and
    ``n_leaves`` childless rows of the subtree. ``saved_tokens`` are the words that sharing
    saves in the subtree. ``ends_sha256`` is the checksum of the members that end here.
    """
    hashed = hashed_turns(conversations, seed)
    turns = numbered_turns(hashed)
    prefixes = cut_lineage(beginnings(turns, composed(turns.select("conv_id").distinct(), forks, turns)), "beginnings")
    nodes = cut_lineage(prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.every("ends").cast("long").alias("leaf"),
        *(F.min(c).alias(c) for c in PARENT), *differ("a", "b")), "nodes")
    if not (nodes.where("a_differs OR b_differs").isEmpty()
            and hashed.groupBy("a", "b").agg(*differ("said")).where("said_differs").isEmpty()):
        return prefix_tree(conversations, forks, seed + 1)

    # A subtree's sum is that over its members: each row counts for its smallest member, at its own depth.
    counted = prefixes.join(nodes.select("conv_id", "depth", "n_convs", "leaf"), ["conv_id", "depth"], "left").select(
        "conv_id", *KEY, F.expr(f"depth div {BLOCK}").alias("block"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce((F.col("n_convs") - 1) * F.col("words"), F.lit(0)).alias("saved"))
    below = running_totals(counted, "block", "depth", {"n_leaves": F.col("leaf"), "saved_tokens": F.col("saved")}, backwards=True)
    sums = below.groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")))

    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), *(
        F.col(f).alias(g) for f, g in zip(KEY[1:], PARENT)))
    linked = cut_lineage(nodes.where("depth > 0").select("conv_id", "depth", *PARENT).join(parents, ["depth", *PARENT]).select(
        "conv_id", "depth", "parent_conv_id"), "links")
    children = linked.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    return (nodes.join(sums, KEY).join(listed_members(prefixes.where("ends").select("conv_id", *KEY)), KEY, "left")
            .join(linked, ["conv_id", "depth"], "left").join(children, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
