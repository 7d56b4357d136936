"""Pack tokenised documents into training sequences of equal length.

Documents longer than a sequence are cut into full sequences and a rest. All
pieces are dealt to random groups, and each group is packed on its own by
first-fit decreasing: the longest piece first, into the first sequence with
room. A tournament tree over the sequences' free room finds it in logarithmic
time. Groups have a bounded mean size, so tasks don't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.llm.frames import map_rows, rows_of
from orderlens.llm.subwords import word_bpe

GROUP_DOCUMENTS = 4096


class FreeRoom:
    """Tournament tree: every inner node holds the largest free room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Take ``length`` from the first bin with room; gives the bin and its room before."""
        room, node = self.room, 1
        while node < self.leaves:
            node = 2 * node if room[2 * node] >= length else 2 * node + 1
        before, bin_ = room[node], node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_, before


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece; pieces come longest first."""
    tree = FreeRoom(len(lengths), capacity)
    return [(bin_, capacity - room) for bin_, room in map(tree.place, lengths)]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, start, length, doc_tokens, ids`` (unsigned 32-bit, little-endian)."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_bpe(tokenizer_file)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.encode(text) + end
                total = len(ids) // 4
                pieces += [(doc_id, at, min(capacity, total - at), total, ids[4 * at:4 * (at + capacity)])
                           for at in range(0, total, capacity)]
            columns = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pd.DataFrame({name: pd.Series(values, dtype="object") for name, values in zip(columns, zip(*pieces))}, columns=columns)

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, seed: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``start`` counts the document's tokens before the piece and ``offset`` the
    sequence's. A sequence has no gaps and at most ``capacity`` tokens; what is
    missing at its end is padding. Each document ends with ``end_id``, so null
    and empty texts are one token long. Rows without ``doc_id`` and repeated
    rows are packed like any other. An empty table gives no rows. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens", "ids"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        group = rows_of(table)
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins = first_fit_decreasing(group["length"].tolist(), capacity)
        first = int(group["part"].iloc[0]) << 32
        group = group.assign(sequence_id=[first + b for b, _ in bins], offset=[o for _, o in bins])
        return pa.Table.from_pandas(group[schema.names], schema, preserve_index=False)

    packed = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    schema = to_arrow_schema(StructType.fromDDL(packed))
    return pieces.groupBy("part").applyInArrow(pack, packed)
