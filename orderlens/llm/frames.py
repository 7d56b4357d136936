"""Python functions over rows that keep integers exact and leave other columns alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def rows_of(batch: pa.RecordBatch | pa.Table) -> pd.DataFrame:
    """As pandas; a column of integers with nulls holds Python integers, as floating point would round large ids."""
    return batch.to_pandas(integer_object_nulls=True)


def map_rows(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``df.mapInPandas`` for tables whose integer columns may hold nulls."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in function(map(rows_of, batches)):
            yield from pa.Table.from_pandas(found[arrow.names], arrow, preserve_index=False).combine_chunks().to_batches()

    return df.mapInArrow(convert, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
