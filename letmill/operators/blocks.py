"""Sequential processing of grouped rows (blocks). The caller is responsible for bounding block size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_PER_SLICE = 512


def map_blocks(
    rows: DataFrame,
    block: Sequence[str],
    work: Callable[[Iterator[dict[str, Any]]], Iterable[Any]],
    schema: StructType,
) -> DataFrame:
    """Group `rows` by the `block` columns, apply `work` to each group and return the resulting rows.

    Groups are streamed through shared Arrow batches, so millions of small groups cost no more than a few large ones.
    """
    row_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, ROWS_PER_SLICE)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_SLICE)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*block)
        )
        results = (result for _, group_rows in groups for result in work(group_rows))
        while output_rows := list(islice(results, ROWS_PER_SLICE)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return (
        rows.repartition(*block)
        .sortWithinPartitions(*block)
        .mapInArrow(process_partition, schema)
    )
