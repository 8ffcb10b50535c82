"""Shared Spark helpers for corpus operators: Arrow-batched columns, result joins and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    create_map,
    greatest,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from letmill.operators.rows import with_column_evaluated_once, top_per_key

TRANSFER_BYTES = 8 << 20
SLICE_BYTES = 3 << 20
MAX_LABELS = 1000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table_name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def whole_text(column: Column | str = "text") -> Column:
    """Cast `column` to a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, even if `use` reads it for every element of an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def between(values: Column, start: Column, end: Column) -> Column:
    """Return `values[start:end]`. Avoids Spark's `slice`, which copies the whole array on every call in a lambda."""
    return when(
        start < end, transform(sequence(start, end - 1), lambda i: values[i])
    ).otherwise(array())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `TRANSFER_BYTES`, since the default only suits narrow rows."""
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > TRANSFER_BYTES
    ):
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(TRANSFER_BYTES))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of `values` of at most `max_bytes`. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def add_batched_columns(
    docs: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to Arrow slices of `input_col`, without a shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, max_bytes):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(batch_fn(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF must be marked nondeterministic to stop Spark from duplicating it in a downstream filter.
    udf = arrow_udf(compute_columns, return_type).asNondeterministic()
    struct_col = return_type.names[0]
    return docs.withColumn(struct_col, udf(input_col)).withColumns(
        {name: col(struct_col)[name] for name in return_type.names}
    )


def document_key() -> Column:
    """Build a compact join key that distinguishes different texts even when `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results_df` to `docs` and add the columns that `derive_columns` builds from each result row.

    The result row is null for unmatched documents. `results_df` must have at most one row per `document_key`,
    stored in its `key` column. It is the build side of a shuffle hash join, so texts are never sorted, and all
    uses of the same `docs` columns in one query reuse one shuffle. The join key is computed before that
    shuffle, so texts that are not read downstream are not shuffled.
    """
    key_col, struct_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "found"))
    build_df = results_df.select(struct("*").alias(struct_col)).hint("shuffle_hash")
    joined_df = docs.withColumn(key_col, document_key()).join(
        build_df, col(key_col) == col(struct_col)["key"], "left"
    )
    derived_cols = dict(derive_columns(col(struct_col)))
    output_df = joined_df.withColumns(derived_cols).drop(key_col, struct_col)
    # Spark would otherwise inline a rewritten text column into the next operator's Python UDF and fail to plan it.
    return (
        with_column_evaluated_once(output_df, "text", col("text"))
        if "text" in derived_cols
        else output_df
    )


def extract_at_positions(
    docs: DataFrame,
    positions_df: DataFrame,
    extract_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per struct in `extract_fn(positions_row, text)`, and a row of nulls per unmatched document.

    The text is read from a struct of the full row to prevent column pruning. This lets a later
    `join_document_results` that keeps the other columns reuse the shuffle, so texts are shuffled once, not twice.
    """

    def derive_columns(positions_row: Column) -> dict[str, Column]:
        return {
            "places": when(
                positions_row.isNotNull(),
                bind(
                    struct(docs["*"]),
                    lambda row: extract_fn(positions_row, row["text"]),
                ),
            )
        }

    return join_document_results(docs, positions_df, derive_columns).select(
        inline_outer("places")
    )


def sample_excerpts(
    docs: DataFrame, label: Column, rows_per_label: int, max_chars: int
) -> list[Row]:
    """Collect a stratified training sample of (`label`, `text`), with up to `rows_per_label` excerpts per label.

    Each excerpt has at most `max_chars` characters. Rows and offsets are selected by hash, so the sample does
    not depend on partitioning. Rows with a null label are dropped. Raises ValueError if there are more than
    `MAX_LABELS` labels.
    """
    labelled_df = docs.select(
        label.cast("string").alias("label"), "doc_id", whole_text().alias("text")
    ).dropna(subset="label")
    counts = labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A model can learn at most {MAX_LABELS} labels.")
    if not counts:
        return []
    # Each scan task samples a fraction that yields about twice the required rows overall, regardless of input size.
    fractions = create_map(
        *(
            lit(value)
            for name, count in counts
            for value in (name, 2 * rows_per_label / count)
        )
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / float(1 << 53)
    start = pmod(F.hash("draw"), greatest(length("text") - max_chars, lit(0)) + 1) + 1
    sampled_df = labelled_df.withColumn("draw", uniform_hash).where(
        col("draw") < fractions[col("label")]
    )
    excerpts_df = sampled_df.select(
        "label", "draw", substring("text", start, max_chars).alias("text")
    )
    return sorted(
        top_per_key(excerpts_df, ["label"], ["draw"], rows_per_label)
        .select("label", "text")
        .collect()
    )
