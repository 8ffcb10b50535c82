"""Mix sources to target weights with weighted fair queueing (Demers et al., 1989), using only built-in functions.

Each source queues its documents in pseudorandom order. A document's virtual finish time is its source's
cumulative word count at the end of that document, divided by the source's target. The mix is the union of
all queues, sorted by finish time and truncated at the budget. Any contiguous range of it therefore contains
the sources in the target proportions.

Fairness is only guaranteed to within the largest packet. Long documents are therefore queued in pieces,
so a document that just misses the cutoff cannot cost its source a large share of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from letmill.llm.documents import (
    between,
    bind,
    document_key,
    extract_at_positions,
    whole_text,
    split_words,
)
from letmill.operators.ordering import with_exclusive_running_total
from letmill.operators.rows import skew_join
from letmill.workspace import materialize_as_parquet

MAX_EPOCHS = 3
PIECE_WORDS = 1024


class Mix(NamedTuple):
    """A data mix at source, document and piece level.

    `sources` has each `source` with its `weight`, plus its `source_size` and `target` in words. `documents`
    has each input row's `doc_id`, `source`, `size` and the number of words `taken` from it across all epochs.
    `schedule` has the pieces to train on: their `offset` in the mix, `source`, document `key`, `epoch`,
    `first_word`, number of `words` and virtual `finish` time.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources sorted by code point (nulls last)."""
    sources = materialize_as_parquet(docs.select("source").distinct())
    ranked = with_exclusive_running_total(
        sources, [], [asc_nulls_last("source")], lit(1), "rank"
    )
    return ranked.select(
        "source",
        lit(list(map(float, weights)))[col("rank") % len(weights)].alias("weight"),
    )


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any shortfall until no source's target exceeds its capacity."""
    capacity = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumns(
                {"weight": weight, "target": least(capacity, weight * words_per_weight)}
            )
        words_per_weight = next_words_per_weight


def _queue_pieces(
    doc_sizes: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    seed: int,
    piece_words: int,
) -> DataFrame:
    """Return every piece with its `finish` time, repeated for enough full epochs to cover its source's target."""
    shuffled = doc_sizes.filter("size > 0").withColumn(
        "draw", xxhash64(lit(seed).cast("bigint"), "key")
    )
    shuffled = with_exclusive_running_total(
        shuffled, ["source"], ["draw", "row"], col("size"), "before"
    )
    num_epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs)).cast(
        "int"
    )
    return (
        skew_join(shuffled, sources.filter("target > 0"), ["source"])
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn(
            "first_word", explode(sequence(lit(0), col("size") - 1, lit(piece_words)))
        )
        .withColumn("words", least(col("size") - col("first_word"), lit(piece_words)))
        .withColumn(
            "finish",
            expr("(epoch * source_size + before + first_word + words) / target"),
        )
        .select("source", "key", "row", "epoch", "first_word", "words", "finish")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    piece_words: int = PIECE_WORDS,
) -> Mix:
    """Sample `budget` words (by default, the total in `docs`) from the sources in proportion to their `weights`.

    `docs` must also have a `source` column, and `weights` must have `source` and `weight`. Null is treated as
    a regular source. Sources without a positive weight contribute nothing, and if a source has several
    weights the highest is used. No document is sampled more than `max_epochs` times. The mix has exactly
    `budget` words unless the sources are exhausted.

    Words are split on ASCII whitespace; null and empty texts have no words and are never sampled. The sampling
    order depends only on `seed`, ids and texts, so the mix is reproducible regardless of storage layout.
    Duplicate rows are queued consecutively, and ties in finish time are broken by source. Texts are scanned
    once and never shuffled. Other columns are ignored, and empty input produces an empty mix.
    """
    if max_epochs < 1 or piece_words < 1 or (budget or 0) < 0:
        raise ValueError(
            "Epochs and pieces must be positive, and the budget must not be negative."
        )
    columns = {
        "key": document_key(),
        "size": size(split_words(whole_text())),
        "row": monotonically_increasing_id(),
    }
    doc_sizes = materialize_as_parquet(
        docs.select("source", *columns.values()).toDF("source", *columns)
    )

    # Cast to decimal so that sums are deterministic; floating-point sums depend on row order.
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("decimal(28,12)")).alias("weight")
    )
    sources = skew_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
        "left",
    )
    sources = materialize_as_parquet(
        sources.withColumn("weight", greatest("weight", lit(0)))
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = _allocate_budget(sources, budget, max_epochs)

    queued = _queue_pieces(doc_sizes, sources, max_epochs, seed, piece_words)
    scheduled = with_exclusive_running_total(
        queued, [], ["finish", "source"], col("words"), "offset"
    )
    scheduled = scheduled.withColumn(
        "words", least("words", budget - col("offset"))
    ).filter("words > 0")

    sampled_counts = scheduled.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = doc_sizes.join(sampled_counts, "row", "left")
    documents = documents.selectExpr(
        "key.doc_id", "source", "bigint(size) AS size", "ifnull(taken, 0) AS taken"
    )
    schedule = scheduled.selectExpr(
        "offset",
        "source",
        "key",
        "epoch",
        "first_word",
        "int(words) AS words",
        "finish",
    )
    return Mix(sources, documents, schedule)


def join_schedule_texts(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join each piece's `doc_id` and `text` to the schedule, preserving the whitespace after every word."""
    piece_cols = ["first_word", "words"]
    pieces_by_doc = schedule.groupBy("key").agg(
        collect_set(struct("key", *piece_cols)).alias("pieces")
    )

    def extract_pieces(match: Column, text: Column) -> Column:
        def slice_text(words: Column, piece: Column) -> Column:
            return array_join(
                between(
                    words, piece["first_word"], piece["first_word"] + piece["words"]
                ),
                "",
            )

        def add_texts(words: Column) -> Column:
            return transform(
                match["pieces"],
                lambda piece: piece.withField("text", slice_text(words, piece)),
            )

        return bind(
            regexp_extract_all(whole_text(text), lit(r"\S++\s*+"), 0), add_texts
        )

    texts = extract_at_positions(
        docs.select("doc_id", "text"), pieces_by_doc, extract_pieces
    ).dropna(subset="words")
    joined = skew_join(
        schedule, texts.dropDuplicates(["key", *piece_cols]), ["key", *piece_cols]
    )
    return joined.select("offset", "source", "key.doc_id", "epoch", *piece_cols, "text")
