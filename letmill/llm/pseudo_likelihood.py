"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020), using a network trained on the corpus.

Each word is predicted from its left and right context, using its embedding and exact count (see `window_network`).
The network has a fixed size, while the word count table grows with the corpus and stays in Spark.

Training reads every document. A hash of the text selects the masked words and assigns the document to a
group of bounded size. In each round, a subset of groups trains independently from the current weights in a
deterministic order, and Spark averages the resulting weights. The first round uses a single group so that
the latent classes are aligned across all later groups. Training is independent of the table's physical layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    inline,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from letmill.llm.documents import (
    add_batched_columns,
    join_document_results,
    document_key,
    whole_text,
)
from letmill.llm.optimizer import (
    Adam,
    fixed_point_sum,
    flatten_arrays,
    unflatten_arrays,
)
from letmill.llm.window_network import (
    NUM_CLASSES,
    CONTEXT_RADIUS,
    WindowNetwork,
    build_context_windows,
)
from letmill.llm.word_counts import (
    HashedWords,
    count_words,
    embedding_rows,
    split_most_frequent,
)
from letmill.llm.words import (
    hash_strings,
    build_struct_lists,
    mix,
    group_ids_from_bounds,
)
from letmill.operators.rows import skew_join
from letmill.workspace import materialize_as_parquet

MASK_RATIO = 0.15
ROUNDS = 3
GROUP_EXAMPLES = 1 << 19
GROUP_STEPS = 256
MIN_BATCH_SIZE = 256
LEARNING_RATE = 0.01

# At 16 bytes per word, the counts shipped to each scoring task take at most 8 MB.
MAX_IN_MEMORY_WORDS = 1 << 19

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, log double, rare array<struct<word: bigint, times: bigint>>"
)


class MaskedModel(NamedTuple):
    """The network and its class sizes, which fit in task memory, plus the `counts` DataFrame of all words."""

    network: WindowNetwork
    class_sizes: np.ndarray
    counts: DataFrame


def _build_masked_windows(texts: pa.Array, epoch: int) -> list:
    """Return the embedding indices of the windows around each text's masked words, skipping duplicate texts."""
    words = HashedWords.of(texts)
    digests = hash_strings(texts)
    text_ids = group_ids_from_bounds(words.bounds)
    is_first = ~pd.Index(digests).duplicated()
    mask_hashes = mix(
        digests[text_ids]
        + (np.arange(len(text_ids)) - words.bounds[text_ids]).astype(np.uint64),
        epoch,
    )
    masked = np.flatnonzero(
        (mask_hashes < int(MASK_RATIO * 2**64)) & is_first[text_ids]
    )
    windows = build_context_windows(
        words.places, words.bounds, masked, len(words.hashes)
    )
    rows = embedding_rows(words.hashes, words.forms).take(windows, axis=0)
    return [
        [
            text_rows.tobytes()
            for text_rows in np.split(rows, np.searchsorted(masked, words.bounds[1:-1]))
        ]
    ]


def _train_on_group(network: WindowNetwork, group: pa.Table) -> WindowNetwork:
    """Train a copy of the network for one pass over a group's deduplicated texts, with learning rate decay."""
    _, unique_indices = np.unique(group["digest"], return_index=True)
    flat_examples = np.frombuffer(
        b"".join(group["examples"].take(unique_indices).to_pylist()), np.uint16
    )
    examples = np.random.default_rng(0).permutation(
        flat_examples.reshape(-1, 2 * CONTEXT_RADIUS + 1, 4)
    )
    network = WindowNetwork(*(weights.copy() for weights in network))
    optimizer = Adam(network, LEARNING_RATE, damping=0.03)
    steps = min(GROUP_STEPS, math.ceil(len(examples) / MIN_BATCH_SIZE))
    for step, batch in enumerate(np.array_split(examples, steps)):
        optimizer.rate = LEARNING_RATE * min(1, 2 - 2 * step / steps)
        optimizer.step(network.slopes(batch))
    return network


def _train_round(texts: DataFrame, network: WindowNetwork, epoch: int) -> WindowNetwork:
    def train(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "weights": [
                    flatten_arrays(
                        [np.ones(1, np.float32), *_train_on_group(network, group)]
                    ).tobytes()
                ]
            }
        )

    examples = add_batched_columns(
        texts,
        col("text"),
        partial(_build_masked_windows, epoch=epoch),
        "examples binary",
    )
    group_weights = (
        examples.where("length(examples) > 0")
        .drop("text")
        .groupBy("group")
        .applyInArrow(train, "weights binary")
    )
    total = fixed_point_sum(
        group_weights.rdd.map(lambda row: np.frombuffer(row.weights, np.float32))
    )
    return (
        WindowNetwork(*unflatten_arrays(network, total[1:] / total[0]))
        if total.ndim
        else network
    )


def _compute_class_sizes(network: WindowNetwork, counts: DataFrame) -> np.ndarray:
    """Return each class's membership-weighted word count, with add-one smoothing for unseen words."""

    def compute_batch_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, forms, frequencies in (
            map(np.asarray, batch.columns) for batch in batches
        ):
            sizes = (
                network.memberships(network.vectors(embedding_rows(hashes, forms)[:-1]))
                @ frequencies
            )
            yield pa.record_batch({"class": np.arange(NUM_CLASSES), "size": sizes})

    sizes = dict(
        counts.mapInArrow(compute_batch_sizes, "class bigint, size double")
        .groupBy("class")
        .sum("size")
        .collect()
    )
    return np.array([1.0 + sizes.get(class_id, 0) for class_id in range(NUM_CLASSES)])


def train_masked_model(
    docs: DataFrame, epochs: int = 1, group_examples: int = GROUP_EXAMPLES
) -> MaskedModel:
    """Count the words in `docs` and train a masked language model on all documents for `epochs` epochs.

    Each epoch predicts `MASK_RATIO` of a document's words and uses the rest as context. Each group has about
    `group_examples` masked words. Duplicate texts contribute to the counts but are deduplicated for training.
    The model depends only on the texts, not on ids, row order or partitioning. Empty input leaves it untrained.
    """
    counts = count_words(docs)
    network = WindowNetwork.untrained()
    num_groups = math.ceil(
        (counts.agg(F.sum("n")).first()[0] or 0) * MASK_RATIO / group_examples
    )
    round_bounds = sorted(
        {
            0,
            *(
                min(num_groups, round(num_groups ** (i / (ROUNDS - 1))))
                for i in range(ROUNDS)
            ),
        }
    )
    for epoch in range(epochs):
        texts = docs.select(whole_text().alias("text")).withColumn(
            "digest", xxhash64("text", lit(epoch))
        )
        texts = texts.withColumn("group", pmod("digest", lit(num_groups)))
        for start, end in pairwise(round_bounds):
            network = _train_round(
                texts.where(col("group").between(start, end - 1)), network, epoch
            )
    return MaskedModel(network, _compute_class_sizes(network, counts), counts)


def _compute_partial_scores(
    texts: pa.Array,
    network: WindowNetwork,
    class_sizes: np.ndarray,
    resident: pd.Series,
) -> list:
    """Return each text's word count, partial score and rare words (not in `resident`, so scored with a count of 1)."""
    words = HashedWords.of(texts)
    text_ids = group_ids_from_bounds(words.bounds)
    counts = resident.reindex(words.hashes, fill_value=0).to_numpy()[words.places]
    windows = build_context_windows(
        words.places, words.bounds, np.arange(len(text_ids)), len(words.hashes)
    )
    vectors = network.vectors(embedding_rows(words.hashes, words.forms))
    log_probs = network.log_chances(vectors, windows, class_sizes) + np.log(
        np.maximum(counts, 1)
    )
    pairs, frequencies = np.unique(
        (text_ids[counts == 0] << 32) | words.places[counts == 0], return_counts=True
    )
    rare_words = build_struct_lists(
        pairs >> 32,
        len(texts),
        word=words.hashes[pairs & 0xFFFFFFFF],
        times=frequencies,
    )
    return [
        np.diff(words.bounds),
        np.bincount(text_ids, log_probs, len(texts)),
        rare_words,
    ]


def score_documents(
    docs: DataFrame, model: MaskedModel, max_in_memory_words: int = MAX_IN_MEMORY_WORDS
) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` (lower for more typical text).

    Each word is masked in turn and predicted from its context, and the natural log probabilities are summed.
    Out-of-vocabulary words get a count of 1. Counts for up to `max_in_memory_words` words are shipped to
    the tasks and the rest are joined, so this limit affects performance but not the scores.
    Null or wordless text scores 0 with a null perplexity. See the package docstring for edge-case rows.
    """
    frequent_counts, rare_counts = split_most_frequent(
        model.counts.where("n > 1").select("word", "n"), max_in_memory_words
    )
    texts = docs.select(document_key().alias("key"), "text")
    score_batch = partial(
        _compute_partial_scores,
        network=model.network,
        class_sizes=model.class_sizes,
        resident=frequent_counts,
    )
    partial_scores = materialize_as_parquet(
        add_batched_columns(
            texts, whole_text(), score_batch, _PARTIAL_SCORE_SCHEMA
        ).drop("text")
    )
    joined = skew_join(
        partial_scores.select("key", inline("rare")), rare_counts, ["word"]
    )
    terms = partial_scores.drop("rare").unionByName(
        joined.selectExpr("key", "times * ln(n) AS log"), allowMissingColumns=True
    )
    # Duplicate rows share a key and each contributes all of its terms, so divide by the number of rows.
    totals = terms.groupBy("key").agg(
        F.max("n_tokens").alias("n"), (F.sum("log") / count("n_tokens")).alias("log")
    )

    def build_score_columns(result: Column) -> dict[str, Column]:
        perplexity = exp(-try_divide(result["log"], result["n"]))
        return {
            "n_tokens": result["n"],
            "pseudo_log_likelihood": result["log"],
            "pseudo_perplexity": perplexity,
        }

    return join_document_results(docs, totals, build_score_columns)
