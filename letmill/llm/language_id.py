"""Word-level language identification with a linear-chain CRF, including for code-switched text.

Each word's features are its affixes, its byte n-grams and its lexicon entry. Documents have only
one label each, so transitions are learned from synthetic training sequences spliced together
from documents in different languages.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from letmill.llm import crf
from letmill.llm.documents import (
    SLICE_BYTES,
    add_batched_columns,
    sample_excerpts,
    whole_text,
)
from letmill.llm.spelling import Spellings
from letmill.llm.words import (
    Words,
    bounds_from_counts,
    byte_class,
    distinct,
    hash_strings,
    build_struct_lists,
    group_ids_from_bounds,
)

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 250
EXCERPT_CHARS = 400
TRAINING_PASSES = 25
LEXICON_MIN_COUNT = 3
SPLICED_WORDS = (4, 40)
PIECES_PER_SEQUENCE = 4

# Approximate number of cells (languages x words) in a training task's arrays.
BATCH_CELLS = 1 << 21

_WORD_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
_OUTPUT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"


def _read(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words that contain a letter, their lowercased vocabulary, and each word's vocabulary index."""
    words = Words.of(texts, _WORD_BYTES)
    spellings, spelling_ids = distinct(words.strings())
    has_letter = pc.match_substring_regex(spellings, r"\pL").to_numpy(
        zero_copy_only=False
    )[spelling_ids]
    vocabulary, vocab_ids = distinct(pc.utf8_lower(spellings))
    return words.only(has_letter), vocabulary, vocab_ids[spelling_ids[has_letter]]


def _extract_features(
    vocabulary: pa.Array, vocab_ids: np.ndarray, lexicon: pa.Table
) -> list[crf.Features]:
    spellings = Spellings(vocabulary)
    affixes = [
        affix(size)
        for affix in (spellings.prefixes, spellings.suffixes)
        for size in (2, 3, 4)
    ]
    ngrams = [spellings.grams(size) for size in (2, 3)]
    lexicon_ids = pc.index_in(vocabulary, lexicon["word"])
    languages = lexicon["languages"].take(lexicon_ids).fill_null(0).to_numpy()
    return [
        crf.Features.of(
            0,
            vocab_ids,
            *affixes,
            *ngrams,
            lexicon_ids.fill_null(-1).to_numpy(),
            languages,
        )
    ]


def _build_lexicon(
    vocabulary: pa.Array, vocab_ids: np.ndarray, labels: np.ndarray
) -> pa.Table:
    """Build a table that maps each frequent `word` to a hash of the `languages` it is frequent in."""
    pairs, counts = np.unique(vocab_ids << 32 | labels, return_counts=True)
    languages = defaultdict(list)
    for pair in pairs[counts >= LEXICON_MIN_COUNT].tolist():
        languages[pair >> 32].append(pair % 2**32)
    label_sets = pa.array(map(str, languages.values()), pa.string())
    return pa.table(
        {
            "word": vocabulary.take(pa.array(list(languages), pa.int64())),
            "languages": hash_strings(label_sets),
        }
    )


def _splice_sequences(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle random-length chunks of the texts into sequences. Return the word permutation and sequence start mask."""
    rng, chunks = random.Random(0), []
    for start, end in zip(bounds[:-1], bounds[1:]):
        while start < end:
            chunks.append(
                np.arange(start, min(end, start + rng.randint(*SPLICED_WORDS)))
            )
            start += len(chunks[-1])
    rng.shuffle(chunks)
    offsets = bounds_from_counts(np.array([len(chunk) for chunk in chunks]))
    return np.concatenate(chunks), crf.sequence_start_mask(
        np.append(offsets[::PIECES_PER_SEQUENCE], offsets[-1])
    )


def _build_training_batches(
    spark: SparkSession, tokens: pa.Table, lexicon: pa.Table, batch_size: int
) -> RDD:
    """Group whole sequences into batches of about `batch_size` tokens.

    Features are many times larger than the tokens, so they are extracted on the executors.
    """
    starts = np.flatnonzero(tokens["starts"])
    split_points = starts[np.unique(starts // batch_size, return_index=True)[1][1:]]
    batches = [
        tokens.take(indices)
        for indices in np.split(np.arange(len(tokens)), split_points)
    ]

    def featurize(batch: pa.Table) -> crf.Batch:
        features = _extract_features(*distinct(batch["word"].combine_chunks()), lexicon)
        return crf.Batch(
            features, batch["starts"].to_numpy(), batch["label"].to_numpy()
        )

    return spark.sparkContext.parallelize(
        batches, min(len(batches), spark.sparkContext.defaultParallelism)
    ).map(featurize)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model. `languages` is in CRF label order, and empty if there was no training data."""

    languages: Sequence[str] = ()
    lexicon: pa.Table | None = None
    chain: crf.ChainModel | None = None

    def identify(self, texts: pa.Array) -> list:
        """Compute the output columns of `identify_languages` for one batch."""
        num_texts = len(texts)
        if not self.languages:
            return [[UNDETERMINED] * num_texts, [0.0] * num_texts, [[]] * num_texts]
        words, vocabulary, vocab_ids = _read(texts)
        bounds = words.bounds()
        label_names = pa.array([*self.languages, UNDETERMINED])
        starts = crf.sequence_start_mask(bounds)
        text_ids = group_ids_from_bounds(bounds)
        word_counts = np.diff(bounds)
        probs = self.chain.marginals(
            self.chain.scores(_extract_features(vocabulary, vocab_ids, self.lexicon)),
            starts,
        )
        _, text_term_ids = distinct(pa.array((text_ids << 32) | vocab_ids))
        weights = (np.bincount(text_term_ids) ** -0.5)[text_term_ids]
        votes = np.stack(
            [
                np.bincount(text_ids, lang_probs * weights, num_texts)
                for lang_probs in probs
            ]
        )
        scores = votes / np.where(word_counts > 0, votes.sum(axis=0), 1)
        predictions = np.where(
            word_counts > 0, scores.argmax(axis=0), len(self.languages)
        )
        labels = probs.argmax(axis=0)
        is_span_start = starts | (labels != np.roll(labels, 1))
        first = np.flatnonzero(is_span_start)
        last = np.flatnonzero(np.roll(is_span_start, -1))
        span_text_ids, start, end = words.character_spans(first, last)
        spans = build_struct_lists(
            span_text_ids,
            num_texts,
            lang=label_names.take(labels[first]),
            start=start,
            end=end,
        )
        return [label_names.take(predictions), scores.max(axis=0).round(4), spans]


def train_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Train a model on `text` and `lang`, using excerpts from up to `rows_per_language` documents per language.

    Rows with a null `lang` or no letters are ignored. `doc_id` is only used for sampling.
    Gradients are computed on the executors, in batches whose size does not grow with the number of languages.
    """
    docs_with_letters = labelled_docs.filter(col("text").rlike(r"\p{L}"))
    sample = sample_excerpts(
        docs_with_letters, col("lang"), rows_per_language, excerpt_chars
    )
    words, vocabulary, vocab_ids = _read(
        pa.array([row.text for row in sample], pa.string())
    )
    if not len(words):
        return LanguageModel()
    # Deduplicate bigrams so that repeated phrases, such as boilerplate that appears under any label, count only once.
    _, first_indices = np.unique(
        (np.roll(vocab_ids, 1) << 32) | vocab_ids, return_index=True
    )
    words = words.only(np.sort(first_indices))
    vocab_ids = vocab_ids[np.sort(first_indices)]
    languages, text_labels = np.unique(
        [row.label for row in sample], return_inverse=True
    )
    labels = text_labels[group_ids_from_bounds(words.bounds())]
    lexicon, (order, starts) = _build_lexicon(
        vocabulary, vocab_ids, labels
    ), _splice_sequences(words.bounds())
    tokens = pa.table(
        {
            "word": vocabulary.take(vocab_ids[order]),
            "starts": starts,
            "label": labels[order],
        }
    )
    batches = _build_training_batches(
        labelled_docs.sparkSession, tokens, lexicon, BATCH_CELLS // len(languages)
    )
    return LanguageModel(
        languages.tolist(),
        lexicon,
        crf.fit_on_executors(batches, len(languages), TRAINING_PASSES),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score`, and `lang_spans` (single-language spans with code point offsets).

    Forward-backward computes per-word language probabilities from `text` alone. `lang_pred` is the
    language with the highest weighted mean probability, and `score` is that mean. A word that occurs n
    times has a total weight of sqrt(n), which limits the influence of repeated phrases. Ties are broken
    alphabetically. Null texts and texts without letters get `und` with score 0, as do all texts if the
    model has no languages. See the package docs for how edge-case rows are handled.
    """
    # A slice's arrays have one row per language, so reduce the slice size as the number of languages grows.
    max_bytes = SLICE_BYTES * 4 // max(4, len(model.languages))
    return add_batched_columns(
        docs, whole_text(), model.identify, _OUTPUT_SCHEMA, max_bytes
    )
