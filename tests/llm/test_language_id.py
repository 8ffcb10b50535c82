"""Test language identification on held-out documents and code-switched text."""

import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from letmill.llm import crf, reports
from letmill.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import documents, prose
from tests.llm.test_weighted_sampling import mix_hash
from tests.support import rows_of, read_table_rows, collect_sorted_tuples

# Three synthetic languages. The first two share some syllables.
LANGUAGES = {
    "aa": ["ka", "lo", "mi", "de", "en"],
    "bb": ["sch", "ung", "ber", "de", "en"],
    "cc": ["да", "не", "ст", "ов"],
}


def test_held_out_accuracy(spark, corpus_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(corpus_dir, "documents")
    }
    predictions = [
        row
        for row in rows_of(reports.language_predictions(spark, corpus_dir))
        if row["doc_id"] is not None
    ]
    for row in predictions:
        has_letters = any(map(str.isalpha, docs_by_id[row["doc_id"]]["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letters == (row["score"] > 0) and row[
            "score"
        ] <= 1
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
    eval_rows = [
        row
        for row in predictions
        if row["held_out"] and row["score"] and docs_by_id[row["doc_id"]]["lang"]
    ]
    assert (
        sum(row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 0
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(n, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(60)
    ]
    edge_cases = [(None, None, "zz"), (1, "123", "zz"), (2, "no label", None)]
    return spark.createDataFrame(
        rows + edge_cases, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, rows_per_language=40)


def reference_predict_language(text, model):
    """Return the expected language and score using a sequential reference implementation."""
    weights = dict(zip(model.chain.cells.tolist(), model.chain.weights.tolist()))
    labels = range(len(model.languages))
    lexicon = {
        entry["word"]: (word_id, entry["languages"])
        for word_id, entry in enumerate(model.lexicon.to_pylist())
    }
    words = [
        word.lower()
        for word in re.findall("[A-Za-z\x80-\U0010ffff]+", text)
        if any(map(str.isalpha, word))
    ]

    def compute_emissions(word):
        word_bytes = word.encode()
        feature_groups = [[word_bytes[:n]] for n in (2, 3, 4)] + [
            [word_bytes[-n:]] for n in (2, 3, 4)
        ]
        feature_groups += [
            [word_bytes[i : i + n] for i in range(len(word_bytes) - n + 1)]
            for n in (2, 3)
        ]
        feature_groups = [
            [int.from_bytes(ngram, "little") for ngram in ngrams]
            for ngrams in feature_groups
        ]
        feature_groups += zip(lexicon.get(word, (-1, 0)))
        slots = [
            mix_hash(value, group_id) >> 64 - crf.SLOT_BITS
            for group_id, values in enumerate(feature_groups)
            for value in values
        ]
        return np.exp(
            [
                sum(weights.get(label << crf.SLOT_BITS | slot, 0) for slot in slots)
                for label in labels
            ]
        )

    transitions = np.exp(model.chain.transitions.astype(float))
    emissions = list(map(compute_emissions, words))
    alpha = [np.ones(len(labels))]
    beta = [np.ones(len(labels))]
    for t in range(1, len(words)):
        alpha.append(
            (message := alpha[-1] * emissions[t - 1] @ transitions) / message.sum()
        )
        beta.append(
            (message := transitions @ (beta[-1] * emissions[-t])) / message.sum()
        )
    votes = sum(
        row / row.sum() / words.count(word) ** 0.5
        for row, word in zip(np.array(alpha) * emissions * beta[::-1], words)
    )
    return model.languages[votes.argmax()], pytest.approx(
        votes.max() / votes.sum(), abs=2e-4
    )


def test_matches_reference_implementation(spark, model):
    rng = random.Random(0)
    syllable_sets = [*LANGUAGES.values(), ["de", "en", "Ö", "—", "7"]]
    texts = [
        ", ".join(
            prose(rng.random(), rng.randint(3, 9), rng.choice(syllable_sets))
            for _ in "abc"
        )
        for _ in range(60)
    ]
    for row in rows_of(
        identify_languages(documents(spark, list(enumerate(texts))), model)
    ):
        assert (row["lang_pred"], row["score"]) == reference_predict_language(
            row["text"], model
        )


def test_breaks_ties_alphabetically(spark, model):
    zeroed_chain = replace(
        model.chain,
        weights=0 * model.chain.weights,
        transitions=0 * model.chain.transitions,
    )
    result_df = identify_languages(
        documents(spark, [(1, "дане стов")]), replace(model, chain=zeroed_chain)
    )
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("aa", 0.3333)]


def test_weights_stay_sparse_with_100_languages(spark, monkeypatch):
    monkeypatch.setattr("letmill.llm.language_id.BATCH_CELLS", 1 << 18)
    all_syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouy"
    ]
    syllables_by_lang = {
        f"{n:02}": random.Random(n).sample(all_syllables, 8) for n in range(100)
    }
    rows = [
        (n, prose(f"{lang} {n}", 50, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(5)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    multilingual_model = train_language_model(docs_df.filter("doc_id > 0"))
    assert (
        identify_languages(docs_df.filter("doc_id = 0"), multilingual_model)
        .filter("lang_pred = lang")
        .count()
        >= 98
    )
    assert multilingual_model.chain.weights.nbytes < 1 << 20


def test_labels_language_spans_in_code_switched_text(spark, model):
    segments = [
        "Kalo de en miloka lomi kami de loka",
        "schung de en berung ungber",
        "дане стов",
    ]
    (row,) = rows_of(
        identify_languages(
            documents(spark, [(1, "« " + ", 42 ".join(segments))]), model
        )
    )
    spans = [
        (span["lang"], row["text"][span["start"] : span["end"]])
        for span in row["lang_spans"]
    ]
    assert spans == list(zip(LANGUAGES, segments))
    assert model.languages == list(LANGUAGES) and row["lang_pred"] == "aa"
    assert row["score"] == pytest.approx(7 / 13, abs=0.08)


def test_repeated_phrase_does_not_dominate_training_or_prediction(spark, labelled):
    padded_df = labelled.filter("lang IN ('aa', 'bb')").withColumn(
        "text", concat("text", lit(" Kalo mi." * 200))
    )
    assert (
        identify_languages(padded_df, train_language_model(padded_df))
        .filter("lang_pred <> lang")
        .isEmpty()
    )


def test_model_is_independent_of_partitioning(labelled):
    model_a, model_b = (
        train_language_model(labelled.repartition(n), rows_per_language=10)
        for n in (1, 5)
    )
    assert (model_a.chain.weights == model_b.chain.weights).all()


@pytest.mark.parametrize(
    "known, expected", [("aa", ("aa", 1.0)), ("none", ("und", 0.0))]
)
def test_handles_single_language_or_empty_training_set(
    spark, labelled, known, expected
):
    model = train_language_model(labelled.filter(col("lang") == known))
    result_df = identify_languages(
        documents(spark, [(1, "schung"), (2, "12 — €"), (3, None)]), model
    )
    assert collect_sorted_tuples(result_df, "doc_id", "lang_pred", "score") == [
        (1, *expected),
        (2, "und", 0.0),
        (3, "und", 0.0),
    ]
