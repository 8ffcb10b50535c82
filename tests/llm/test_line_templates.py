"""Test line template mining against handwritten cases and a sequential reference implementation."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from letmill.llm import reports
from letmill.llm.documents import read_corpus_table
from letmill.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import documents, prose, count_text_shuffles, words
from tests.support import assert_same_rows, collect_sorted_tuples


def tokens_of(line):
    masked = ["<*>" if re.search("[0-9@/]", token) else token for token in words(line)]
    return tuple(masked if masked.count("<*>") < len(masked) else words(line))


def reference_drop_template_lines(corpus, tree=TemplateTree()):
    texts_by_line = defaultdict(set)
    lines_by_leaf = defaultdict(set)
    lines_by_template = defaultdict(set)
    for _, text in corpus:
        for line in filter(None, map(tokens_of, (text or "").split("\n"))):
            texts_by_line[line].add(text)
            lines_by_leaf[len(line), line[: tree.leading_tokens]].add(line)
    for leaf, lines in lines_by_leaf.items():
        support = Counter(pos_token for line in lines for pos_token in enumerate(line))
        for line in lines:
            sorted_support = sorted(
                (support[pos_token] for pos_token in enumerate(line)), reverse=True
            )
            min_support = sorted_support[
                math.ceil(Fraction(str(tree.similarity)) * len(line)) - 1
            ]
            min_support = min(
                min_support,
                max(
                    (
                        support[pos_token]
                        for pos_token in enumerate(line)
                        if pos_token[1] != "<*>"
                    ),
                    default=min_support,
                ),
            )
            lines_by_template[
                leaf,
                tuple(
                    pos_token[1] if support[pos_token] >= min_support else "<*>"
                    for pos_token in enumerate(line)
                ),
            ].add(line)
    recurring_groups = [
        lines
        for lines in lines_by_template.values()
        if len(set().union(*map(texts_by_line.get, lines))) >= tree.min_texts
    ]
    lines_to_drop = set().union(*recurring_groups)
    for doc_id, text in corpus:
        lines = text.split("\n") if text else []
        retained_lines = [
            line for line in lines if tokens_of(line) not in lines_to_drop
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        yield {"doc_id": doc_id, "text": text and "\n".join(retained_lines), **counts}


def test_matches_reference_implementation(spark, corpus_dir, corpus):
    assert_same_rows(
        reports.line_dedup(spark, corpus_dir), reference_drop_template_lines(corpus)
    )


def pages(num_pages):
    return [
        (
            n,
            f"Page {n} of 9{n}\r\n{prose(n, 12)}\n\nThis post was written by A{'n' * n}a for us\n{n} 1{n} 2{n}",
        )
        for n in range(num_pages)
    ]


def test_replaces_variable_fields_with_wildcards(spark):
    templates = collect_sorted_tuples(
        find_recurring_templates(documents(spark, pages(6))), "template", "n_texts"
    )
    assert templates == [
        ("Page <*> of <*>", 6),
        ("This post was written by <*> for us", 6),
    ]


def test_masks_emails_and_urls_in_leading_tokens(spark):
    rows = [
        (n, f"Mail {'a' * n}@site.example to leave\nSource: https://{'b' * n}.example")
        for n in range(1, 6)
    ]
    templates = collect_sorted_tuples(
        find_recurring_templates(documents(spark, rows)), "template", "n_texts"
    )
    assert templates == [("Mail <*> to leave", 5), ("Source: <*>", 5)]


def test_mostly_masked_lines_match_on_literal_tokens(spark):
    expected = [(n, f"{n} 1{n} 2{n} {'pear' * n}") for n in range(1, 9)]
    rows = [
        (n, f"2024-01-0{n} 12:00:0{n} INFO 10.0.0.{n} GET /p/{n} 200\n{text}")
        for n, text in expected
    ]
    assert (
        collect_sorted_tuples(
            drop_recurring_lines(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_keep_first_retains_template_lines_in_first_document_and_its_duplicates(spark):
    rows = [
        *pages(6),
        (7, pages(1)[0][1]),
        (None, "Page 1 of 2"),
        *((n, "copied\nas a whole") for n in range(10, 30)),
    ]
    actual = dict(
        collect_sorted_tuples(
            drop_recurring_lines(documents(spark, rows), keep_first=True),
            "doc_id",
            "text",
        )
    )
    assert actual == dict(rows) | {None: ""} | {
        n: f"{prose(n, 12)}\n\n{n} 1{n} 2{n}" for n in range(1, 6)
    }


def test_handles_document_with_many_lines_without_python_udfs(spark):
    rows = [
        (n, f"own{'x' * n}\n" + "accept our cookies\n" * (100_000 if n == 0 else 1))
        for n in range(5)
    ]
    result_df = drop_recurring_lines(documents(spark, rows))
    assert collect_sorted_tuples(
        result_df.filter("doc_id = 0"), "text", "n_dropped"
    ) == [("own\n", 100_000)]
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_shuffles_text_once_with_extra_columns(spark, corpus_dir):
    assert (
        count_text_shuffles(
            drop_recurring_lines(read_corpus_table(spark, corpus_dir, "documents"))
        )
        == 1
    )


def test_shuffles_text_once_without_extra_columns(spark, small_dir):
    assert count_text_shuffles(reports.line_dedup(spark, small_dir)) == 1
