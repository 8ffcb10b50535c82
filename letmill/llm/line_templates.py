"""Drop boilerplate lines with a fixed-depth template tree (He et al., 2017), using only built-in functions.

The tree assigns each line to a leaf by its token count and leading tokens. Within a leaf, tokens
that most other lines have at the same position are the line's constants, and the rest are variable
fields. A sequential log parser decides this line by line; using token counts instead makes the result
independent of row order and lets a skewed leaf be distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from letmill.llm.documents import (
    join_document_results,
    bind,
    document_key,
    extract_at_positions,
    split_words,
)
from letmill.operators.rows import with_column_evaluated_once, skew_join
from letmill.workspace import materialize_as_parquet

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for grouping lines into templates and deciding which templates are recurring.

    A token containing a match for the `variable` regex is a variable field at any position. The default
    matches numbers, email addresses, URLs and paths. `leading_tokens` is the number of tree levels below
    the token count; these tokens are constant unless they match `variable`. Logs need fewer levels, but
    lines of prose often share two tokens by chance. Lines with the same template match in at least a
    `similarity` fraction of their positions. A template is recurring if it appears in at least `min_texts`
    distinct texts, so exact duplicates of a document never turn its own lines into boilerplate.
    """

    leading_tokens: int = 3
    similarity: float = 0.7
    min_texts: int = 5
    variable: str = "[0-9@/]"


def _split_lines(text: Column | str = "text") -> Column:
    return split(text, "\n")


def _tokens(line: Column, variable_regex: str) -> Column:
    """Tokenize a line and mask tokens that match `variable_regex` with a wildcard, unless all of them match."""

    def mask_variables(tokens: Column) -> Column:
        masked = transform(
            tokens,
            lambda token: when(token.rlike(variable_regex), WILDCARD).otherwise(token),
        )
        return bind(
            masked, lambda arr: when(size(array_remove(arr, WILDCARD)) > 0, arr)
        )

    return bind(
        split_words(line),
        lambda tokens: coalesce(
            when(line.rlike(variable_regex), mask_variables(tokens)), tokens
        ),
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the location, leaf hash and line hash of each line whose leaf has at least `min_texts` distinct texts."""
    texts = docs.select(document_key().alias("key"), "text")
    lines = texts.select("key", posexplode(_split_lines()).alias("line_no", "raw"))
    lines = with_column_evaluated_once(
        lines, "tokens", _tokens(col("raw"), tree.variable)
    ).filter(size("tokens") > 0)
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    lines = materialize_as_parquet(
        lines.select(
            "key", "line_no", leaf.alias("leaf"), xxhash64("tokens").alias("line")
        )
    )
    leaf_counts = lines.groupBy("leaf").agg(count_distinct("key.digest").alias("texts"))
    return materialize_as_parquet(
        skew_join(
            lines,
            leaf_counts.filter(col("texts") >= tree.min_texts).select("leaf"),
            ["leaf"],
        )
    )


def _tokenize_distinct_lines(
    docs: DataFrame, lines: DataFrame, variable_regex: str
) -> DataFrame:
    """Return one row per token of each distinct line, reading the line from one representative document."""
    examples = lines.groupBy("leaf", "line").agg(
        F.min(struct("key", "line_no")).alias("place")
    )
    lines_by_doc = examples.groupBy("place.key").agg(
        collect_list(struct("leaf", "line", "place.line_no")).alias("lines")
    )

    def extract_lines(match: Column, text: Column) -> Column:
        def add_tokens(raw_lines: Column) -> Column:
            return transform(
                match["lines"],
                lambda line: line.withField(
                    "tokens", _tokens(raw_lines[line["line_no"]], variable_regex)
                ),
            )

        return bind(_split_lines(text), add_tokens)

    return extract_at_positions(docs, lines_by_doc, extract_lines).select(
        "leaf", "line", posexplode("tokens").alias("position", "token")
    )


def _derive_templates(tokens: DataFrame, similarity: float) -> DataFrame:
    """Derive each distinct line's template by keeping its highest-support tokens, including ties, and masking the rest.

    A template keeps at least one non-wildcard token, however many variable fields the line has.
    """
    join_keys = ["leaf", "position", "token"]
    tokens_with_support = skew_join(
        tokens, tokens.groupBy(*join_keys).agg(count("*").alias("support")), join_keys
    )
    cells = sort_array(collect_list(struct("position", "token", "support")))
    num_constants = ceil(size("cells") * lit(similarity).cast("decimal(7,6)")).cast(
        "int"
    )

    def build_template(min_support: Column) -> Column:
        return transform(
            "cells",
            lambda cell: when(cell["support"] >= min_support, cell["token"]).otherwise(
                WILDCARD
            ),
        )

    max_word_support = array_max(
        F.filter("cells", lambda cell: cell["token"] != WILDCARD)["support"]
    )
    template_tokens = bind(
        least(
            element_at(sort_array("cells.support", asc=False), num_constants),
            max_word_support,
        ),
        build_template,
    )
    lines = tokens_with_support.groupBy("leaf", "line").agg(cells.alias("cells"))
    return lines.select(
        "leaf", "line", array_join(template_tokens, " ").alias("template")
    )


def _mine_templates(
    docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each distinct line's template, the candidate lines with their template ids, and the recurring templates."""
    if not 0 < tree.similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    lines = _find_candidate_lines(docs, tree)
    templates = _derive_templates(
        _tokenize_distinct_lines(docs, lines, tree.variable), tree.similarity
    )
    templates = templates.withColumn(
        "template_id", struct("leaf", xxhash64("template"))
    )
    parsed_lines = skew_join(lines, templates.drop("template"), ["leaf", "line"])
    texts = parsed_lines.groupBy("template_id", "key.digest").agg(
        F.min("key.doc_id").alias("doc_id")
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
    counts = texts.groupBy("template_id").agg(
        count("*").alias("n_texts"), first_doc["digest"].alias("first_text")
    )
    return templates, parsed_lines, counts.filter(col("n_texts") >= tree.min_texts)


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring `template`, with `<*>` for variable fields, and its distinct text count `n_texts`."""
    templates, _, recurring = _mine_templates(docs, tree)
    distinct_templates = templates.select("template_id", "template").distinct()
    return recurring.join(distinct_templates, "template_id").select(
        "template", "n_texts"
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines with a recurring template from `text`, and add `n_lines` (the original count) and `n_dropped`.

    With `keep_first`, a template's lines are kept in the text with the lowest `doc_id` that contains it
    (nulls last), so one copy of a page with many near-duplicates is retained. Identical texts get identical
    results regardless of their ids. Blank lines are kept, and retained lines are preserved byte for byte.
    A null text stays null and has zero lines. See the package docs for how edge-case rows are handled.
    """
    _, parsed_lines, recurring = _mine_templates(docs, tree)
    lines_to_drop = skew_join(parsed_lines, recurring, ["template_id"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter("key.digest <> first_text")

    def build_output_columns(match: Column) -> dict[str, Column]:
        def remove_lines(raw_lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(raw_lines) - 1), match["line_nos"]
            )
            return array_join(
                transform(retained_line_nos, lambda line_no: raw_lines[line_no]), "\n"
            )

        return {
            "n_lines": when(col("text") != "", size(_split_lines()))
            .otherwise(0)
            .cast("bigint"),
            "n_dropped": coalesce(array_size(match["line_nos"]), lit(0)).cast("bigint"),
            "text": when(match.isNull(), col("text")).otherwise(
                bind(_split_lines(), remove_lines)
            ),
        }

    return join_document_results(
        docs,
        lines_to_drop.groupBy("key").agg(collect_set("line_no").alias("line_nos")),
        build_output_columns,
    )
