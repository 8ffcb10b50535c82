"""Parse HTML pages in Python workers.

Each operator parses a page once, in Arrow batches and without a shuffle, and returns raw text to
Spark in place of the body. Rule selection, type casting and validation are left to Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from letmill.markup import Page
from letmill.markup.forest import Forest, lists, offsets_from_sizes, concat_ranges
from letmill.markup.locate import ExtractionTarget, Step, parse_locator, select, take
from letmill.markup.places import find_candidate_targets
from letmill.markup.tokens import replace_where, to_numpy
from letmill.sources.rules import LayoutRules

# Maximum number of pages converted to Python objects at once, regardless of the Arrow batch size.
ROWS_PER_SLICE = 512

# Approximate size of each chunk of markup that rules are applied to.
BYTES_PER_FOREST = 2 * 1024 * 1024


def _map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., list],
    output_schema: StructType | str,
    rows: int | None = None,
) -> DataFrame:
    """Replace the first input column with the output of `func`, applied to `input_cols` per batch or slice of `rows`."""
    output_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    passthrough_fields = [field for field in df.schema if field.name != input_cols[0]]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_type = to_arrow_type(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for offset in range(0, batch.num_rows, rows or batch.num_rows):
                chunk = batch.slice(offset, rows)
                results = func(*(chunk[name] for name in input_cols))
                results = [
                    column.cast(field.type)
                    for column, field in zip(results, output_type)
                ]
                yield pa.RecordBatch.from_arrays(
                    chunk.select(passthrough_cols).columns + results,
                    passthrough_cols + output_schema.names,
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + output_schema.fields)
    )


def map_pages(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., tuple],
    output_schema: StructType | str,
) -> DataFrame:
    """Replace the first input column (the markup) with the output of `func`, applied to `input_cols` per row."""
    output_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    output_type = to_arrow_type(output_schema)

    def process_rows(*columns: pa.Array) -> list[pa.Array]:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), output_type
        ).flatten()

    return _map_columns(df, input_cols, process_rows, output_schema, ROWS_PER_SLICE)


def _rules_to_places(rules: LayoutRules) -> dict[str, list[ExtractionTarget]]:
    return {
        layout: [
            ExtractionTarget(
                rule.locator, rule.take, rule.label_is, rule.label_has, rule.nth
            )
            for rule in layout_rules
        ]
        for layout, layout_rules in rules.items()
    }


def _steps(*groups: Iterable[ExtractionTarget]) -> dict[str, list[Step]]:
    """Parse every distinct locator into steps, so invalid rules fail before any task starts."""
    return {
        locator: parse_locator(locator)
        for locator in {target.locator for group in groups for target in group}
    }


def _iter_forests(pages: pa.Array) -> Iterator[Forest]:
    chunk_ids = (
        offsets_from_sizes(to_numpy(pc.binary_length(pages)))[:-1] // BYTES_PER_FOREST
    )
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    return (Forest(pages.slice(start, size)) for start, size in zip(starts, sizes))


def _map_forests(
    pages: DataFrame, func: Callable[[Forest, str], list[pa.Array]], output_schema: str
) -> DataFrame:
    """Replace `body` with the output of `func`, applied to batches of pages with the same `layout`."""

    def process_layouts(bodies: pa.Array, layouts: pa.Array) -> list[pa.Array]:
        layouts = layouts.dictionary_encode(null_encoding="encode")
        codes = to_numpy(layouts.indices)
        results = [
            func(forest, layout)
            for code, layout in enumerate(layouts.dictionary.to_pylist())
            for forest in _iter_forests(bodies.filter(codes == code))
        ]
        original_order = np.argsort(np.argsort(codes, kind="stable"))
        return [
            pa.concat_arrays(column).take(original_order) for column in zip(*results)
        ]

    return _map_columns(pages, ["body", "layout"], process_layouts, output_schema)


def _select_items(
    forest: Forest, places: Sequence[ExtractionTarget], scopes: np.ndarray
) -> pa.Array:
    items_by_target = [forest.items(target, scopes) for target in places] or [
        pa.array([], pa.list_(pa.string()))
    ]
    scope_order = (
        np.arange(len(places) * len(scopes)).reshape(len(places), len(scopes)).T.ravel()
    )
    return lists(
        np.arange(len(scopes) + 1) * len(places),
        pa.concat_arrays(items_by_target).take(scope_order),
    )


def _select_cards(
    forest: Forest,
    card_targets: Sequence[ExtractionTarget],
    places: Sequence[ExtractionTarget],
    marker: str,
) -> pa.Array:
    """Select each page's cards using the first of `card_targets` that matches on that page."""
    cards = forest.roots[:0]
    counts = np.zeros_like(forest.roots)
    for target in card_targets:
        matches, sizes = forest.find(target, forest.roots)
        cards = np.union1d(cards, matches[np.repeat(counts == 0, sizes)])
        counts = np.where(counts, counts, sizes)
    fields = [
        _select_items(forest, places, cards),
        pa.array(forest.markup_contains(cards, marker)),
    ]
    cards = lists(
        offsets_from_sizes(counts),
        pa.StructArray.from_arrays(fields, ["items", "marked"]),
    )
    return cards if card_targets else pa.nulls(len(cards), cards.type)


def extract_items(pages: DataFrame, rules: LayoutRules) -> DataFrame:
    """Replace `body` with `items`: the text matched by each rule for the page's `layout`, in rule order."""
    targets = _rules_to_places(rules)
    _steps(*targets.values())

    def process_forest(forest: Forest, layout: str) -> list[pa.Array]:
        return [_select_items(forest, targets.get(layout, []), forest.roots)]

    return _map_forests(pages, process_forest, "items array<array<string>>")


def extract_card_items(
    pages: DataFrame, rules: LayoutRules, card_rules: LayoutRules, marker: str
) -> DataFrame:
    """Like `extract_items`, but also extract items for each of the page's `cards`.

    A card is `marked` if its markup contains `marker`. `cards` is null if the layout has no card rule.
    """
    targets = _rules_to_places(rules)
    card_targets = _rules_to_places(card_rules)
    _steps(*targets.values(), *card_targets.values())

    def process_forest(forest: Forest, layout: str) -> list[pa.Array]:
        layout_targets = targets.get(layout, [])
        return [
            _select_items(forest, layout_targets, forest.roots),
            _select_cards(forest, card_targets.get(layout, []), layout_targets, marker),
        ]

    output_schema = "items array<array<string>>, cards array<struct<items: array<array<string>>, marked: boolean>>"
    return _map_forests(pages, process_forest, output_schema)


def extract_features(pages: DataFrame, label_rules: LayoutRules) -> DataFrame:
    """Replace `body` with `features`: every label matched by the locators of `label_rules`, with its items."""
    targets = {
        layout: sorted(
            {ExtractionTarget(rule.locator, rule.take) for rule in layout_rules}
        )
        for layout, layout_rules in label_rules.items()
    }
    steps = _steps(*targets.values())

    def parse_page(body: str, layout: str) -> tuple:
        page = Page(body)
        features = [
            (label, take(page, [element], target.take))
            for target in targets.get(layout, [])
            for element in select(page, steps[target.locator])
            for label in element.own_text()[:1]
        ]
        return (features,)

    return map_pages(
        pages,
        ["body", "layout"],
        parse_page,
        "features array<struct<label: string, items: array<string>>>",
    )


def extract_places(pages: DataFrame) -> DataFrame:
    """Replace `body` with `places`: the candidate extraction targets, each with the `items` it matches."""

    def parse_page(body: str) -> tuple:
        page = Page(body)
        candidates = (
            (target, take(page, elements, target.take))
            for target, elements in find_candidate_targets(page).items()
        )
        return (
            [
                (target.locator, target.label_is, target.take, items)
                for target, items in candidates
                if items
            ],
        )

    output_schema = "places array<struct<locator: string, label_is: string, take: string, items: array<string>>>"
    return map_pages(pages, ["body"], parse_page, output_schema)


def extract_attributes(
    pages: DataFrame, html_col: str, locator: str, attribute: str
) -> DataFrame:
    """Replace `html_col` with `values`: the `attribute` of every matching element, in document order."""
    steps = parse_locator(locator)

    def parse_page(html: str | None) -> tuple:
        page = Page(html or "")
        return (take(page, select(page, steps), f"@{attribute}"),)

    return map_pages(pages, [html_col], parse_page, "values array<string>")


def extract_text(pages: DataFrame, html_col: str) -> DataFrame:
    """Replace `html_col` with the page's raw `title` and its `visible_text`."""

    def parse_page(html: str | None) -> tuple:
        page = Page(html or "")
        return (
            "".join(take(page, page.by_tag["title"][:1], "deep")),
            page.root.visible_text(),
        )

    return map_pages(pages, [html_col], parse_page, "title string, visible_text string")


def render_html_items(rows: DataFrame, rules: LayoutRules) -> DataFrame:
    """Replace `items` with their visible text for rules that use the `html` parser."""
    html_slots = {
        layout: [i for i, rule in enumerate(layout_rules) if rule.parser == "html"]
        for layout, layout_rules in rules.items()
    }

    def render_batch(items: pa.ListArray, layouts: pa.Array) -> list[pa.Array]:
        row_offsets, slot_offsets, texts = (
            to_numpy(items.offsets),
            to_numpy(items.values.offsets),
            items.values.values,
        )
        layouts, is_html = to_numpy(layouts), np.zeros(len(texts), bool)
        html_indices = np.concatenate(
            [
                row_offsets[:-1][layouts == layout] + slot
                for layout in html_slots
                for slot in html_slots[layout]
            ]
        )
        is_html[
            concat_ranges(
                slot_offsets[html_indices],
                slot_offsets[html_indices + 1] - slot_offsets[html_indices],
            )
        ] = True
        if rendered := [
            forest.visible_text(forest.roots)
            for forest in _iter_forests(texts.filter(is_html))
        ]:
            texts = replace_where(texts, is_html, pa.concat_arrays(rendered))
        return [lists(row_offsets, lists(slot_offsets, texts))]

    return (
        _map_columns(
            rows, ["items", "layout"], render_batch, "items array<array<string>>"
        )
        if any(html_slots.values())
        else rows
    )
