"""Apply one operator to a Parquet table with `doc_id` and `text`, and write the full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from letmill.llm.byte_bpe import Vocabulary, encode
from letmill.llm.decontamination import find_contamination
from letmill.llm.language_id import identify_languages, train_language_model
from letmill.llm.line_templates import drop_recurring_lines
from letmill.llm.manifest import FIELDS, Manifest, build_manifest, verify_documents
from letmill.llm.manifest_versions import compare_manifests, update_manifest
from letmill.llm.mixing import MAX_EPOCHS, mix_sources, join_schedule_texts
from letmill.llm.periodic_runs import MIN_REPEATS, collapse_periodic_runs
from letmill.llm.pseudo_likelihood import score_documents, train_masked_model
from letmill.llm.repeated_passages import WINDOW_WORDS, remove_repeated_passages
from letmill.llm.secret_scan import find_secrets, train_secret_tagger
from letmill.llm.sharding import assign_shards, write_shards
from letmill.llm.simhash import drop_near_duplicates
from letmill.llm.weighted_sampling import SAMPLES, add_signatures
from letmill.session import build_session


def _run_language_id(docs: DataFrame, labelled: str | None) -> DataFrame:
    training_df = docs.sparkSession.read.parquet(labelled) if labelled else docs
    return identify_languages(docs, train_language_model(training_df))


def _run_contamination_scan(
    docs: DataFrame, benchmark: str, fields: Sequence[str]
) -> DataFrame:
    return find_contamination(docs, docs.sparkSession.read.parquet(benchmark), fields)


def _run_secret_scan(docs: DataFrame) -> DataFrame:
    return find_secrets(docs, train_secret_tagger(docs))


def _run_scoring(docs: DataFrame, epochs: int) -> DataFrame:
    return score_documents(docs, train_masked_model(docs, epochs))


def _tokens(docs: DataFrame, ranks: str | None) -> DataFrame:
    return encode(docs, Vocabulary.from_ranks(ranks))


def _run_verification(
    docs: DataFrame, manifest: str, fields: Sequence[str]
) -> DataFrame:
    return verify_documents(docs, Manifest.read(docs.sparkSession, manifest), fields)


def _run_manifest_update(
    docs: DataFrame,
    manifest: str,
    removed: str | None,
    fields: Sequence[str],
    group: str,
) -> Manifest:
    spark = docs.sparkSession
    return update_manifest(
        Manifest.read(spark, manifest),
        docs,
        removed and spark.read.parquet(removed),
        fields,
        group,
    )


def _run_manifest_diff(
    docs: DataFrame, manifest: str, fields: Sequence[str], group: str
) -> DataFrame:
    return compare_manifests(
        Manifest.read(docs.sparkSession, manifest), build_manifest(docs, fields, group)
    )


def _run_source_mixing(
    docs: DataFrame, weights: Sequence[str], **options: int | None
) -> DataFrame:
    source_weights = [
        (source, float(weight))
        for source, _, weight in (pair.rpartition("=") for pair in weights)
    ]
    weights_df = docs.sparkSession.createDataFrame(
        source_weights, "source string, weight double"
    )
    return join_schedule_texts(
        docs, mix_sources(docs, weights_df, **options).schedule
    ).orderBy("offset")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per operator, exposing the operator's parameters as options."""
    parser = argparse.ArgumentParser(prog="letmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="STEP")

    def register(
        name: str,
        operator: Callable[..., DataFrame | Manifest],
        description: str,
        **options: dict,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("--docs", required=True, help="the table to read")
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        for option, settings in options.items():
            subparser.add_argument("--" + option.replace("_", "-"), **settings)

    register(
        "languages",
        _run_language_id,
        "identify languages",
        labelled={"help": "a table with `lang` to learn from"},
    )
    register(
        "lines",
        drop_recurring_lines,
        "drop boilerplate lines",
        keep_first={"action": "store_true"},
    )
    register("near-duplicates", drop_near_duplicates, "keep one document of each group")
    register(
        "passages",
        remove_repeated_passages,
        "cut repeated text",
        window={"type": int, "default": WINDOW_WORDS},
    )
    register(
        "contamination",
        _run_contamination_scan,
        "find benchmark text",
        benchmark={
            "required": True,
            "help": "a table with `item_id` and the text fields",
        },
        fields={"nargs": "+", "default": ["text"]},
    )
    register("secrets", _run_secret_scan, "find credentials")
    register(
        "scores",
        _run_scoring,
        "score how usual each text is",
        epochs={"type": int, "default": 1},
    )
    register(
        "signatures",
        add_signatures,
        "sign each text",
        samples={"type": int, "default": SAMPLES},
    )
    register(
        "tokens",
        _tokens,
        "encode each text",
        ranks={"help": "a rank file; by default that in TOKENIZER_DIR"},
    )
    register(
        "shards",
        assign_shards,
        "write one folder per shard",
        shards={"type": int, "required": True},
    )
    register(
        "runs",
        collapse_periodic_runs,
        "collapse loops",
        min_repeats={"type": int, "default": MIN_REPEATS},
    )
    fields_arg = {
        "nargs": "+",
        "default": FIELDS,
        "help": "the columns that the manifest commits to",
    }
    tree_args = {"fields": fields_arg, "group": {"default": "lang"}}
    manifest_arg = {"required": True}
    register("manifest", build_manifest, "write a Merkle manifest", **tree_args)
    register(
        "verify",
        _run_verification,
        "check rows against a manifest",
        manifest=manifest_arg,
        fields=fields_arg,
    )
    register(
        "changes",
        _run_manifest_diff,
        "list what differs from a manifest, lost rows too",
        manifest=manifest_arg,
        **tree_args,
    )
    removed_arg = {"help": "a table with the `doc_id` of the rows to take out first"}
    register(
        "update",
        _run_manifest_update,
        "write a manifest's next version",
        manifest=manifest_arg,
        removed=removed_arg,
        **tree_args,
    )
    register(
        "mix",
        _run_source_mixing,
        "write the texts in a mixed order",
        weights={"nargs": "+", "required": True, "metavar": "SOURCE=WEIGHT"},
        budget={
            "type": int,
            "help": "words in the mix; by default as many as the table has",
        },
        max_epochs={"type": int, "default": MAX_EPOCHS},
        seed={"type": int, "default": 0},
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator and write its result."""
    options = vars(build_parser().parse_args(argv))
    operator, docs_path, output_path = (
        options.pop(name) for name in ("operator", "docs", "out")
    )
    result = operator(build_session().read.parquet(docs_path), **options)
    if operator is assign_shards:
        write_shards(result, output_path)
    elif isinstance(result, Manifest):
        result.write(output_path)
        print(result.root())
    else:
        result.write.parquet(output_path)


if __name__ == "__main__":
    main()
