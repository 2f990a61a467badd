"""Command-line interface to run an operator on a corpus, train a classifier, or score with a saved classifier."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from taktline.llm import queries
from taktline.llm.language_id import LanguageModel, fit_languages, identify_languages
from taktline.llm.model_files import load_model, save_model
from taktline.llm.quality import QualityModel, fit_quality, score_quality
from taktline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from taktline.session import build_session

COMMANDS = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_languages,
    queries.license_findings,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.source_mixture,
    queries.token_sequences,
)
# Training function and input tables for each classifier.
TRAINERS = {
    "toxicity": (fit_toxicity, ("documents", "labels")),
    "quality": (fit_quality, ("documents", "labels")),
    "language": (fit_languages, ("documents",)),
}
SCORERS = {
    ToxicityModel: score_toxicity,
    QualityModel: score_quality,
    LanguageModel: identify_languages,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    queries.log.setLevel(logging.INFO)
    args.run(build_session(f"taktline {args.command}"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m taktline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(run=_write_result, query=query)
        subparser.add_argument("corpus", help="a folder with the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")

    subparser = subparsers.add_parser(
        "train", help=_train.__doc__, description=_train.__doc__
    )
    subparser.set_defaults(run=_train)
    subparser.add_argument("classifier", choices=TRAINERS)
    subparser.add_argument("corpus", help="a folder with the corpus tables")
    subparser.add_argument("model", help="a new file for the model")

    subparser = subparsers.add_parser(
        "score", help=_score.__doc__, description=_score.__doc__
    )
    subparser.set_defaults(run=_score)
    subparser.add_argument("model", help="a file that train wrote")
    subparser.add_argument("corpus", help="a folder with the table documents")
    subparser.add_argument("output", help="a new folder for the result")
    return parser


def _write_result(spark: SparkSession, args: argparse.Namespace) -> None:
    args.query(spark, args.corpus).write.parquet(args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a classifier without a holdout set and save it."""
    fit, tables = TRAINERS[args.classifier]
    save_model(
        spark,
        fit(*(queries.read_corpus(spark, args.corpus, name) for name in tables)),
        args.model,
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every document with a saved classifier and write the predictions with all input columns except text."""
    model = load_model(spark, args.model)
    SCORERS[type(model)](queries.read_corpus(spark, args.corpus), model).drop(
        "text"
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
