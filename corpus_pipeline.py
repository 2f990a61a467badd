"""Convert raw documents to training token files: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the Spark session, the previous stage's output and the directory of corpus tables. Every stage except
the last preserves its input columns, regardless of their names. All stages accept empty input.

Usage: ``python corpus_pipeline.py <corpus directory> <new output directory> [--work <checkpoint directory>]``.
"""

import argparse
import json
import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktline.llm import queries
from taktline.llm.decontamination import drop_contaminated
from taktline.llm.mixing import mix_sources
from taktline.llm.quality import drop_low_quality, fit_quality
from taktline.llm.simhash import drop_near_duplicates
from taktline.session import build_session
from taktline.sources.filesystem import SharedPath
from taktline.sources.scratch import discard, keeps_only_result, scratch_scope

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents rejected by a classifier co-trained on ``docs`` and ``labels``."""
    return drop_low_quality(
        docs, fit_quality(docs, queries.read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Texts with no words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that shares a passage with ``benchmark``. Texts with no words are kept."""
    return drop_contaminated(
        docs, queries.read_corpus(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Null counts as a source; copies keep their id."""
    return mix_sources(docs, queries.build_mixture_plan(docs))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, dataset: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return their locations. Null text yields only EOS."""
    return queries.tokenize_to_dataset(docs, dataset)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    dataset: str | None = None,
    work: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and write token files to ``dataset`` (by default, a new shared directory).

    Each stage's output is written as Parquet and deleted once the next stage's output is written. If ``work`` is set
    to a shared directory, the outputs are kept there as checkpoints, and an interrupted run resumes after its last
    completed stage. The corpus must not change between attempts.
    """
    docs = source_df = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_fn = partial(stage, dataset=dataset) if stage is tokenize else stage
        if work:
            folders = [sf_dir, dataset] if dataset and stage is tokenize else [sf_dir]
            docs = _load_or_compute_stage(
                spark, f"{work}/{name}", folders, partial(stage_fn, spark, docs, sf_dir)
            )
        else:
            previous_df = docs
            docs = keeps_only_result(stage_fn)(spark, docs, sf_dir)
            if previous_df is not source_df:
                discard(previous_df)
    return docs


def _load_or_compute_stage(
    spark: SparkSession, home: str, folders: list[str], compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's checkpoint from ``home``, computing it first if it is missing.

    Each attempt writes to its own directory, and a commit marker records which attempt completed.
    """
    marker = SharedPath(spark, f"{home}/finished.json")
    folder_uris = [SharedPath(spark, path).uri() for path in folders]
    if not marker.exists():
        attempt_id = uuid.uuid4().hex
        with scratch_scope():
            compute().write.parquet(f"{home}/{attempt_id}")
        row_count = spark.read.parquet(f"{home}/{attempt_id}").count()
        marker.create_text(
            json.dumps(
                {"made_for": folder_uris, "attempt": attempt_id, "rows": row_count}
            )
        )
    metadata = json.loads(marker.read_text())
    if metadata["made_for"] != folder_uris:
        raise ValueError(
            f"{home} was made for {' and '.join(metadata['made_for'])}; choose another work folder"
        )
    log.info("%s holds %d documents", home, metadata["rows"])
    return spark.read.parquet(f"{home}/{metadata['attempt']}")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token files for training."
    )
    parser.add_argument(
        "corpus",
        help="a folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("dataset", help="a new folder for the token files")
    parser.add_argument(
        "--work",
        help="a shared folder that keeps each stage's result, so that a rerun resumes",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    result_df = run(
        build_session("corpus pipeline"), args.corpus, args.dataset, args.work
    )
    doc_count, token_count = result_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{doc_count} documents with {token_count} tokens are in {args.dataset}")


if __name__ == "__main__":
    main()
