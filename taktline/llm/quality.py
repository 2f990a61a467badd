"""Document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses content features (word and character statistics). The other uses only metadata features (source,
language, size and layout). Both are first trained on the labelled documents. In each round, each classifier scores all
unlabelled documents, and its most confident predictions are added to the other's training set as pseudo-labels.
Finally, both are calibrated on ground-truth labels, and a logistic regression combines the two views.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)

from taktline.llm.boosting import (
    BoostingConfig,
    CalibratedTrees,
    TreeEnsemble,
    fit_calibrated,
    fit_trees,
    logit,
    sigmoid,
)
from taktline.llm.frames import (
    as_lists,
    as_matrix,
    sample_labelled_documents,
    make_text_udf,
    text_hash,
    unique_column_name,
    with_struct_fields,
)
from taktline.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    count_byte_classes,
    offsets,
    reduce_segments,
    mix64,
)
from taktline.operators.relational import union_all
from taktline.operators.skew import lookup_join
from taktline.sources.scratch import materialize, scratch_scope

VIEWS = ("content", "metadata")
CATEGORICAL_COLUMNS = ("source", "lang")
CATEGORY_BITS = 8
FOLDS = 4
REPETITION_WINDOW = 50
MAX_CONFIDENCE = 0.995


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. Each view is fitted on at most ``max_examples + exchanges * per_exchange`` rows.

    In each round, a view pseudo-labels at most ``per_exchange`` documents, capped at the number of labelled documents.
    Per-class quotas follow the labelled class balance, and each pseudo-label requires a predicted probability of at
    least ``confidence``.
    """

    max_examples: int = 20_000
    exchanges: int = 3
    per_exchange: int = 2_000
    confidence: float = 0.9
    boosting: BoostingConfig = BoostingConfig(trees=40)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their log-odds weights (intercept first) and per-view pseudo-label counts."""

    views: tuple[CalibratedTrees, ...]
    weights: np.ndarray
    pseudo_labels: tuple[int, ...]

    def scores(self, texts: list[bytes], *categories: pa.Array) -> Sequence[np.ndarray]:
        """Return the combined probability of high quality, followed by each view's probability."""
        view_probs = [
            view.probabilities(x)
            for view, x in zip(self.views, extract_features(texts, *categories))
        ]
        has_content = np.array([bool(text.strip()) for text in texts])
        return (
            sigmoid(_build_logit_matrix(view_probs) @ self.weights) * has_content,
            *view_probs,
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on ``docs`` (``doc_id``, ``text``, optional ``source`` and ``lang``) and ``quality`` from ``labels``.

    Documents with a null ID or a missing or null label are treated as unlabelled. If a document has multiple labels,
    the highest is used. Rows are deduplicated, and confidence ties are broken by text hash. If the labels contain only
    one class, the model always predicts that class. With no labels, it accepts every non-blank document.
    """
    valid_labels = labels.selectExpr("doc_id", "quality AS label").filter(
        "label IS NOT NULL"
    )
    features_udf = make_text_udf(
        lambda *columns: map(as_lists, extract_features(*columns)),
        "content ARRAY<FLOAT>, metadata ARRAY<FLOAT>",
    )
    with scratch_scope():
        doc_features = materialize(
            docs.select(
                "doc_id",
                text_hash(),
                inline(array(features_udf(*_input_columns(docs)))),
            )
        )
        sample = (
            sample_labelled_documents(doc_features, valid_labels, settings.max_examples)
            .drop("doc_id")
            .distinct()
        )
        labelled = (
            sample.orderBy(*sample.columns).limit(settings.max_examples).toArrow()
        )
        unlabelled = materialize(
            lookup_join(
                doc_features, valid_labels.select("doc_id"), ["doc_id"], "left_anti"
            )
            .drop("doc_id")
            .distinct()
        )
        pseudo_labelled = {view: labelled[:0] for view in VIEWS}
        for _ in range(settings.exchanges):
            view_models = {
                view: fit_trees(
                    *_get_view_examples(view, labelled, pseudo_labelled[view]),
                    settings.boosting,
                )
                for view in VIEWS
            }
            selected_examples = _select_pseudo_labels(
                unlabelled,
                view_models,
                pseudo_labelled,
                labelled["label"].to_numpy(),
                settings,
            )
            if not selected_examples.num_rows:
                break
            for view in VIEWS:
                new_examples = selected_examples.filter(
                    selected_examples["pupil"].to_numpy() == view
                ).select(labelled.column_names)
                pseudo_labelled[view] = pa.concat_tables(
                    [pseudo_labelled[view], new_examples.cast(labelled.schema)]
                )

    fit_results = []
    for view in VIEWS:
        folds = np.append(
            labelled["text_hash"].to_numpy() % FOLDS,
            np.full(pseudo_labelled[view].num_rows, -1),
        )
        fit_results.append(
            fit_calibrated(
                *_get_view_examples(view, labelled, pseudo_labelled[view]),
                folds,
                settings.boosting,
                1.0,
            )
        )
    classifiers, out_of_fold_probs = zip(*fit_results)
    weights = _fit_view_weights(
        _build_logit_matrix(out_of_fold_probs), labelled["label"].to_numpy()
    )
    return QualityModel(
        classifiers, weights, tuple(pseudo_labelled[view].num_rows for view in VIEWS)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, ``content_score``, ``metadata_score`` and ``accepted`` (``quality_score >= threshold``).

    Texts are not truncated. Null, empty and blank texts get a quality score of 0. A null or missing source or language
    is treated as its own category. Duplicate rows get identical scores. Existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    return with_struct_fields(docs, _predict_quality(docs, model, threshold))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, preserving the input schema."""
    accepted_col = unique_column_name(docs, "accepted")
    return (
        docs.withColumn(accepted_col, _predict_quality(docs, model, threshold).accepted)
        .filter(accepted_col)
        .drop(accepted_col)
    )


def extract_features(
    texts: list[bytes], *categories: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and metadata feature matrices."""
    return content_features(texts), metadata_features(texts, *categories)


def content_features(texts: list[bytes]) -> np.ndarray:
    """Compute lexical diversity, word length, repetition and character class features."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    vocabulary, word_ids = words.vocabulary()
    word_lengths = np.array([len(word) for word in vocabulary], np.float32)[word_ids]
    positions = np.arange(len(word_ids))

    # Sort by word ID and position so that successive occurrences of a word are adjacent.
    sorted_word_ids, sorted_positions = np.divmod(
        np.sort(word_ids.astype(np.int64) * len(word_ids) + positions),
        max(len(word_ids), 1),
    )
    gap = np.zeros(len(word_ids), int)
    gap[sorted_positions[1:]] = np.diff(sorted_positions) * (
        np.diff(sorted_word_ids) == 0
    )
    gap[gap > positions - words.first[words.owner]] = 0
    is_repeated_trigram = (
        (gap > 0) & (gap == np.roll(gap, 1)) & (gap == np.roll(gap, 2))
    )

    word_features = [
        gap == 0,
        gap == 1,
        (gap > 0) & (gap <= REPETITION_WINDOW),
        is_repeated_trigram,
    ]
    word_features += [word_lengths, word_lengths <= 3, word_lengths >= 12]
    symbols = "".join(set(punctuation) - set(".,!?'\"-:;()"))
    char_classes = [ascii_uppercase, ascii_letters, digits, ".", ",", "!?", symbols]
    uppercase_counts, letter_counts, *non_letter_counts = count_byte_classes(
        texts, char_classes
    )
    rates = [
        count / np.maximum(words.counts, 1)
        for count in (*map(words.totals, word_features), *non_letter_counts)
    ]
    log_distinct_words = np.log1p(words.totals(gap == 0))
    return np.column_stack(
        [*rates, uppercase_counts / np.maximum(letter_counts, 1), log_distinct_words]
    ).astype(np.float32)


def metadata_features(texts: list[bytes], *categories: pa.Array) -> np.ndarray:
    """Compute size, compression ratio, line layout and hash-encoded categorical features."""
    doc_lines = [text.split(b"\n") for text in texts]
    line_lengths = np.array([len(line) for lines in doc_lines for line in lines], float)
    doc_offsets = offsets([len(lines) for lines in doc_lines])
    line_counts = np.diff(doc_offsets)
    doc_sizes = reduce_segments(np.add, line_lengths, doc_offsets) + 1
    layout_features = [
        np.log(doc_sizes),
        np.log(line_counts),
        doc_sizes / line_counts,
        reduce_segments(np.maximum, line_lengths, doc_offsets) / doc_sizes,
        *(
            reduce_segments(np.add, 1.0 * (line_lengths < limit), doc_offsets)
            / line_counts
            for limit in (1, 30)
        ),
        np.array([len(set(lines)) for lines in doc_lines]) / line_counts,
        np.array([len(zlib.compress(text, 1)) for text in texts]) / doc_sizes,
        np.array([text.count(b" ") for text in texts]) / doc_sizes,
    ]
    category_hashes = [
        mix64(category.to_numpy().view(np.uint64)) for category in categories
    ]
    hash_bits = (
        hashed >> bit & 1 for hashed in category_hashes for bit in range(CATEGORY_BITS)
    )
    return np.column_stack([*layout_features, *hash_bits]).astype(np.float32)


def _input_columns(docs: DataFrame) -> list[Column]:
    category_columns = (
        col(name) if name in docs.columns else lit(None) for name in CATEGORICAL_COLUMNS
    )
    return [
        col("text"),
        *(xxhash64(column.cast("string")) for column in category_columns),
    ]


def _predict_quality(docs: DataFrame, model: QualityModel, threshold: float) -> Column:
    def predict_batch(*columns) -> Sequence[np.ndarray]:
        scores = model.scores(*columns)
        return *scores, scores[0] >= threshold

    schema = "quality_score DOUBLE, content_score DOUBLE, metadata_score DOUBLE, accepted BOOLEAN"
    return make_text_udf(predict_batch, schema)(*_input_columns(docs))


def _get_view_examples(view: str, *tables: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    empty_doc_features = extract_features(
        [b""], *(pa.array([0]) for _ in CATEGORICAL_COLUMNS)
    )
    examples = pa.concat_tables(tables)
    return (
        as_matrix(examples[view], empty_doc_features[VIEWS.index(view)].shape[1]),
        examples["label"].to_numpy(),
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    view_models: dict[str, TreeEnsemble],
    pseudo_labelled: dict[str, pa.Table],
    labels: np.ndarray,
    settings: CoTrainingConfig,
) -> pa.Table:
    """Select each view's most confident predictions as training examples for the other view.

    ``label`` holds the predicted class, and ``pupil`` names the view that will be trained on the example.
    """

    def build_margin_column(view: str) -> Column:
        ensemble = view_models[view]

        def predict_margins(features: pa.Array) -> pa.Array:
            return pa.array(
                ensemble.margins(
                    features.flatten().to_numpy().reshape(len(features), -1)
                )
            )

        return arrow_udf(predict_margins, "DOUBLE")(view).alias(f"{view}_margin")

    with scratch_scope():
        scored_docs = materialize(
            unlabelled.select("text_hash", *map(build_margin_column, VIEWS))
        )
        selections = []
        for teacher_view, student_view in (VIEWS, VIEWS[::-1]):
            seen_hashes = unlabelled.sparkSession.createDataFrame(
                pseudo_labelled[student_view].select(["text_hash"])
            )
            candidates = scored_docs.join(
                broadcast(seen_hashes), "text_hash", "left_anti"
            )
            for label, sign in enumerate((-1, 1)):
                class_quota = int(
                    (labels == label).sum()
                    * min(settings.per_exchange / max(len(labels), 1), 1)
                )
                class_margin = sign * col(f"{teacher_view}_margin")
                ranked_candidates = candidates.filter(
                    class_margin >= float(logit(settings.confidence))
                ).orderBy(-class_margin, "text_hash")
                selections.append(
                    ranked_candidates.limit(class_quota).selectExpr(
                        "text_hash", f"{label} AS label", f"'{student_view}' AS pupil"
                    )
                )
        selected_docs = unlabelled.join(broadcast(union_all(selections)), "text_hash")
        deduplicated_docs = selected_docs.groupBy("text_hash", "label", "pupil").agg(
            F.min(struct(*VIEWS)).alias("page")
        )
        selected_examples = deduplicated_docs.select(
            "text_hash", "label", "pupil", "page.*"
        ).toArrow()
    return selected_examples.sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )


def _build_logit_matrix(probabilities: Sequence[np.ndarray]) -> np.ndarray:
    """Build a design matrix with an intercept column followed by each view's log-odds."""
    log_odds = logit(
        np.clip(np.column_stack(probabilities), 1 - MAX_CONFIDENCE, MAX_CONFIDENCE)
    )
    return np.column_stack([np.ones(len(log_odds)), log_odds])


def _fit_view_weights(logit_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards the unweighted mean of the views.

    Using a fixed upper bound on the Hessian keeps each update from overshooting.
    """
    prior_weights = np.append(0, np.full(len(VIEWS), 1 / len(VIEWS)))
    inv_hessian_bound = np.linalg.inv(
        logit_matrix.T @ logit_matrix / 4 + np.eye(len(prior_weights))
    )
    weights = prior_weights.copy()
    for _ in range(500):
        weights += inv_hessian_bound @ (
            logit_matrix.T @ (labels - sigmoid(logit_matrix @ weights))
            - (weights - prior_weights)
        )
    return weights
