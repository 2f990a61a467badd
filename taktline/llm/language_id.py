"""fastText-style language identification (Joulin et al., 2016).

A text is represented by the mean embedding of its words' hashed character n-grams, and a linear softmax classifier
predicts its language. Embeddings and classifier are trained by stochastic gradient descent. A holdout set is then used
to calibrate the confidence, which must grow with text length, and the two thresholds for rejecting a prediction.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned
from xxhash import xxh64_intdigest

from taktline.llm.frames import (
    broadcast_if_small,
    make_text_udf,
    text_hash,
    with_struct_fields,
)
from taktline.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    offsets,
    concat_ranges,
    reduce_segments,
    mix64,
)
from taktline.operators.relational import aggregate
from taktline.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
CALIBRATION_ONE_IN = 8

_EXAMPLES_SCHEMA = "buckets ARRAY<INT>, repeats ARRAY<INT>, sizes ARRAY<INT>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings.

    ``max_documents`` caps the sample, which is roughly balanced across the languages that have enough documents.

    Each sampled text yields one full-text example with all its n-grams. To cover short texts too, it also yields an
    excerpt of each size in ``example_words``, made of words sampled from the whole text. In excerpts, words longer than
    ``word_bytes``, as in scripts without spaces, are cut to a random slice of that length.

    The confidence threshold is the lowest at which accepted predictions still reach ``precision``. The threshold for
    the fraction of known n-grams is half the lowest fraction among the longer calibration examples.
    """

    max_documents: int = 8_000
    example_words: tuple[int, ...] = (1, 2, 4, 8, 24)
    word_bytes: int = 48
    buckets: int = 2**18
    dimensions: int = 12
    epochs: int = 3
    min_steps: int = 600
    batch_size: int = 32
    learning_rate: float = 1.0
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class Bags:
    """Bags of n-grams in CSR layout: ``bounds`` delimits each text's distinct ``buckets`` and counts (``repeats``)."""

    buckets: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Select the texts at the given indices, in that order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        positions = concat_ranges(self.bounds[indices], sizes)
        return Bags(self.buckets[positions], self.repeats[positions], offsets(sizes))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum each row of ``weights``, which has one column per bucket, over each text's n-grams."""
        weighted = (row.take(self.buckets) * self.repeats for row in weights)
        return np.column_stack(
            [reduce_segments(np.add, values, self.bounds) for values in weighted]
        )

    def counts(self) -> np.ndarray:
        """Return the number of n-grams in each text."""
        return reduce_segments(np.add, self.repeats.astype(np.int64), self.bounds)


@dataclass(frozen=True)
class Subwords:
    """Hashed character n-grams for a batch of texts: ``bounds`` delimits each distinct word's ``buckets``."""

    words: TokenizedTexts
    codes: np.ndarray
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], bucket_count: int) -> "Subwords":
        words = TokenizedTexts(texts, ALPHANUMERIC)
        vocabulary, codes = words.vocabulary()
        code_points = np.frombuffer(
            " ".join(["", *vocabulary, ""]).lower().encode("utf-32-le"), np.uint32
        )
        word_ids = np.cumsum(code_points == ord(" ")) - 1
        is_letter = np.zeros(code_points.max() + 1, bool)
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        is_letter[unique_code_points] = [
            chr(code_point).isalpha() for code_point in unique_code_points
        ]
        # Any non-letter is a word boundary, which may appear at either end of an n-gram.
        letters = np.pad(
            np.where(is_letter[code_points], code_points, 0).astype(np.uint64),
            (0, MAX_NGRAM_LENGTH),
        )
        shifted = [
            letters[shift : shift + len(code_points)]
            for shift in range(MAX_NGRAM_LENGTH)
        ]
        hashes = [mix64(shifted[0] + 1)]
        is_valid = [shifted[0] > 0]
        no_inner_boundary = True
        for size in range(2, MAX_NGRAM_LENGTH + 1):
            hashes.append(mix64(hashes[-1] + shifted[size - 1]))
            is_valid.append(no_inner_boundary & (shifted[0] + shifted[1] > 0))
            no_inner_boundary = no_inner_boundary & (shifted[size - 1] > 0)
        is_valid = np.column_stack(is_valid)
        buckets = (np.column_stack(hashes)[is_valid] % bucket_count).astype(np.intp)
        ngrams_per_word = np.bincount(word_ids, is_valid.sum(axis=1))[: len(vocabulary)]
        return cls(words, codes, buckets, offsets(ngrams_per_word.astype(int)))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum each row of ``weights``, which has one column per bucket, over each text's n-grams."""
        word_sums = (
            reduce_segments(np.add, row.take(self.buckets), self.bounds)
            for row in weights
        )
        return np.column_stack(
            [self.words.totals(sums.take(self.codes)) for sums in word_sums]
        )

    def counts(self) -> np.ndarray:
        """Return the number of n-grams in each text, which is 0 if and only if the text has no letters."""
        return self.words.totals(np.diff(self.bounds)[self.codes])

    def listed(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated n-gram buckets of the texts at the given indices."""
        return self._buckets_of(
            self.codes[
                concat_ranges(self.words.first[indices], self.words.counts[indices])
            ]
        )

    def bags(self) -> Bags:
        """Build a bag of n-grams for each text. Each distinct word is expanded only once per text."""
        word_keys, word_counts = np.unique(
            self.words.owner << 32 | self.codes, return_counts=True
        )
        text_ids, codes = np.divmod(word_keys, 2**32)
        sizes = np.diff(self.bounds)[codes]
        ngram_keys, inverse = np.unique(
            np.repeat(text_ids << 32, sizes) | self._buckets_of(codes),
            return_inverse=True,
        )
        ngram_text_ids, buckets = np.divmod(ngram_keys, 2**32)
        repeats = np.bincount(inverse, np.repeat(word_counts, sizes)).astype(np.int64)
        return Bags(
            buckets,
            repeats,
            np.searchsorted(ngram_text_ids, np.arange(len(self.words.first))),
        )

    def _buckets_of(self, codes: np.ndarray) -> np.ndarray:
        return self.buckets[
            concat_ranges(
                self.bounds[codes], self.bounds[codes + 1] - self.bounds[codes]
            )
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``embeddings`` has one column per bucket; its last row flags buckets seen in training."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_confidence: float = 0.0
    min_known: float = 0.0

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, n-gram count and fraction of n-grams seen in training."""
        return self.read_grams(Subwords.of(texts, self.embeddings.shape[1]))

    def read_grams(
        self, ngrams: Subwords | Bags
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``read``, for texts whose n-grams are already hashed."""
        counts = ngrams.counts()
        means = ngrams.sums(self.embeddings) / np.maximum(counts, 1)[:, None]
        return np.einsum("td,dl->tl", means[:, :-1], self.output), counts, means[:, -1]

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * (self.sharpness * counts**self.length_power)[:, None])

    def identify(self, texts: list[bytes]) -> Sequence[np.ndarray]:
        """Return each text's most likely language, its probability, and whether the prediction is rejected."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        logits, counts, coverage = self.read(texts)
        confidence = self.probabilities(logits, counts).max(axis=1) * (counts > 0)
        language = np.where(
            counts > 0,
            np.array(self.languages, object)[logits.argmax(axis=1)],
            UNDETERMINED,
        )
        return (
            language,
            confidence,
            (counts == 0)
            | (confidence < self.min_confidence)
            | (coverage < self.min_known),
        )


def fit_languages(
    docs: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on up to ``settings.max_documents`` rows, sampled by hash.

    Sampled texts are read in full. Rows with a null language or no letters are ignored, and duplicates count once.
    If there are no usable rows, the model labels every text as undetermined.
    """
    with scratch_scope():
        labelled = docs.select("lang", "text", text_hash()).filter(
            "lang IS NOT NULL AND text IS NOT NULL"
        )
        features = make_text_udf(
            lambda texts: _featurize_examples(texts, settings), _EXAMPLES_SCHEMA
        )("text")
        sample = labelled.join(
            broadcast(_balanced_sample(labelled, settings.max_documents)),
            ["lang", "text_hash"],
        )
        table = with_struct_fields(sample.distinct(), features).drop("text").toArrow()
    table = table.sort_by([("text_hash", "ascending"), ("lang", "ascending")])
    doc_indices = pc.list_parent_indices(table["sizes"].combine_chunks()).to_numpy()
    buckets, repeats, sizes = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("buckets", "repeats", "sizes")
    )
    examples = Bags(buckets, repeats, offsets(sizes))
    nonempty = np.flatnonzero(sizes)
    targets = np.zeros(len(sizes), int)
    languages, targets[nonempty] = np.unique(
        table["lang"].to_numpy()[doc_indices[nonempty]], return_inverse=True
    )
    is_holdout = doc_indices[nonempty] % CALIBRATION_ONE_IN == CALIBRATION_ONE_IN - 1
    embeddings, output = _fit_sgd(
        examples, targets, nonempty[~is_holdout], len(languages), settings
    )
    model = LanguageModel(tuple(languages), embeddings, output)
    holdout = nonempty[is_holdout]
    return (
        _calibrate(model, examples.take(holdout), targets[holdout], settings)
        if len(holdout)
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely ``language`` of each full text, its ``confidence`` and a ``rejected`` flag to every row.

    A prediction is rejected if the text is too ambiguous or too different from all training languages. Texts that are
    null, empty or have no letters get ``und`` with confidence 0 and are rejected. Ties go to the first language in code
    point order, and identical texts get identical results. The new columns replace any with the same names. Empty input
    gives an empty result.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            model.identify, "language STRING, confidence DOUBLE, rejected BOOLEAN"
        )("text"),
    )


def _balanced_sample(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample evenly across languages. A uniform hash times the language's size estimates a text's rank within it."""
    texts = materialize(docs.select("lang", "text_hash").distinct())
    lang_counts = broadcast_if_small(aggregate(texts, ["lang"], "count(*) AS texts"))
    expected_rank = shiftrightunsigned("text_hash", 11).cast("double") * col("texts")
    return (
        texts.join(lang_counts, "lang")
        .orderBy(expected_rank, "lang", "text_hash")
        .limit(sample_size)
        .drop("texts")
    )


def _featurize_examples(texts: list[bytes], settings: TrainingConfig) -> list[pa.Array]:
    """Return, per text, the concatenated buckets and counts of its examples, and the number of buckets in each."""
    examples = _sample_examples(texts, settings)
    bags = Subwords.of(list(chain.from_iterable(examples)), settings.buckets).bags()
    starts = offsets([len(text_examples) for text_examples in examples])
    columns = (
        (bags.bounds[starts], bags.buckets),
        (bags.bounds[starts], bags.repeats),
        (starts, np.diff(bags.bounds)),
    )
    return [
        pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32()))
        for bounds, values in columns
    ]


def _sample_examples(texts: list[bytes], settings: TrainingConfig) -> list[list[bytes]]:
    """Return the examples for each text: the full text, followed by its sampled excerpts."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    bounds = offsets(settings.example_words)
    examples = []
    for text, first_word, count in zip(texts, words.first, words.counts):
        rng = np.random.default_rng(xxh64_intdigest(text))
        positions = first_word + rng.permutation(count)[: bounds[-1]]
        sample = [
            word[int(fraction * max(len(word) - settings.word_bytes, 0)) :][
                : settings.word_bytes
            ]
            for word, fraction in zip(
                words.phrases(positions, positions + 1), rng.random(len(positions))
            )
        ]
        examples.append(
            [
                text,
                *(
                    b" ".join(sample[low:high])
                    for low, high in zip(bounds, bounds[1:])
                    if low < count
                ),
            ]
        )
    return examples


def _fit_sgd(
    examples: Bags,
    targets: np.ndarray,
    train: np.ndarray,
    num_languages: int,
    settings: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy by mini-batch SGD, with the learning rate decaying linearly to zero.

    Each epoch covers every example index in ``train``.
    """
    rng = np.random.default_rng(settings.seed)
    weights = np.zeros((settings.dimensions + 1, settings.buckets), np.float32)
    embeddings, seen = weights[:-1], weights[-1]
    output = rng.normal(0, 1, (settings.dimensions, num_languages))
    steps = (
        max(
            math.ceil(settings.epochs * len(train) / settings.batch_size),
            settings.min_steps,
        )
        if len(train)
        else 0
    )
    shuffled_indices = chain.from_iterable(map(rng.permutation, repeat(train)))
    for step in range(steps):
        batch = np.fromiter(shuffled_indices, np.intp, settings.batch_size)
        bags = examples.take(batch)
        counts = bags.counts()
        sizes = np.diff(bags.bounds)
        means = bags.sums(embeddings) / counts[:, None]
        errors = _softmax(means @ output)
        errors[np.arange(len(batch)), targets[batch]] -= 1
        errors *= settings.learning_rate * (1 - step / steps)
        buckets = bags.buckets.astype(np.intp)
        repeats = bags.repeats.astype(np.float32)
        for row, update in zip(
            embeddings, (output @ errors.T / counts).astype(np.float32)
        ):
            np.subtract.at(row, buckets, np.repeat(update, sizes) * repeats)
        output -= means.T @ errors / len(batch)
        seen[buckets] = 1
    return weights, output


def _calibrate(
    model: LanguageModel, examples: Bags, targets: np.ndarray, settings: TrainingConfig
) -> LanguageModel:
    logits, counts, coverage = model.read_grams(examples)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, counts)[np.arange(len(targets)), targets]
            + 1e-9
        ).mean()

    grid = product(np.geomspace(0.02, 4, 24), np.linspace(0, 0.75, 7))
    model = min(
        (
            replace(model, sharpness=sharpness, length_power=power)
            for sharpness, power in grid
        ),
        key=log_loss,
    )
    confidence = model.probabilities(logits, counts).max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    precision = np.cumsum(logits.argmax(axis=1)[order] == targets[order]) / np.arange(
        1, len(order) + 1
    )
    # A calibrated confidence above the target precision is acceptable even if no holdout example scored that low.
    cutoff = confidence[order][precision >= settings.precision].min(
        initial=settings.precision
    )
    return replace(
        model,
        min_confidence=float(cutoff),
        min_known=float(coverage[counts >= np.median(counts)].min() / 2),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
