"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Features include the match rates of three lexicons (a fixed list of insults, plus language-agnostic word and stem
lexicons learned from the labels), the proximity of matches to second-person pronouns, and the rates of uppercase
letters, punctuation and obfuscated spelling.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, pmod, xxhash64

from taktline.llm.boosting import BoostingConfig, CalibratedTrees, fit_calibrated
from taktline.llm.frames import (
    as_lists,
    as_matrix,
    sample_labelled_documents,
    make_text_udf,
    text_hash,
    with_struct_fields,
)
from taktline.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    count_byte_classes,
    offsets,
    iter_text_slices,
)
from taktline.operators.relational import aggregate
from taktline.sources.scratch import materialize, scratch_scope

# Common English insults and profanity.
INSULTS = frozenset(
    """arse arsehole asshole assholes bastard bastards bitch bitches bullshit clown clowns cretin cretins cunt dickhead
    dimwit dipshit disgusting douche douchebag dumb dumbass fuck fucked fucker fuckers fucking halfwit idiot idiotic
    idiots imbecile imbeciles jackass jerk jerks loser losers lowlife moron moronic morons motherfucker nitwit pathetic
    prick scum scumbag scumbags shit shithead shitty slut stfu stupid trash twat vermin wanker whore
    worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    """you your yours you're youre yourself yourselves u ur du dich dir dein deine euch tu toi vous votre usted
    ustedes tú vosotros eres""".split()
)
PROXIMITY_WINDOW_WORDS = 5
STEM_LENGTHS = (4, 5, 6, 7)
FOLDS = 10
STRONG_WEIGHT = 0.6

_STRIP_CHARS = "".join(set(punctuation) - set("$@")) + "«»“”„‘’¡¿…"
_OBFUSCATION_PATTERN = r"\pL[0-9$@!*._-]+\pL|^[0-9$@]+\pL|\pL[0-9$@]+$|" + "|".join(
    letter * 3 for letter in "aeiousy"
)
_LEETSPEAK_TABLE = str.maketrans("013457$@!", "oieastsai", "*._-")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that indicate toxicity: words, and stems marked by a trailing space.

    Column ``k`` of ``weights`` is fitted with fold ``k`` held out, and the last column on all examples. Training
    the trees on out-of-fold weights avoids target leakage, so training features match those of unseen texts.
    """

    terms: pa.Array
    weights: np.ndarray
    insults: Collection[str]

    def features(
        self, texts: list[bytes], folds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a dense feature matrix with one row per text."""
        tokens = TokenizedTexts(texts, NON_SPACE)
        normalized, is_obfuscated, token_ids = _normalize_words(tokens)
        fold = FOLDS if folds is None else folds[tokens.owner]
        # Out-of-vocabulary terms map to the last row, which is all zeros.
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in _extract_terms(normalized)
        ]
        word_weight = self.weights[term_indices[0]][token_ids, fold]
        stem_weight = np.maximum.reduce(
            [self.weights[indices] for indices in term_indices]
        )[token_ids, fold]
        is_insult, is_second_person = (
            _is_in(normalized, words)[token_ids]
            for words in (self.insults, SECOND_PERSON)
        )
        is_abusive = is_insult | (stem_weight >= STRONG_WEIGHT)

        signals = [
            is_insult,
            word_weight >= STRONG_WEIGHT,
            is_abusive,
            word_weight**4,
            stem_weight**4,
            stem_weight**8,
        ]
        signals += [
            _is_near(tokens, is_abusive, is_second_person),
            is_abusive & is_obfuscated[token_ids],
        ]
        counts = [tokens.totals(signal) for signal in signals]
        abusive_text_ids = np.unique(
            tokens.owner[is_abusive] * len(normalized) + token_ids[is_abusive]
        ) // max(len(normalized), 1)
        rate_numerators = [
            *counts,
            tokens.totals(is_second_person),
            tokens.totals(is_obfuscated[token_ids]),
        ]
        char_classes = [ascii_uppercase, ascii_letters, "!", "?", "*#$%&@", punctuation]
        uppercase_counts, letter_counts, *punctuation_counts = count_byte_classes(
            texts, char_classes
        )
        return np.column_stack(
            [
                np.log1p(tokens.counts),
                tokens.maxima(word_weight),
                tokens.maxima(np.maximum(stem_weight, is_insult)),
                np.bincount(abusive_text_ids, minlength=len(texts)),
                *counts,
                *(
                    count / np.maximum(tokens.counts, 1)
                    for count in (*rate_numerators, *punctuation_counts)
                ),
                uppercase_counts / np.maximum(letter_counts, 1),
            ]
        ).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    classifier: CalibratedTrees

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features = self.lexicon.features(texts)
        return np.where(
            features[:, 0] > 0, self.classifier.probabilities(features), 0.0
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    insults: Collection[str] = INSULTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> ToxicityModel:
    """Train a model on the full ``text`` of up to ``max_examples`` documents with a ``toxic`` label in ``labels``.

    The lexicon keeps the top ``max_terms`` terms by weight. Rows with a null id, label or text are ignored. Texts are
    deduplicated and labelled toxic if any duplicate is. With single-class training data the model always predicts
    that class; with no training data it predicts non-toxic.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"),
        labels.selectExpr("doc_id", "toxic AS label"),
        max_examples,
    )
    with scratch_scope():
        examples = aggregate(
            sample.filter("text IS NOT NULL"), ["text"], "max(label) AS label"
        )
        examples = materialize(
            examples.select(
                "*", text_hash(), pmod(xxhash64("text"), FOLDS).alias("fold")
            )
        )
        lexicon = _learn_lexicon(examples, max_terms, insults)
        features_udf = make_text_udf(
            lambda texts, fold: [as_lists(lexicon.features(texts, fold.to_numpy()))],
            "x ARRAY<FLOAT>",
        )
        featurized = materialize(
            examples.select(
                "text_hash", "label", "fold", features_udf("text", "fold").x.alias("x")
            )
        )
        table = featurized.orderBy("text_hash").limit(max_examples).toArrow()
    features = as_matrix(table["x"], lexicon.features([b""]).shape[1])
    classifier, _ = fit_calibrated(
        features,
        table["label"].to_numpy(),
        table["fold"].to_numpy() // 2,
        boosting,
        0.0,
    )
    return ToxicityModel(lexicon, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full ``text``, adding ``toxicity`` (a probability) and ``toxic`` (``toxicity >= threshold``).

    Null, empty and blank texts score 0. Identical texts get the same score. Existing columns with these names are
    overwritten, and empty input gives empty output.
    """

    def score_batch(texts: list[bytes]) -> Sequence[np.ndarray]:
        scores = model.scores(texts)
        return scores, scores >= threshold

    return with_struct_fields(
        docs, make_text_udf(score_batch, "toxicity DOUBLE, toxic BOOLEAN")("text")
    )


def _learn_lexicon(
    examples: DataFrame, max_terms: int, insults: Collection[str]
) -> Lexicon:
    """Weight each term by the Wilson lower bound on the fraction of its occurrences that are in toxic texts."""
    counts = examples.mapInArrow(
        partial(_count_terms, insults),
        "term STRING, fold BIGINT, toxic BIGINT, uses BIGINT",
    )

    def build_weight_expr(predicate: str) -> str:
        toxic, total = (
            f"sum(if({predicate}, {column}, 0))" for column in ("toxic", "uses")
        )
        wilson = f"({toxic} + 0.5 - sqrt({toxic} * ({total} - {toxic}) / greatest({total}, 1) + 0.25)) / ({total} + 1)"
        return f"CAST({wilson} AS FLOAT)"

    weight_exprs = ", ".join(
        build_weight_expr(f"fold != {fold}") for fold in range(FOLDS + 1)
    )
    toxic_rate = examples.agg(avg("label")).first()[0] or 0
    table = (
        aggregate(counts, ["term"], f"array({weight_exprs}) AS weights")
        .filter(array_max("weights") > (1 + toxic_rate) / 2)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    matrix = np.vstack(
        [as_matrix(table["weights"], FOLDS + 1), np.zeros((1, FOLDS + 1), np.float32)]
    )
    return Lexicon(
        table["term"].combine_chunks(),
        np.where(matrix > (1 + toxic_rate) / 2, matrix, 0),
        insults,
    )


def _count_terms(
    insults: Collection[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic occurrence counts by term and fold for each slice of examples.

    Each distinct word counts once per text, so inflections increase a stem's count but repetitions do not. Toxic
    texts containing a known insult are skipped: the insult explains the label, which would bias the other words.
    """
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            tokens = TokenizedTexts(texts, NON_SPACE)
            normalized, _, token_ids = _normalize_words(tokens)
            labels = batch["label"][row_slice].to_numpy()
            is_informative = (labels == 0) | (
                tokens.totals(_is_in(normalized, insults)[token_ids]) == 0
            )
            text_word_keys = np.unique(
                (tokens.owner * len(normalized) + token_ids)[
                    is_informative[tokens.owner]
                ]
            )
            text_ids, word_ids = np.divmod(text_word_keys, max(len(normalized), 1))
            terms = pa.concat_arrays(_extract_terms(normalized)).dictionary_encode()
            term_ids = (
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(1 + len(STEM_LENGTHS), -1)[:, word_ids]
            )
            term_ids, text_ids = (
                term_ids[term_ids >= 0].astype(np.int64),
                np.broadcast_to(text_ids, term_ids.shape)[term_ids >= 0],
            )
            group_keys, group_ids = np.unique(
                term_ids * FOLDS + batch["fold"][row_slice].to_numpy()[text_ids],
                return_inverse=True,
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary.take(group_keys // FOLDS),
                    "fold": group_keys % FOLDS,
                    "toxic": np.bincount(group_ids, labels[text_ids]).astype(np.int64),
                    "uses": np.bincount(group_ids),
                }
            )


def _normalize_words(tokens: TokenizedTexts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the trimmed, deobfuscated vocabulary, a mask of obfuscated entries, and each token's vocabulary index."""
    vocabulary, token_ids = tokens.vocabulary()
    cleaned = pc.utf8_lower(pa.array(vocabulary, pa.string()))
    cleaned = pc.utf8_trim(pc.replace_substring(cleaned, "$$$", ""), _STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(cleaned, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in cleaned.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        cleaned, is_obfuscated, pa.array(deobfuscated, pa.string())
    )
    return normalized, is_obfuscated.to_numpy(zero_copy_only=False), token_ids


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words, then one array of stems per stem length. A stem is null unless the word is longer than it."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "", " ")
        for size in STEM_LENGTHS
    )
    return [
        words,
        *(
            pc.if_else(pc.greater(lengths, size), stem, None)
            for size, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


def _is_in(words: pa.Array, value_set: Collection[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(list(value_set), pa.string())).to_numpy(
        zero_copy_only=False
    )


def _is_near(
    tokens: TokenizedTexts, target_mask: np.ndarray, context_mask: np.ndarray
) -> np.ndarray:
    """Flag target tokens that have a context token within ``PROXIMITY_WINDOW_WORDS`` in the same text."""
    positions = np.flatnonzero(target_mask)
    window_starts = np.maximum(
        positions - PROXIMITY_WINDOW_WORDS, tokens.first[tokens.owner[positions]]
    )
    window_ends = np.minimum(
        positions + PROXIMITY_WINDOW_WORDS + 1,
        tokens.first[tokens.owner[positions] + 1],
    )
    prefix_sums = offsets(context_mask)
    is_near = np.zeros(len(target_mask), bool)
    is_near[positions] = prefix_sums[window_ends] > prefix_sums[window_starts]
    return is_near
