"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sliding window of words uses its minimum k-gram hash as a fingerprint. Adjacent windows usually share a
fingerprint and identical windows always do, so no overlap of at least one window can be missed. Fingerprints found
on both sides are expanded back into their windows, which are then compared exactly.

Thousands of items may share a phrase, such as a prompt prefix. To avoid join fan-out, windows are joined to distinct
phrases rather than individual items, and item ids are collected once for all documents that match the same item sets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, monotonically_increasing_id
from xxhash import xxh64_intdigest

from taktline.llm.frames import filter_documents_by_keys, make_text_udf, text_hash
from taktline.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    offsets,
    concat_ranges,
    mix64,
)
from taktline.operators.relational import aggregate, distinct
from taktline.operators.skew import salted_join, lookup_join
from taktline.sources.scratch import keeps_only_result, materialize

FILTER_BITS_PER_FINGERPRINT = 1024
MAX_SIEVE_BITS = 2**28
WINDOWS_PER_ANCHOR = 64

# An anchor holds a fingerprint and the words of the consecutive windows that share it, from word offset ``start``.
_WINNOWED_SCHEMA = "n_words BIGINT, anchors ARRAY<STRUCT<fingerprint BIGINT, width INT, start BIGINT, words BINARY>>"
# Order-independent 128-bit hash of a set of distinct items.
_ITEM_SET_HASH_EXPR = "concat_ws('-', hex(bit_xor(xxhash64(1, item_id))), hex(bit_xor(xxhash64(2, item_id)))) AS item_set"


@dataclass(frozen=True)
class FingerprintFilter:
    """A bounded, single-hash Bloom filter of benchmark fingerprints that prunes most non-matches before the join."""

    blocks: np.ndarray

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            self.blocks[(fingerprints >> 6) & (len(self.blocks) - 1)]
            >> (fingerprints & 63)
        ) & 1 == 1


@keeps_only_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every span where a document shares ``window_words`` consecutive words with a benchmark item.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (number of matched words),
    ``spans`` (maximal runs of matched words, zero-based, end-exclusive), the sorted ``item_ids`` and ``contaminated``.

    Words are runs of digits, ASCII letters in either case and non-ASCII characters. An item shorter than
    ``window_words`` is treated as one window. Null and empty texts have no words and never match; long texts are not
    truncated. An item with a null id can match but is omitted from ``item_ids``. Duplicate items count once, and
    duplicate documents get identical results. An empty benchmark flags no documents; empty ``docs`` yields an empty
    result. Only the id and ``text`` columns are read.
    """
    winnowed_docs, doc_windows, item_windows = _find_candidate_windows(
        docs, benchmark, window_words
    )
    phrases = materialize(distinct(item_windows, "phrase", "item_id"))
    item_sets = materialize(aggregate(phrases, ["phrase"], _ITEM_SET_HASH_EXPR))
    positions_expr = "array_sort(array_distinct(flatten(collect_set(sequence(start, start + width - 1))))) AS hit"
    matches = aggregate(
        lookup_join(doc_windows, item_sets, ["phrase"]),
        ["row_id"],
        positions_expr,
        "collect_set(item_set) AS item_sets",
    )
    matches = _with_item_ids(
        matches,
        distinct(lookup_join(phrases, item_sets, ["phrase"]), "item_set", "item_id"),
    )
    spans_expr = """zip_with(
        filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1),
        filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1),
        (low, high) -> (low AS start, high + 1 AS end))"""
    return winnowed_docs.join(matches, "row_id", "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        "coalesce(array_size(hit), 0L) AS n_hit",
        f"coalesce({spans_expr}, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    return filter_documents_by_keys(
        docs, _find_contaminated_documents(docs, benchmark, window_words), "left_anti"
    )


def winnow(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the fingerprint of each ``width``-word window: its minimum k-gram hash, with k = ceil(width / 2)."""
    if not len(starts):
        return np.zeros(0, np.int64)
    kgram_size = (width + 1) // 2
    kgram_hashes = word_hashes
    for offset in range(1, kgram_size):
        kgram_hashes = kgram_hashes[:-1] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
    candidates = sliding_window_view(
        mix64(kgram_hashes).view(np.int64), width - kgram_size + 1
    )
    min_hashes = candidates[:, 0].copy()
    for column in candidates.T[1:]:
        np.minimum(min_hashes, column, out=min_hashes)
    return min_hashes[starts]


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents with a ``row_id``, their windows that match an item's fingerprint, and all item windows."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    winnow_items_udf = make_text_udf(
        partial(_winnow_items, window_words), _WINNOWED_SCHEMA
    )
    item_anchors = materialize(
        benchmark.select("item_id", inline(winnow_items_udf("text").anchors))
    )
    fingerprints = distinct(item_anchors, "fingerprint")
    widths = sorted(row.width for row in distinct(item_anchors, "width").collect())

    winnow_docs_udf = make_text_udf(
        partial(
            _winnow_documents,
            widths or [window_words],
            _build_fingerprint_filter(fingerprints),
        ),
        _WINNOWED_SCHEMA,
    )
    winnowed_docs = docs.select(
        "doc_id", text_hash(), inline(array(winnow_docs_udf("text")))
    )
    winnowed_docs = materialize(
        winnowed_docs.withColumn("row_id", monotonically_increasing_id())
    )

    matched_anchors = lookup_join(
        winnowed_docs.selectExpr("row_id", "inline(anchors)"),
        fingerprints,
        ["fingerprint"],
        "left_semi",
    )
    return (
        winnowed_docs,
        _expand_anchor_windows(matched_anchors, "row_id"),
        _expand_anchor_windows(item_anchors, "item_id"),
    )


@keeps_only_result
def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the ``doc_id`` and ``text_hash`` of contaminated documents without computing spans or item ids."""
    winnowed_docs, doc_windows, item_windows = _find_candidate_windows(
        docs, benchmark, window_words
    )
    matches = lookup_join(
        doc_windows, distinct(item_windows, "phrase"), ["phrase"], "left_semi"
    )
    return winnowed_docs.join(
        distinct(matches, "row_id"), "row_id", "left_semi"
    ).select("doc_id", "text_hash")


def _with_item_ids(found: DataFrame, item_set_members: DataFrame) -> DataFrame:
    """Replace each row's ``item_sets`` with the sorted ``item_ids`` of their members."""
    found = materialize(
        found.selectExpr(
            "*", "sha2(array_join(array_sort(item_sets), ','), 256) AS combination"
        )
    )
    combination_sets = distinct(found, "combination", "explode(item_sets) AS item_set")
    combination_items = salted_join(
        combination_sets, item_set_members, ["item_set"], "combination"
    )
    item_id_lists = aggregate(
        combination_items,
        ["combination"],
        "array_sort(collect_set(item_id)) AS item_ids",
    )
    return lookup_join(found.drop("item_sets"), item_id_lists, ["combination"]).drop(
        "combination"
    )


def _build_fingerprint_filter(fingerprints: DataFrame) -> FingerprintFilter:
    n_bits = min(
        2 ** (FILTER_BITS_PER_FINGERPRINT * (fingerprints.count() + 1)).bit_length(),
        MAX_SIEVE_BITS,
    )
    nonzero_blocks = aggregate(
        fingerprints,
        [f"(fingerprint & {n_bits - 1}) DIV 64 AS block"],
        "bit_or(shiftleft(1L, CAST(fingerprint & 63 AS INT))) AS bits",
    ).toArrow()
    blocks = np.zeros(n_bits // 64, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return FingerprintFilter(blocks)


def _expand_anchor_windows(anchors: DataFrame, id_column: str) -> DataFrame:
    """Explode each anchor into one row per window, with the window's text in ``phrase``."""
    phrase_expr = "array_join(slice(words, shift + 1, width), ' ')"
    return (
        anchors.selectExpr(
            id_column, "width", "start", "split(CAST(words AS STRING), ' ') AS words"
        )
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS shift")
        .selectExpr(
            id_column, "width", "start + shift AS start", f"{phrase_expr} AS phrase"
        )
    )


def _winnow_items(window_words: int, texts: list[bytes]) -> Sequence:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    item_widths = np.clip(words.counts, 1, window_words)
    return words.counts, _extract_anchors(
        words,
        {int(width): item_widths == width for width in np.unique(item_widths)},
        None,
    )


def _winnow_documents(
    widths: Sequence[int], sieve: FingerprintFilter, texts: list[bytes]
) -> Sequence:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    return words.counts, _extract_anchors(
        words, {width: words.counts >= width for width in widths}, sieve
    )


def _extract_anchors(
    words: TokenizedTexts,
    text_masks_by_width: dict[int, np.ndarray],
    sieve: FingerprintFilter | None,
) -> pa.ListArray:
    """Extract each text's anchors for the window widths that apply to it."""
    vocabulary, word_ids = words.vocabulary()
    word_hashes = np.array(
        [xxh64_intdigest(word.encode()) for word in vocabulary], np.uint64
    )[word_ids]
    text_idx_chunks, anchor_chunks = [], []
    for width, text_mask in text_masks_by_width.items():
        starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - width + 1, 0) * text_mask
        )
        fingerprints = winnow(word_hashes, starts, width)
        if sieve:
            is_candidate = sieve.passes(fingerprints)
            starts = starts[is_candidate]
            fingerprints = fingerprints[is_candidate]
        text_idx = words.owner[starts]
        is_first = starts % WINDOWS_PER_ANCHOR == 0
        is_first[:1] = True
        is_first[1:] |= (
            (np.diff(fingerprints) != 0)
            | (np.diff(starts) != 1)
            | (np.diff(text_idx) != 0)
        )
        anchor_starts = starts[is_first]
        anchor_ends = starts[np.roll(is_first, -1)] + width
        text_idx = text_idx[is_first]
        columns = {
            "fingerprint": fingerprints[is_first],
            "width": np.full(len(anchor_starts), width, np.int32),
            "start": anchor_starts - words.first[text_idx],
            "words": pa.array(words.phrases(anchor_starts, anchor_ends), pa.binary()),
        }
        text_idx_chunks.append(text_idx)
        anchor_chunks.append(pa.record_batch(columns).to_struct_array())
    text_idx = np.concatenate(text_idx_chunks)
    list_offsets = offsets(np.bincount(text_idx, minlength=len(words.counts))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.concat_arrays(anchor_chunks).take(np.argsort(text_idx, kind="stable")),
    )
