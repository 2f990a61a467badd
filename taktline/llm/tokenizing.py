"""Batch text encoding with a ``tokenizers`` model that avoids re-encoding repeated words."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from taktline.llm.words import dictionary_encode_segments, offsets, iter_text_slices

PIECES_PER_BATCH = 256
WORDS_PER_STRING = 32

_BLANK = 1
_VISIBLE = 2
_ALPHANUMERIC = 4
_OTHER_ASCII = 8
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTE_CLASSES = bytes(
    _BLANK * (byte in b" \n")
    + _VISIBLE * (byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES)
    + (byte < 0x80) * (_ALPHANUMERIC if chr(byte).isalnum() else _OTHER_ASCII)
    for byte in range(256)
)
# Latin, Greek or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρά-ώЀ-ҁ]+$"
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
        for byte in range(256)
    ],
    "<u2",
)
# This byte never occurs in UTF-8, so it is safe to use as a word separator.
_WORD_SEPARATOR = "\xff"


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE tokenizer never merges across the space before a word or from a word into punctuation. Texts are
    split at those boundaries, and each distinct piece in a batch is encoded once; plain words are passed directly to
    the tokenizer's model in bulk. Texts are encoded whole for other tokenizers, or if they contain an added token.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = (
            Tokenizer(tokenizer.model) if _merges_within_words(tokenizer) else None
        )
        if self._model:
            # Disable the model's word cache: it would never be hit, and its memory would outlive the tokenizer.
            tokenizer.model._resize_cache(0)
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.vocabulary_size = tokenizer.get_vocab_size()
        self.dtype = np.dtype(np.uint16 if self.vocabulary_size <= 2**16 else np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and text boundaries for each consecutive slice of ``texts``."""
        row_slices, pieces, piece_offsets = zip(
            *((rows, *self._cut(values)) for rows, values in iter_text_slices(texts))
        )
        pieces = pa.chunked_array(pieces).unify_dictionaries().chunks
        encoded_pieces = self._encode_pieces(pieces[0].dictionary)
        for row_slice, slice_pieces, slice_offsets in zip(
            row_slices, pieces, piece_offsets
        ):
            _, byte_bounds, ids = encoded_pieces.take(slice_pieces.indices).buffers()
            bounds = (
                np.frombuffer(byte_bounds, np.int64)[slice_offsets]
                // self.dtype.itemsize
            )
            yield row_slice, np.frombuffer(ids or b"", self.dtype, bounds[-1]), bounds

    def _cut(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded pieces and return them with the offset of each text's first piece."""
        data = b"".join(texts)
        text_bounds = offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._model:
            classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
            current_class = classes[:-1]
            next_class = classes[1:]
            is_boundary[:-2] = (current_class & _BLANK > 0) & (
                next_class & _VISIBLE > 0
            )
            is_boundary[1:-1] |= (current_class & _ALPHANUMERIC > 0) & (
                next_class & _OTHER_ASCII > 0
            )
            # Do not split at a text's last byte, since the lookahead byte belongs to the next text.
            is_boundary[text_bounds - 1] = False
            for text, start in zip(texts, text_bounds):
                if any(token in text for token in self._added):
                    is_boundary[start : start + len(text)] = False
        is_boundary[text_bounds] = True
        split_points = np.flatnonzero(is_boundary)
        return dictionary_encode_segments(data, split_points), np.searchsorted(
            split_points, text_bounds
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode the pieces, returning each piece's token ids as one binary value."""
        if not self._model:
            return self._encode_texts(pieces)
        is_word = pc.match_substring_regex(
            pieces.view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = pieces.filter(is_word)
        non_words = pieces.filter(~is_word)
        encoded = pa.concat_arrays(
            [self._encode_words(words), self._encode_texts(non_words)]
        )
        return encoded.take(
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encoded = list(
            _ids(
                self._tokenizer,
                [text.decode(errors="replace") for text in texts.to_pylist()],
            )
        )
        return _to_binary_array(
            np.fromiter(chain.from_iterable(encoded), self.dtype),
            offsets([len(ids) for ids in encoded]),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        bounds = offsets(pc.binary_length(words).to_numpy())
        delimited = np.insert(
            np.frombuffer(words.buffers()[2] or b"", np.uint8, bounds[-1]),
            bounds[1:],
            ord(_WORD_SEPARATOR),
        )
        byte_level_text = _BYTE_TO_UNICODE[delimited].tobytes().decode("utf-16-le")
        starts = (bounds + np.arange(len(bounds)))[:-1:WORDS_PER_STRING].tolist()
        strings = [
            byte_level_text[start:end]
            for start, end in zip(starts, [*starts[1:], None])
        ]
        ids = np.fromiter(chain.from_iterable(_ids(self._model, strings)), self.dtype)
        is_separator = ids == self._model.token_to_id(_WORD_SEPARATOR)
        return _to_binary_array(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )


def _merges_within_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no merges involving the word separator."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and [token for token in tokenizer.get_vocab() if _WORD_SEPARATOR in token]
        == [_WORD_SEPARATOR]
    )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(texts), PIECES_PER_BATCH):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + PIECES_PER_BATCH], add_special_tokens=False
        ):
            yield encoding.ids


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
