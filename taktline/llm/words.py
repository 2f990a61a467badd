"""Vectorized tokenization of a task's texts, avoiding per-token Python loops."""

from collections.abc import Iterator, Sequence
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
SLICE_BYTES = 1024**2


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Translation tables that lowercase A-Z and map every separator byte to a space.
NON_SPACE = _build_translation_table(whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if chr(byte) not in ascii_letters + digits)
)


class TokenizedTexts:
    """Word tokens for a batch of UTF-8 texts, indexed consecutively across the batch.

    ``first`` holds each text's first token index, followed by the total token count. ``owner`` maps tokens to texts.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        raw = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_token = raw != SPACE
        packed = raw[1:][in_token[1:] | in_token[:-1]]
        self._text = packed.tobytes()
        self._starts = np.concatenate([[0], np.flatnonzero(packed == SPACE) + 1])
        text_starts = offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(
            np.flatnonzero(in_token[1:] > in_token[:-1]), text_starts
        )
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the tokens in each ``[start, end)`` range, joined by single spaces."""
        text = self._text
        return [
            text[start:end]
            for start, end in zip(
                self._starts[starts].tolist(), (self._starts[ends] - 1).tolist()
            )
        ]

    def vocabulary(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct words and each token's index into them."""
        encoded = dictionary_encode_segments(self._text, self._starts)
        vocab_bytes = bytes(encoded.dictionary.buffers()[2] or b"")[
            : encoded.dictionary.total_values_length
        ]
        return (
            vocab_bytes.decode(errors="replace").split(" ")[:-1],
            encoded.indices.to_numpy(),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return reduce_segments(
            np.add,
            values.astype(np.result_type(values, np.float32), copy=False),
            self.first,
        )

    def maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum per-token value for each text, or 0 if it has no tokens."""
        return reduce_segments(np.maximum, values, self.first)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield a text column in slices of about ``SLICE_BYTES`` to bound task memory. Nulls become empty texts."""
    values = texts.cast(pa.large_binary())
    bounds = offsets(pc.binary_length(values).fill_null(0).to_numpy())
    starts = np.unique(bounds[:-1] // SLICE_BYTES, return_index=True)[1].tolist()
    for row_slice in map(slice, starts, [*starts[1:], len(values)]):
        yield row_slice, [value or b"" for value in values[row_slice].to_pylist()]


def dictionary_encode_segments(data: bytes, bounds: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode the byte segments between consecutive bounds."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()


def count_byte_classes(
    texts: Sequence[bytes], char_classes: Sequence[str]
) -> np.ndarray:
    """Count the characters of each ASCII class in each text, returning one row per class."""
    membership = np.array(
        [
            [chr(byte) in characters for byte in range(256)]
            for characters in char_classes
        ],
        float,
    )
    return (
        membership
        @ np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        ).T
    )


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce the values between consecutive bounds, returning 0 for empty segments."""
    non_empty = bounds[:-1] < bounds[1:]
    result = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    result[non_empty] = operation.reduceat(values, bounds[:-1][non_empty])
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
