"""Split texts at boundaries that no token can span, so that each distinct fragment is encoded only once.

A safe boundary occurs before a space that follows a non-whitespace character, and before a `BOUNDARY_PUNCTUATION`
character that follows an ASCII letter. Neither the byte-level BPE split pattern nor a SentencePiece vocabulary that
keeps words separate merges characters across such a boundary.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadgrade.llm.batches import split_by_bytes, sizes_to_offsets, to_code_points

BOUNDARY_PUNCTUATION = ".,;:!?#$%&*"

# Non-ASCII whitespace, as UTF-8 bytes packed into integers. Older regex engines also treat U+180E as whitespace.
MULTIBYTE_SPACES = [
    int.from_bytes(chr(code_point).encode())
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace() or code_point == 0x180E
]

# The first code point of each UTF-8 encoded length, from one to four bytes.
UTF8_LENGTH_THRESHOLDS = [0, 0x80, 0x800, 0x10000]

LONG_FRAGMENT_BYTES = 256
LOOKUP_BATCH_BYTES = 10 * 2**20
ENCODE_BATCH_BYTES = 2**17
CACHE_BYTES = 8 * 2**20


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every safe boundary. Return the fragments in order and the index of each text's first fragment."""
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    content = b"".join(texts.cast(pa.large_binary()).to_pylist())
    data = np.frombuffer(content, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    is_boundary[1 : len(data)] |= (
        _byte_membership_mask(content, BOUNDARY_PUNCTUATION)[1:]
        & _byte_membership_mask(content, string.ascii_letters)[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    preceding_bytes = sum(
        data.take(after_multibyte - lag, mode="clip").astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    is_boundary[
        after_multibyte[
            np.isin(preceding_bytes, MULTIBYTE_SPACES)
            | np.isin(preceding_bytes & 0xFFFF, MULTIBYTE_SPACES)
        ]
    ] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return fragments, np.searchsorted(offsets, text_offsets)


def split_long_fragments(
    fragments: pa.Array,
    text_starts: np.ndarray,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
) -> tuple[pa.Array, np.ndarray]:
    """Split long fragments further, after each character that `find_boundaries` selects from their code points."""
    fragment_offsets = sizes_to_offsets(pc.binary_length(fragments).to_numpy())
    split_offsets = []
    for index in np.flatnonzero(np.diff(fragment_offsets) > LONG_FRAGMENT_BYTES):
        code_points = to_code_points(fragments[index : index + 1])
        split_offsets.append(
            fragment_offsets[index]
            + np.cumsum(np.searchsorted(UTF8_LENGTH_THRESHOLDS, code_points, "right"))[
                find_boundaries(code_points)
            ]
        )
    if not split_offsets:
        return fragments, text_starts
    offsets = np.unique(
        np.concatenate([fragment_offsets, *split_offsets]).astype(np.int32)
    )
    split_fragments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), fragments.buffers()[2]
    )
    return split_fragments, np.searchsorted(offsets, fragment_offsets[text_starts])


def has_no_inner_boundaries(tokens: list[str]) -> bool:
    """Return True if no token contains a safe boundary."""
    return len(cut(pa.array(tokens, pa.string()))[0]) == len(tokens)


def _byte_membership_mask(content: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        content.translate(bytes(chr(byte) in characters for byte in range(256))), bool
    )


class FragmentCache:
    """Apply `encode` to fragments in byte-balanced batches, caching the most frequent ones up to `capacity` bytes."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known = pa.array([], pa.string())
        self._results = encode(self._known)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        batch_results = [
            self._look_up(fragments[batch])
            for batch in split_by_bytes(fragments, 2 * LOOKUP_BATCH_BYTES)
        ]
        return pa.concat_arrays([self._results[:0], *batch_results])

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        # Dictionary codes follow order of first appearance, so cached fragments keep theirs and misses come after.
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        codes = dict_array.indices[n_cached:]
        misses = dict_array.dictionary[n_cached:]
        encoded = (
            self._encode(misses[batch])
            for batch in split_by_bytes(misses, ENCODE_BATCH_BYTES)
        )
        results = pa.concat_arrays([self._results, *encoded])
        use_counts = np.bincount(codes.to_numpy(), minlength=len(results))
        use_counts[:n_cached] += self._uses
        self._remember(dict_array.dictionary, results, use_counts)
        return results.take(codes)

    def _remember(
        self, fragments: pa.Array, results: pa.Array, use_counts: np.ndarray
    ) -> None:
        sizes = pc.binary_length(fragments).to_numpy()
        if sizes.sum() > self._capacity:
            priority_order = np.argsort(sizes / use_counts)
            retained = np.sort(
                priority_order[
                    np.cumsum(sizes[priority_order]) <= self._capacity * 3 // 4
                ]
            )
            fragments = fragments.take(retained)
            results = results.take(retained)
            use_counts = use_counts[retained]
        self._known, self._results, self._uses = fragments, results, use_counts
