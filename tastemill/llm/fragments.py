"""Fragment-level text encoding with a cache, so that each task encodes a repeated word only once."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tastemill.functions.arrays import to_values
from tastemill.llm.batches import (
    to_binary_array,
    to_list_array,
    lookup_indices,
    get_string_buffers,
)

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
CACHE_BYTES = 16 << 20

SPACE, LETTER, SIGN, WIDE, UNSURE = range(5)


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, UNSURE, np.uint8)
    classes[0x21:0x7F] = SIGN
    classes[0xC0:] = WIDE
    classes[list(UNICODE_SPACE_LEAD_BYTES)] = UNSURE
    classes[list(string.whitespace.encode())] = SPACE
    classes[list(string.ascii_letters.encode())] = LETTER
    return classes


def split_fragments(texts: pa.Array) -> pa.ListArray:
    """Split texts at positions where ``SPLIT_PATTERN`` always splits, regardless of context.

    These are before the last whitespace character preceding a visible character, and between an ASCII letter and an
    ASCII symbol or digit. Pre-tokenizing the fragments therefore gives the same result as pre-tokenizing the text.
    """
    data, offsets = get_string_buffers(texts)
    classes = _build_byte_classes()[data]
    left, right = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (left == SPACE) & (right != SPACE) & (right != UNSURE)
    is_boundary[offsets - 1] = (
        False  # The byte after the end of a text belongs to the next text.
    )
    is_boundary[1:-1] |= (left == LETTER) & (right == SIGN)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, offsets),
        to_binary_array(boundaries, data).view(pa.string()),
    )


class FragmentEncoder:
    """Encodes texts as lists of token ids, using a function that encodes fragments.

    The first fragments seen are cached, up to ``CACHE_BYTES``, and are never evicted.
    """

    def __init__(self, encode_fragments: Callable[[pa.StringArray], pa.ListArray]):
        self._encode_fragments = encode_fragments
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        fragments = split_fragments(texts)
        dict_encoded = fragments.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(to_values(ids.offsets.take(fragments.offsets)), ids.values)

    def _ids_of(self, distinct_fragments: pa.StringArray) -> pa.ListArray:
        positions = lookup_indices(self._fragments, distinct_fragments)
        ids = self._ids
        if len(uncached := distinct_fragments.filter(positions < 0)):
            positions[positions < 0] = len(ids) + np.arange(len(uncached))
            ids = pa.concat_arrays([ids, self._encode_fragments(uncached)])
            if ids.nbytes + self._fragments.nbytes + uncached.nbytes <= CACHE_BYTES:
                self._fragments, self._ids = (
                    pa.concat_arrays([self._fragments, uncached]),
                    ids,
                )
        return ids.take(positions)
