"""Encode texts as sparse vectors of hashed word n-grams.

Features are unigrams and bigrams of both lower-cased words and word shapes: "Total: 42" has the
shape "Aa: 0". Shapes let a few labels generalise to junk text in any language. Each value is the
square root of the n-gram's relative frequency, which normalises for text length. Hashed features
cannot detect repetition of an unseen bigram, so an extra feature holds the repeated-bigram rate.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.arrays import offsets_to_row_indices, run_offsets, mix_hash64
from stationlake.llm.words import hash_ngrams, hash_strings, split_words

_BUCKET_BITS = 18
_BIAS = 1 << _BUCKET_BITS
_REPEATS = (1 << _BUCKET_BITS) + 1
DIMENSIONS = _REPEATS + 1

_WORD_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[^\PL\p{Lu}]+", "a"), (r"\pN+", "0"))
# A row index and a hash are packed into one 64-bit sort key.
_HASH_BITS = 40


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format, with distinct column indices in each row."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector. Rows must be non-empty."""
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return one feature row per untruncated text. A null or empty text has only the bias term."""
    words = split_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    lengths = np.diff(words.offsets)

    def pack_sort_keys(hashes: np.ndarray, bits: int) -> np.ndarray:
        return row_indices << _HASH_BITS | (mix_hash64(hashes) >> (64 - bits)).view(
            np.int64
        )

    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    # Invert the bits so that the shape "a" does not collide with the word "a".
    shape_hashes = ~hash_strings(_to_word_shapes(words.distinct))[words.codes]
    bigram_hashes = hash_ngrams(word_hashes, words.offsets, 2)
    feature_hashes = (
        word_hashes,
        bigram_hashes,
        shape_hashes,
        hash_ngrams(shape_hashes, words.offsets, 2),
    )
    bigram_keys = np.sort(pack_sort_keys(bigram_hashes, _HASH_BITS))
    repeat_row_indices = (
        bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> _HASH_BITS
    )

    keys = [pack_sort_keys(hashes, _BUCKET_BITS) for hashes in feature_hashes]
    keys += [
        repeat_row_indices << _HASH_BITS | _REPEATS,
        np.arange(len(texts)) << _HASH_BITS | _BIAS,
    ]
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(keys)
    rows, columns = np.divmod(keys[key_offsets[:-1]], 1 << _HASH_BITS)
    frequencies = np.diff(key_offsets) / np.maximum(lengths, 1)[rows]
    return SparseRows(
        columns, np.where(columns == _BIAS, 1, np.sqrt(frequencies)), run_offsets(rows)
    )


def _to_word_shapes(words: pa.Array) -> pa.Array:
    for pattern, symbol in _WORD_SHAPE_RULES:
        words = pc.replace_substring_regex(words, pattern, symbol)
    return words
