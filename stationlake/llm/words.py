"""Word tokenization and hashing for batches of text. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stationlake.llm.arrays import lengths_to_offsets, mix_hash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """The words of each text, dictionary-encoded as indices into the batch's distinct words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words, preserving order. Null text produces no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of each text."""
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_hashes)
    )
    ngram_hashes = word_hashes
    for shift in range(1, ngram_size):
        ngram_hashes = np.where(
            words_remaining > shift,
            mix_hash64(ngram_hashes) + np.roll(word_hashes, -shift),
            ngram_hashes,
        )
    return ngram_hashes
