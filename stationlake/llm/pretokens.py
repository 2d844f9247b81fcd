"""Vectorised pre-tokenization for byte-level BPE, which only merges within a pre-token.

A pre-token is a run of letters, of digits or of other symbols, with an optional leading space; an
English contraction; a run of whitespace; or a special token.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from stationlake.llm.arrays import binary_array, byte_view, concat_ranges
from stationlake.llm.words import TokenizedTexts

_LETTER, _DIGIT, _SYMBOL, _WHITE = range(4)
# Contraction suffixes that byte-level tokenizers keep attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_pretokens(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> TokenizedTexts:
    """Split each text losslessly into pre-tokens, as bytes. Null is treated as empty."""
    data, offsets = byte_view(texts)
    char_classes = _char_classes_per_byte(data)
    special_starts, special_ends = _find_special_tokens(data, offsets, special_tokens)
    # Text and special-token boundaries are hard splits: no rule matches across them.
    hard_splits = np.zeros(len(data) + 1, bool)
    hard_splits[np.concatenate([offsets, special_starts, special_ends])] = True
    splits = hard_splits.copy()
    splits[1:-1] |= char_classes[1:] != char_classes[:-1]
    _split_trailing_whitespace(splits, hard_splits, data, char_classes == _WHITE)
    _join_contractions(splits, hard_splits, data)
    splits[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = False

    bounds = np.flatnonzero(splits)
    pretokens = binary_array(data, bounds).dictionary_encode()
    return TokenizedTexts(
        pretokens.dictionary,
        pretokens.indices.to_numpy(),
        np.searchsorted(bounds, offsets),
    )


def _char_classes_per_byte(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    char_classes = _classify_code_points(np.arange(128))[data & 127]
    is_multibyte = data > 127
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes[is_multibyte] = np.repeat(
        _classify_code_points(distinct)[inverse],
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points by probing the tokenizer library, since Unicode versions differ."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}

    def classify(char: str) -> int:
        matches = (
            char_class
            for char_class, probe in probes.items()
            if len(pre_tokenize(probe + char)) == 1
        )
        return next(matches, _WHITE)

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of all special-token occurrences."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    text_bounds = zip(offsets[:-1], offsets[1:]) if special_tokens else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(data.data, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _split_trailing_whitespace(
    splits: np.ndarray,
    hard_splits: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; a plain space attaches to the word."""
    word_starts = (
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_splits[1:-1]) + 1
    )
    space_starts = word_starts - 1
    while (is_continuation := data[space_starts] >> 6 == 2).any():
        space_starts -= is_continuation
    splits[space_starts] = True
    splits[word_starts[data[space_starts] == ord(" ")]] = False


def _join_contractions(
    splits: np.ndarray, hard_splits: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & splits[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[~hard_splits[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        splits[starts + 1] = False
        splits[starts + 1 + len(suffix)] = True
