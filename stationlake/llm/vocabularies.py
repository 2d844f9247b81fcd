"""Readers for public tokenizer vocabulary files. The files are opened only on the driver."""

import base64
import heapq
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.arrays import (
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

# Words of up to this many bytes use the vectorised merge, which is quadratic in the word length.
_SHORT_WORD_LENGTH = 32


def get_tokenizer_path(filename: str) -> str:
    """Return the file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a rank file, where each line has a base64-encoded piece and its rank."""
    return [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]


@dataclass(frozen=True)
class MergeTable:
    """A byte-level BPE vocabulary."""

    byte_ids: list[int]
    # Maps a pair of adjacent token ids to the merge rank and the merged token id.
    merges: dict[tuple[int, int], tuple[int, int]]
    # The same rules indexed by rank, for vectorised lookup: packed id pairs and their merged ids.
    pairs: pa.Array
    products: np.ndarray
    specials: dict[bytes, int]
    spellings: pa.Array

    def merge_all(self, words: pa.Array) -> pa.Array:
        """Encode each word to token ids. This is the vectorised equivalent of :meth:`merge`."""
        data, offsets = byte_view(words)
        # Each word's token ids are written in place over the start of its byte ids.
        ids = np.array(self.byte_ids)[data]
        counts = np.diff(offsets)
        is_special = np.asarray(
            pc.is_in(words, pa.array(self.specials.keys(), words.type))
        )
        needs_fallback = is_special | (counts > _SHORT_WORD_LENGTH)
        lengths = np.where(needs_fallback, 0, counts)
        for row in np.flatnonzero(needs_fallback):
            merged = self.merge(words[row].as_py())
            ids[offsets[row] : offsets[row] + len(merged)], counts[row] = merged, len(
                merged
            )

        # Words that currently have ``length`` tokens form a matrix. Applying the best-ranked merge
        # removes one token, so each is processed next with the words that are one byte shorter.
        rows = tokens = np.zeros(0, np.int64)
        for length in range(lengths.max(initial=0), 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            columns = np.arange(length)
            rows = np.append(rows, new_rows)
            tokens = np.append(tokens, ids[offsets[new_rows, None] + columns]).reshape(
                -1, length
            )
            ranks = self._ranks(tokens)
            best_positions = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), best_positions]
            done = best_ranks == len(self.pairs)
            ids[offsets[rows[done], None] + columns], counts[rows[done]] = (
                tokens[done],
                length,
            )
            rows, tokens = rows[~done], tokens[~done].ravel()
            left_indices = np.arange(len(rows)) * length + best_positions[~done]
            tokens[left_indices] = self.products[best_ranks[~done]]
            tokens = np.delete(tokens, left_indices + 1)
        return list_array(
            ids[concat_ranges(offsets[:-1], counts)].astype(np.int32),
            lengths_to_offsets(counts),
        )

    def _ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's merge rank with the next in its row, or ``len(pairs)`` if none."""
        flat_tokens = tokens.ravel()
        no_merge_rank = len(self.pairs)
        flat_ranks = pc.index_in(
            flat_tokens << 32 | np.roll(flat_tokens, -1), self.pairs
        ).fill_null(no_merge_rank)
        ranks = np.array(flat_ranks).reshape(tokens.shape)
        ranks[:, -1] = no_merge_rank
        return ranks

    def merge(self, word: bytes) -> list[int]:
        """Encode one word to ids by repeatedly applying the best-ranked merge, leftmost first."""
        if word in self.specials:
            return [self.specials[word]]
        # A doubly linked list with a trailing sentinel, which index -1 also resolves to.
        ids = [*(self.byte_ids[byte] for byte in word), None]
        next_index = list(range(1, len(ids) + 1))
        prev_index = list(range(-1, len(ids)))
        get_rule = self.merges.get
        heap = [
            (rule, i) for i, rule in enumerate(map(get_rule, zip(ids, ids[1:]))) if rule
        ]
        heapq.heapify(heap)
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_index[left]
            if get_rule((ids[left], ids[right])) != rule:
                continue
            ids[left], ids[right] = rule[1], None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            if rule := get_rule((ids[prev_index[left]], ids[left])):
                heapq.heappush(heap, (rule, prev_index[left]))
            if rule := get_rule((ids[left], ids[next_index[left]])):
                heapq.heappush(heap, (rule, left))
        return [token for token in ids if token is not None]


def read_merge_table(path: str) -> MergeTable:
    """Read a plain byte-level BPE tokenizer from JSON. Raise ``ValueError`` for other types."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    byte_to_unicode = _byte_to_unicode_table()
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_unicode)}
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_token = {
        token_id: token.translate(unicode_to_byte) for token, token_id in vocab.items()
    }
    id_to_token |= {
        token_id: token.decode("latin-1") for token, token_id in special_tokens.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    rules = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return MergeTable(
        byte_ids=[vocab[char] for char in byte_to_unicode],
        merges={
            (left, right): (rank, merged_id)
            for rank, (left, right, merged_id) in enumerate(rules)
        },
        pairs=pa.array([left << 32 | right for left, right, _ in rules], pa.int64()),
        products=np.array([merged_id for _, _, merged_id in rules], np.int64),
        specials=special_tokens,
        spellings=pa.array(
            [
                id_to_token.get(token_id, "").encode("latin-1")
                for token_id in range(max(id_to_token) + 1)
            ]
        ),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to its character in the file: itself if visible, else one from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]
