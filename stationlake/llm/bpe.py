"""Byte-level BPE tokenisation with a precomputed lexicon of the corpus's frequent words.

Spark computes word counts over all documents. The most frequent words are encoded once and
compiled, with their token ids, into a minimal finite-state transducer that each executor
memory-maps. Words missing from the lexicon are encoded on the fly, so the lexicon affects only
performance, never the token ids.
"""

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    sliced_udf,
    slice_column,
    struct_array,
)
from stationlake.llm.pretokens import split_pretokens
from stationlake.llm.transducer import compile_transducer, mmap_transducer
from stationlake.llm.vocabularies import (
    MergeTable,
    read_merge_table,
    get_tokenizer_path,
)
from stationlake.sources.scratch import (
    distribute_file,
    materialise,
    releasing_shuffles,
    scratch_scope,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Longer words are always encoded on the fly, which bounds the lexicon's size in bytes.
_MAX_ENTRY_LENGTH = 64


@dataclass(frozen=True)
class Codec:
    """A BPE merge table and the ``SparkFiles`` name of its lexicon in the current application."""

    table: MergeTable
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words = split_pretokens(texts, self.table.specials)
        is_cached, cached_ids = mmap_transducer(
            SparkFiles.get(self.lexicon_file)
        ).lookup(words.distinct)
        ids_by_word = pa.concat_arrays(
            [cached_ids, self.table.merge_all(words.distinct.filter(~is_cached))]
        )
        indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        ordered_ids = ids_by_word.take(indices[words.codes])
        return list_array(
            ordered_ids.values, ordered_ids.offsets.to_numpy()[words.offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.table.spellings))
        data, byte_offsets = byte_view(
            self.table.spellings.take(pa.array(flat_ids, mask=is_unknown))
        )
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        raw_texts = binary_array(data, byte_offsets[row_offsets]).to_pylist()
        return pa.array(
            [raw_text.decode(errors="replace") for raw_text in raw_texts], pa.string()
        )


def build_codec(
    docs: DataFrame, tokenizer_path: str | None = None, lexicon_size: int = 100_000
) -> Codec:
    """Build a codec that caches up to ``lexicon_size`` of the most frequent words in ``text``.

    Words that occur only once or that tie across the cutoff are excluded, and empty input produces
    an empty lexicon. The codec can encode any text for the lifetime of the Spark application.
    """
    merge_table = read_merge_table(
        tokenizer_path or get_tokenizer_path(DEFAULT_TOKENIZER)
    )
    words = _find_frequent_words(docs, list(merge_table.specials), lexicon_size)
    ids_by_word = dict(zip(words.to_pylist(), merge_table.merge_all(words).to_pylist()))
    lexicon_bytes = compile_transducer(ids_by_word).to_bytes()
    file_name = f"lexicon-{hashlib.sha256(lexicon_bytes).hexdigest()}"
    distribute_file(docs.sparkSession, file_name, lexicon_bytes)
    return Codec(merge_table, file_name)


def _find_frequent_words(
    docs: DataFrame, special_tokens: Collection[bytes], max_words: int
) -> pa.Array:
    """Return up to ``max_words`` of the most frequent words.

    The frequency cutoff is computed first so that no single task has to merge the top-k words of
    every partition.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_column(batch["text"]):
                words = split_pretokens(batch["text"][row_slice], special_tokens)
                yield pa.record_batch(
                    {"word": words.distinct, "n": np.bincount(words.codes)}
                )

    with scratch_scope(), releasing_shuffles(docs.sparkSession):
        word_counts_df = materialise(
            docs.select("text")
            .mapInArrow(count_words, "word binary, n long")
            .filter(F.length("word") <= _MAX_ENTRY_LENGTH)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > 1)
        )
        histogram = (
            word_counts_df.groupBy("n")
            .count()
            .orderBy(F.desc("n"))
            .limit(max_words + 1)
            .toArrow()
        )
        excluded_counts = histogram["n"].to_numpy()[
            histogram["count"].to_numpy().cumsum() > max_words
        ]
        frequent_df = word_counts_df.filter(
            F.col("n") > int(excluded_counts.max(initial=0))
        )
        return frequent_df.toArrow()["word"].combine_chunks()


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of ``text``. No rows are dropped.

    Null text produces an empty list. No tokens are added and nothing is truncated. A special token
    that appears literally in the text is encoded as that token.
    """
    return docs.withColumn("ids", sliced_udf(codec.encode, "array<int>")("text"))


def decode_ids(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of ``ids``. No rows are dropped.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return docs.withColumn("decoded", sliced_udf(codec.decode, "string")("ids"))


def encode_and_decode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Apply the equivalent of :func:`encode_texts` and :func:`decode_ids` in one Python UDF."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return struct_array(ids=ids, decoded=codec.decode(ids))

    result = sliced_udf(round_trip, "ids array<int>, decoded string")("text")
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
