"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Every document is sketched, and documents with identical shingle sets collapse into one node.
2. Nodes that share an LSH band of registers are linked if their estimated similarity is within a
   safety margin of the threshold. The connected components are the candidate clusters.
3. Only the texts in candidate clusters are read again. Links within each cluster are recomputed on
   the full shingle sets, so an estimate alone never marks two documents as duplicates.

Each shingle is represented by its 64-bit hash.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
    struct_array,
)
from stationlake.llm.components import find_link_components
from stationlake.llm.linking import Comparison, select_pivots, link_members
from stationlake.llm.rows import hint_no_broadcast, pack_rows, row_key, unpack_rows
from stationlake.llm.setsketch import (
    REGISTERS,
    choose_band_width,
    estimate_jaccard,
    sketch_sets,
)
from stationlake.llm.words import hash_ngrams, hash_strings, split_words
from stationlake.sources.scratch import materialise, stored_result

_SKETCH_DTYPE = np.dtype([("registers", np.uint8, REGISTERS), ("size", "<i8")])
# A pair is verified unless its estimate is this many standard errors below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive words
    is at least ``threshold``. LSH banding misses a pair exactly at the threshold with probability
    at most ``miss_rate``. A task compares two blocks of about ``block_bytes`` at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words be at least 1"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as ``(values, offsets)``.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)[words.codes]
        counts = np.diff(words.offsets)
        counts = np.maximum(counts - self.shingle_words + 1, counts > 0)
        shingles = hash_ngrams(hashes, words.offsets, self.shingle_words)
        shingles = shingles[concat_ranges(words.offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and sketch of each text's shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        sketches = np.empty(len(texts), _SKETCH_DTYPE)
        sketches["registers"], sketches["size"] = sketch_sets(
            shingles, offsets
        ), np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            sketch=binary_array(sketches, np.arange(len(texts) + 1)),
        )

    def by_sketches(self, payloads: pa.Array) -> Comparison:
        """Build an approximate Jaccard comparison. Clearly dissimilar pairs skip estimation."""
        sketches = byte_view(payloads)[0].view(_SKETCH_DTYPE)
        registers = sketches["registers"]
        sizes = sketches["size"]
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / REGISTERS)
        cutoff = self.threshold - _MARGIN * std_error - 1 / REGISTERS

        def compare(row: int, candidates: np.ndarray) -> np.ndarray:
            is_similar = (registers[candidates] == registers[row]).sum(
                axis=1
            ) >= cutoff * REGISTERS
            if is_similar.any():
                remaining = candidates[is_similar]
                estimates = estimate_jaccard(
                    registers[row], sizes[row], registers[remaining], sizes[remaining]
                )
                is_similar[is_similar] = estimates >= cutoff
            return is_similar

        return compare

    def by_full_sets(self, payloads: pa.Array) -> Comparison:
        """Build an exact Jaccard comparison for non-empty sets, using integer arithmetic."""
        data, offsets = byte_view(payloads)
        shingles = pa.array(data.view(np.uint64)).dictionary_encode()
        codes = shingles.indices.to_numpy()
        starts = offsets // 8
        sizes = np.diff(offsets) // 8
        last_seen_in = np.full(len(shingles.dictionary), -1)
        threshold = Fraction(self.threshold).limit_denominator()

        def compare(row: int, candidates: np.ndarray) -> np.ndarray:
            last_seen_in[codes[starts[row] : starts[row + 1]]] = row
            is_shared = (
                last_seen_in[
                    codes[concat_ranges(starts[candidates], sizes[candidates])]
                ]
                == row
            )
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return compare


def find_near_duplicates(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row, reading only the id and text.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. ``component_id`` is the
    smallest id in the row's connected component, and ``kept`` is true if it equals the row's id. A
    text that is null or has no words is never linked. Duplicate rows get identical results. A
    component's id is null only if it has no non-null id. Texts are never truncated, and empty
    input gives empty output.
    """
    summaries = _summarise_documents(documents, rule)
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("keeper.doc_id", doc_id)
    return summaries.join(
        _select_canonical_documents(summaries, documents, rule), "digest", "left"
    ).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per component of :func:`find_near_duplicates`, with its columns unchanged.

    The row with the smallest id is kept. Fully identical rows are also deduplicated, unless their
    text has no words: such rows are never linked, so all of them are kept.
    """
    summaries = _summarise_documents(documents, rule)
    duplicate_keys = materialise(
        summaries.join(
            _select_canonical_documents(summaries, documents, rule), "digest"
        )
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    rows = pack_rows(documents, key=row_key())
    deduplicated = rows.join(hint_no_broadcast(duplicate_keys), "key", "anti")
    if not (repeated_canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                hint_no_broadcast(repeated_canonical_keys), "key", "semi"
            ).dropDuplicates(["key"])
        )
    return unpack_rows(deduplicated)


def _summarise_documents(documents: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    summary = sliced_udf(
        rule.summarise, "n_shingles long, digest binary, sketch binary"
    )("text")
    rows = documents.select(row_key().alias("key"), summary.alias("summary"))
    return materialise(rows.select("key", "summary.*"))


@stored_result
def _select_canonical_documents(
    summaries: DataFrame, documents: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Map each ``digest`` in a multi-row component to the canonical row's key, ``keeper``."""
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    nodes = materialise(
        summaries.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "sketch")
        .agg(min_key.alias("key"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    clusters = select_pivots(_find_candidate_clusters(nodes, rule))
    components = _find_verified_components(clusters, nodes, documents, rule)
    duplicate_nodes = materialise(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select("digest", "key", F.coalesce("component", "node").alias("component"))
    )
    canonical_keys = materialise(
        duplicate_nodes.groupBy("component").agg(min_key.alias("keeper"))
    )
    return duplicate_nodes.join(canonical_keys, "component").select("digest", "keeper")


@stored_result
def _find_candidate_clusters(nodes: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return ``group, node, rank``. The node with the most band collisions is the best pivot."""
    band_width = choose_band_width(rule.threshold, rule.miss_rate)
    band_starts = F.sequence(
        F.lit(1), F.lit(REGISTERS - band_width + 1), F.lit(band_width)
    )
    buckets = select_pivots(
        nodes.select("node", "sketch", F.explode(band_starts).alias("start")).select(
            F.xxhash64(
                "start", F.substring("sketch", F.col("start"), band_width)
            ).alias("group"),
            "node",
            F.hash("node").alias("rank"),
        )
    )
    sketches = nodes.select("node", F.col("sketch").alias("payload"))
    clusters = find_link_components(
        link_members(buckets, sketches, rule.by_sketches, rule.block_bytes)
    )
    ranks = buckets.groupBy("node").agg(F.sum("size").alias("rank"))
    return clusters.withColumnRenamed("component", "group").join(ranks, "node")


def _find_verified_components(
    clusters: DataFrame,
    nodes: DataFrame,
    documents: DataFrame,
    rule: NearDuplicateConfig,
) -> DataFrame:
    """Return ``node, component`` for nodes linked to another node by exact Jaccard similarity."""
    shingle_udf = sliced_udf(
        lambda texts: binary_array(*rule.shingle_sets(texts)), "binary"
    )
    candidates = materialise(nodes.join(clusters, "node", "semi").select("key", "node"))
    texts = documents.select(row_key().alias("key"), "text").join(
        hint_no_broadcast(candidates), "key"
    )
    shingle_sets = materialise(
        texts.select("node", "text")
        .distinct()
        .select("node", shingle_udf("text").alias("payload"))
    )
    return find_link_components(
        link_members(clusters, shingle_sets, rule.by_full_sets, rule.block_bytes)
    )
