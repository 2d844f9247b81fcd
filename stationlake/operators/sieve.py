"""Bloom filter that separates out the rows a join cannot match, without shuffling them.

The filter is built from the other side's join keys and broadcast for every task to probe. It has no
false negatives but a few false positives, so the join is still needed to confirm each match.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.generators import evaluate_once
from stationlake.sources.scratch import materialise

# Each key sets four bits in one 64-bit word. Four keys per word give about 0.5% false positives.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 1024
# Cap the filter at 64 MB. More keys raise the false positive rate but never cause false negatives.
_MAX_PAGES = 8192
_MATCHES_COLUMN = "sieve_matches"


def split_by_bloom_filter(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    store: Callable[[DataFrame, str], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on the join keys and rows that cannot.

    Matching is null-safe, and the ``on`` columns must have the same types on both sides. Both
    inputs are read twice, so materialise them first if they are expensive.

    With ``store``, ``df`` is read once and both outputs come from a stored copy. ``store`` is
    called with the rows and the name of an added boolean column that flags the possible matches.
    """
    num_pages = min(
        other_df.count() // (_KEYS_PER_WORD * _WORDS_PER_PAGE) + 1, _MAX_PAGES
    )
    num_words = num_pages * _WORDS_PER_PAGE
    key_hash = F.col("sieve_hash")
    one = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )

    def with_key_hash(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("sieve_hash", evaluate_once(F.xxhash64(*on)))

    zero_words = df.sparkSession.range(num_words).select("id", F.lit(0))
    bloom_filter = materialise(
        with_key_hash(other_df)
        .select(word_index.alias("word"), bitmask.alias("bits"))
        .union(zero_words)
        .withColumn("sieve_page", F.col("word") % num_pages)
        .repartition("sieve_page")
        .groupBy("sieve_page", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("sieve_page")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "sieve_words"
            )
        )
    )
    joined_df = with_key_hash(df).join(
        F.broadcast(bloom_filter), word_index % num_pages == F.col("sieve_page")
    )
    all_bits_set = (
        F.get("sieve_words", (word_index / num_pages).cast("int")).bitwiseAND(bitmask)
        == bitmask
    )
    flagged_df = joined_df.select(*df.columns, all_bits_set.alias(_MATCHES_COLUMN))
    might_match = F.col(_MATCHES_COLUMN)
    if store:
        flagged_df = store(flagged_df, _MATCHES_COLUMN)
    return (
        flagged_df.filter(might_match)[df.columns],
        flagged_df.filter(~might_match)[df.columns],
    )
