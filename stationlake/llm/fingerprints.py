"""Order MinHash fingerprints, implemented with built-in SQL functions only.

Based on Marcais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance", 2019. A k-mer here is ``k`` consecutive words, tagged with its occurrence number. Each
signature slot selects the tagged k-mers with the smallest hashes and hashes them in text order.
Unlike a hash of the set of k-mers, this detects repeated or reordered passages.

A single hash both assigns k-mers to slots and ranks them within a slot, so adding slots does not
increase the running time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.expressions import let

# Words, split every 24 characters. Kana and CJK ideographs are written without spaces, so each
# character is its own word.
_WORD_PATTERN = r"[^\s\x{3040}-\x{9FFF}]{1,24}|\S"

# A k-mer is packed into one long so it can be sorted directly: hash in the high bits, text position
# in the low bits. The top bits of the hash are its slot.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SLOT_BITS = 6
# Hex digits per signature entry: slot in the high bits, tuple hash in the low bits.
_ENTRY_DIGITS = 10
_TUPLE_BITS = 4 * _ENTRY_DIGITS - _SLOT_BITS


def fingerprint(text: Column | str, k: int = 3, tuple_size: int = 2) -> Column:
    """Compute the hex signature of a whole text: ten digits for each of up to 64 slots.

    Texts with the same words in the same order have the same fingerprint. A null text, or one with
    no words, has an empty fingerprint.
    """
    if k < 1 or tuple_size < 1:
        raise ValueError("k and tuple_size must be at least 1")
    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0),
        lambda words: F.sort_array(_build_kmers(words, k)),
        _rehash_repeated_kmers,
        lambda kmers: _smallest_per_slot(kmers, tuple_size),
        lambda selected: F.array_join(_hash_tuples(selected, tuple_size), ""),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of slots used by either fingerprint on which both match, from 0 to 1.

    Two empty or null fingerprints have similarity 1.
    """

    def parse_entries(signature: Column | str) -> Column:
        pattern = F.lit(f".{{{_ENTRY_DIGITS}}}")
        hex_entries = F.regexp_extract_all(F.coalesce(signature, F.lit("")), pattern, 0)
        return F.transform(
            hex_entries, lambda entry: F.conv(entry, 16, 10).cast("long")
        )

    def match_ratio(pair: Column) -> Column:
        slots = F.transform(
            F.flatten(pair), lambda entry: F.shiftright(entry, _TUPLE_BITS)
        )
        n_matches = F.size(F.array_intersect(pair[0], pair[1]))
        return F.coalesce(
            F.try_divide(n_matches, F.size(F.array_distinct(slots))), F.lit(1.0)
        )

    return let(F.array(parse_entries(first), parse_entries(second)), match_ratio)


def fingerprint_documents(
    documents: DataFrame, versions: Sequence[str] = ()
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with those of other text columns.

    Each column in ``versions`` adds ``<version>_fingerprint`` and the similarity score
    ``near_<version>``. All rows are preserved, including duplicates, and empty input produces empty
    output. Existing columns with the same names are overwritten. Null is treated as empty text.
    """
    signatures = {f"{name}_fingerprint": fingerprint(name) for name in versions}
    return documents.withColumns(
        {"fingerprint": fingerprint("text"), **signatures}
    ).withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
    )


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _kmer_hash(kmer: Column) -> Column:
    return F.shiftright(kmer, _POSITION_BITS)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _kmer_slot(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, 64 - _SLOT_BITS)


def _build_kmers(words: Column, k: int) -> Column:
    """Build the k-mer ending at each word. The first ``k - 1`` have fewer than ``k`` words."""

    def kmer_ending_at(word: Column, i: Column) -> Column:
        preceding_words = (F.get(words, i - lag) for lag in range(1, k))
        return _pack_kmer(F.xxhash64(word, *preceding_words), i)

    return F.transform(words, kmer_ending_at)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeat in the sorted ``kmers`` with its occurrence number, then sort again."""

    def is_repeat(sorted_kmers: Column, kmer: Column, i: Column) -> Column:
        return _kmer_hash(kmer).eqNullSafe(_kmer_hash(F.get(sorted_kmers, i - 1)))

    def rehash(kmer: Column, occurrence: Column) -> Column:
        return _pack_kmer(
            F.xxhash64(_kmer_hash(kmer), occurrence), _kmer_position(kmer)
        )

    def rehash_repeats(repeats: Column) -> Column:
        def rehash_runs(run_starts: Column) -> Column:
            def rehash_run(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(run_starts, i + 1), F.size(repeats))
                indices = F.sequence(start, end - 1)
                return F.transform(
                    indices, lambda index: rehash(repeats[index], index - start)
                )

            return F.flatten(F.transform(run_starts, rehash_run))

        start_markers = F.transform(
            repeats, lambda kmer, i: F.when(~is_repeat(repeats, kmer, i), i)
        )
        return let(F.array_compact(start_markers), rehash_runs)

    first_occurrences = F.filter(kmers, lambda kmer, i: ~is_repeat(kmers, kmer, i))
    duplicates = F.filter(kmers, lambda kmer, i: is_repeat(kmers, kmer, i))
    return F.sort_array(F.concat(first_occurrences, let(duplicates, rehash_repeats)))


def _smallest_per_slot(kmers: Column, tuple_size: int) -> Column:
    """Return each slot's first ``tuple_size`` k-mers as structs, sorted by slot and position."""

    def is_among_smallest(kmer: Column, i: Column) -> Column:
        return ~_kmer_slot(kmer).eqNullSafe(_kmer_slot(F.get(kmers, i - tuple_size)))

    def unpack(kmer: Column) -> Column:
        return F.struct(
            _kmer_slot(kmer).alias("slot"),
            _kmer_position(kmer).alias("position"),
            _kmer_hash(kmer).alias("hash"),
        )

    return F.sort_array(F.transform(F.filter(kmers, is_among_smallest), unpack))


def _hash_tuples(selected: Column, tuple_size: int) -> Column:
    """Map each slot's first k-mer to the slot's hex signature entry, and all others to null."""

    def build_entry(kmer: Column, i: Column) -> Column:
        def hash_at(offset: int) -> Column:
            other = F.get(selected, i + offset)
            return F.when(other["slot"] == kmer["slot"], other["hash"])

        tuple_hash = F.xxhash64(*map(hash_at, range(tuple_size))).bitwiseAND(
            (1 << _TUPLE_BITS) - 1
        )
        packed = F.shiftleft(kmer["slot"], _TUPLE_BITS).bitwiseOR(tuple_hash)
        return F.when(
            hash_at(-1).isNull(), F.lower(F.lpad(F.hex(packed), _ENTRY_DIGITS, "0"))
        )

    return F.transform(selected, build_entry)
