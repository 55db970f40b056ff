"""Order MinHash fingerprints, implemented with built-in DataFrame functions only.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
2019. Unlike a plain MinHash, the fingerprint changes when passages are moved or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    col,
    get,
    lit,
    log2,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.corpus import extract_words

# Long tokens are split so that text without whitespace still yields many k-mers.
WORD_PATTERN = r"[^\x20\x09-\x0D]{1,24}"

# Each k-mer is packed into a sortable long: hash in the high 32 bits, text position in the low 32.
_POSITION_MASK = (1 << 32) - 1
_HASH_MASK = ~_POSITION_MASK


def order_minhash(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    k: int = 5,
    picks: int = 2,
    slots: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Add a fingerprint of ``slots`` integers computed over each full text, without a shuffle.

    Each k-mer is a sliding window of ``k`` words, shorter at the start of the text. Repeated
    k-mers are made distinct by their occurrence number. Each slot selects the ``picks`` smallest
    items under its own random permutation, restores their text order and hashes that tuple. The
    permutations are rotations of one hash ring, so a single sort serves all slots. Texts with
    fewer words than slots repeat their selections and give a coarser estimate.

    All rows and columns are preserved, including duplicates, and an existing ``output`` column is
    replaced. Identical texts have identical fingerprints. Null, empty and blank texts share one
    fingerprint, and empty input produces empty output.
    """
    if min(k, picks, slots) < 1:
        raise ValueError("k, picks and slots must be at least 1.")
    # Each step uses its input several times, so Spark computes it once, not inside the lambdas.
    intermediate = col(output)
    return (
        docs.withColumn(output, extract_words(text, WORD_PATTERN))
        .withColumn(output, sort_array(_kmers(intermediate, k, seed)))
        .withColumn(output, sort_array(_rehash_repeated_kmers(intermediate)))
        .withColumn(output, _signature(intermediate, picks, slots))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots in which two fingerprints match, from 0 to 1."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return size(array_remove(matches, False)) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    hex_slots = transform(
        fingerprint, lambda slot: lpad(F.hex(slot.bitwiseAND(_POSITION_MASK)), 8, "0")
    )
    return lower(array_join(hex_slots, ""))


def _kmers(words: Column, k: int, seed: int) -> Column:
    def encode_kmer(position: Column) -> Column:
        kmer_hash = xxhash64(
            lit(seed), *(get(words, position - offset) for offset in range(k))
        )
        return kmer_hash.bitwiseAND(_HASH_MASK) + position

    return transform(words, lambda _, position: encode_kmer(position))


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash repeated k-mers with their occurrence number. ``kmers`` must be sorted."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        occurrence = index - _count_below(kmers, kmer_hash)
        rehashed = xxhash64(kmer_hash, occurrence).bitwiseAND(
            _HASH_MASK
        ) + kmer.bitwiseAND(_POSITION_MASK)
        return when(get(kmers, index - 1) >= kmer_hash, rehashed).otherwise(kmer)

    return transform(kmers, rehash_if_repeated)


def _signature(ring: Column, picks: int, slots: int) -> Column:
    origins = [(slot << 64) // slots - (1 << 63) for slot in range(slots)]

    def swap_hash_and_position(kmer: Column) -> Column:
        return shiftleft(kmer, 32).bitwiseOR(shiftrightunsigned(kmer, 32))

    def hash_slot(start_index: Column) -> Column:
        min_kmers = [
            get(ring, try_mod(start_index + offset, size(ring)))
            for offset in range(picks)
        ]
        in_text_order = sort_array(transform(array(*min_kmers), swap_hash_and_position))
        return F.hash(
            transform(in_text_order, lambda item: item.bitwiseAND(_POSITION_MASK))
        )

    start_indexes = transform(lit(origins), lambda origin: _count_below(ring, origin))
    return transform(start_indexes, hash_slot)


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""

    def bisect(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    top_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), bisect)
