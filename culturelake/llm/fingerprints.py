"""Document fingerprints by one-permutation MinHash, in Spark SQL functions only.

Each word n-gram is hashed once.  The high bits choose one of ``BINS`` bins and the smallest
hash of a bin is kept.  An empty bin borrows from a filled one, picked by a hash of the pair
of bins, so that equal sets borrow alike and every filled bin is equally likely.  The low
byte of each bin is kept, as hexadecimal text; chance agreement of low bytes is taken out of
the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of a fingerprint (a power of two), bits kept of each, and words of an n-gram.
BINS, BITS, NGRAM = 128, 8, 5

#: Separates words: anything but ASCII digits, lower-case letters and letters beyond ASCII.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_ngrams(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Append sorted hashes of the word n-grams; a text of fewer words is one n-gram, a text without words is itself one."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_A_WORD), lambda w: w != "")
    step = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    size = F.size("_words")
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(size - NGRAM + 1, F.lit(1))),
        lambda i: F.xxhash64(*[F.get("_words", i + k - 1) for k in range(NGRAM)]),
    )
    wordless = F.array(F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return step.withColumn(out, F.sort_array(F.when(size > 0, grams).otherwise(wordless))).drop("_words")


def add_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of every whole text; null texts count as empty.

    Equal texts have equal fingerprints.  All rows and other columns stay; a column named
    ``out`` is replaced.
    """
    shift, kept = 64 - BINS.bit_length() + 1, (1 << BITS) - 1
    bin_of = lambda h: F.shiftrightunsigned(h, shift)
    # Each step is a column that the next one uses several times, so Spark works it out once for each row.
    step = with_ngrams(docs, text, "_grams")
    smallest = F.filter("_grams", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_grams", i - 1))))
    # A filled bin is its number followed by its low bits.
    step = step.withColumn("_filled", F.transform(smallest, lambda h: F.shiftleft(bin_of(h), BITS).bitwiseOR(h.bitwiseAND(F.lit(kept)))))
    step = step.withColumn("_numbers", F.transform("_filled", lambda f: F.shiftright(f, BITS)))
    ranked = lambda b: F.transform("_filled", lambda f: F.shiftleft(F.hash(b, F.shiftright(f, BITS)).cast("long"), BITS).bitwiseOR(f.bitwiseAND(F.lit(kept))))
    own = lambda b: F.array_position("_numbers", b)
    value = lambda b: F.when(F.array_contains("_numbers", b), F.element_at("_filled", own(b).cast("int"))).otherwise(F.array_min(ranked(b)))
    digits = lambda v: F.substring(F.hex(v.bitwiseAND(F.lit(kept)).bitwiseOR(F.lit(kept + 1))), 2, BITS // 4)
    every = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    return step.withColumn(out, F.array_join(F.transform(every, lambda b: digits(value(b))), "")).drop("_grams", "_filled", "_numbers")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two fingerprinted texts."""
    width = BITS // 4
    same = F.size(
        F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: a.substr(i * width + 1, F.lit(width)) == b.substr(i * width + 1, F.lit(width)))
    )
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
