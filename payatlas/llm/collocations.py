"""Phrases whose words occur together more often than apart, per language.

1. *Fingerprint.* In every block of text, prefix polynomials over the words' hashes
   give a Rabin-Karp fingerprint of every run of words.  Each distinct fingerprint
   keeps a pointer to its first occurrence.
2. *Sieve.* The fingerprints of word pairs are counted over the whole corpus.  Those
   of frequent pairs are marked in a bit map of fixed size, which every task gets.
   A phrase can only be frequent if all its pairs are, so most long phrases need no
   shuffle.  The bit map may let rare phrases pass, never hold frequent ones back.
3. *Verify and materialise.* Occurrences that share a fingerprint are compared word by
   word with the one pointed to, and collisions counted apart.  Only phrases that
   passed the sieve are read from the text and counted exactly.
4. *Score.* A phrase is as strong as its weakest cut: twice its count over the counts
   of both parts, in millionths.  Fragments that mostly occur inside one longer
   phrase are dropped.

With more frequent pairs than the bit map can tell apart, more phrases are shuffled;
results stay exact.

Words are lower-cased in A-Z and split at spaces and tabs; phrases don't cross
punctuation or line ends.  A null language is ``und``, a null text is empty.  Repeated
rows count each time.  Texts of any length are read in blocks.  A table without words has
no phrases.  Only ``lang`` and ``text`` are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payatlas.llm.common import cut_lineage, documents, map_columns

LONGEST = 4
LEAST_COUNT = 30
MOSTLY_INSIDE_PERCENT = 80
PER_LANGUAGE = 2000

# The sieve has 2 ** SIEVE_BITS bits: 32 MB, whatever the size of the corpus.
SIEVE_BITS = 28
BITS_PER_ROW = 32768  # of Spark's bitmap functions

BLOCK_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

# Every end of a piece becomes a full stop, which no word holds.
STOP = b"."
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
BLANK = re.compile(rb"[ \t.]")


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[bytes], int]]:
    """The words and stops of the texts in blocks, and how many words of a block are
    repeated from the one before it."""
    data = (b" " + STOP + b" ").join(texts).translate(LOWER)
    carried, at = [], 0
    while at < len(data):
        end = BLANK.search(data, at + BLOCK_BYTES) if at + BLOCK_BYTES < len(data) else None
        stop = end.end() if end else len(data)
        words = carried + data[at:stop].replace(STOP, b" . ").split()
        yield words, len(carried)
        carried, at = words[-(LONGEST - 1):], stop


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Block:
    """The words of a block of text in one language, and fingerprints of their runs."""

    def __init__(self, words: list[bytes], repeated: int, language: str):
        numbers: dict[bytes, int] = {}
        self.ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
        self.words, self.repeated = list(numbers), repeated
        self.is_word = self.ids != numbers.get(STOP, -1)
        seed = xxhash.xxh32_intdigest(language)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers))
        with np.errstate(over="ignore"):
            self.prefix = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(hashes[self.ids] * _powers(BASE, len(words)), out=self.prefix[1:])
            self.shift = _powers(INVERSE, len(words))

    def starts(self, length: int) -> np.ndarray:
        """Where runs of ``length`` words start, without those counted before."""
        places = len(self.ids) - length + 1
        if places <= 0:
            return np.zeros(0, np.int64)
        whole = self.is_word[:places].copy()
        for k in range(1, length):
            whole &= self.is_word[k:k + places]
        whole[:max(0, self.repeated - length + 1)] = False
        return np.flatnonzero(whole)

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            found = (self.prefix[starts + length] - self.prefix[starts]) * self.shift[starts]
            found ^= found >> np.uint64(31)
            return found * np.uint64(BASE)

    def phrases(self, starts: np.ndarray, length: int) -> tuple[list[bytes], np.ndarray]:
        """The distinct phrases of ``length`` words at these places, and their counts."""
        _, first, group, counts = np.unique(
            self.fingerprints(starts, length), return_index=True, return_inverse=True, return_counts=True)
        pointers, differs = starts[first], np.zeros(len(starts), bool)
        for k in range(length):
            differs |= self.ids[starts + k] != self.ids[pointers[group] + k]
        texts = [b" ".join([self.words[i] for i in run]) for run in
                 zip(*(self.ids[pointers + k].tolist() for k in range(length)))]
        if differs.any():
            counts = counts - np.bincount(group[differs], minlength=len(counts))
            more, more_counts = self.phrases(starts[differs], length)
            return texts + more, np.concatenate([counts, more_counts])
        return texts, counts


def _by_language(languages: list[bytes], texts: list[bytes | None]) -> Iterator[tuple[str, Block]]:
    grouped: dict[bytes, list[bytes]] = {}
    for language, text in zip(languages, texts):
        grouped.setdefault(language, []).append(text or b"")
    for language, group in grouped.items():
        for words, repeated in _blocks(group):
            yield language.decode(), Block(words, repeated, language.decode())


def _sieve_places(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bit map of the fingerprints of word pairs that occur ``least`` times."""
    def count(languages, texts):
        for _, block in _by_language(languages, texts):
            found, counts = np.unique(block.fingerprints(block.starts(2), 2), return_counts=True)
            yield found.view(np.int64), counts

    frequent = (map_columns(docs, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                .filter(F.col("n") >= least))
    place = F.shiftrightunsigned("pair", 64 - SIEVE_BITS) + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    sieve = np.zeros((2**SIEVE_BITS // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for row in rows:
        sieve[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return sieve.reshape(-1)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, words, f`` of every phrase of up to ``LONGEST`` words that
    occurs ``least`` times, and of each language's empty phrase, which counts all words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sieve = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))

    def materialise(languages, texts):
        marked = sieve.value
        for language, block in _by_language(languages, texts):
            starts = block.starts(1)
            phrases, counts = block.phrases(starts, 1)
            yield [language] * len(phrases), phrases, [1] * len(phrases), counts
            yield [language], [b""], [0], [len(starts)]
            pairs = np.zeros(len(block.ids) + LONGEST, bool)
            at = np.flatnonzero(block.is_word[:-1] & block.is_word[1:])
            places = _sieve_places(block.fingerprints(at, 2))
            pairs[at] = (marked[places >> 3] >> (places & 7).astype(np.uint8)) & 1
            for length in range(2, LONGEST + 1):
                starts = block.starts(length)
                for k in range(length - 1):
                    starts = starts[pairs[starts + k]]
                phrases, counts = block.phrases(starts, length)
                yield [language] * len(phrases), phrases, [length] * len(phrases), counts

    return (map_columns(docs, materialise, "lang string, phrase string, words int, f long")
            .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
            .filter((F.col("f") >= least) | (F.col("words") == 0)))


def _part(first: int, last: int):
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def strongest_phrases(docs: DataFrame, least: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """Each language's best phrases: ``lang, rank, phrase, a, l, r, n, score``."""
    counted = cut_lineage(phrase_counts(docs, least))
    candidates = counted.filter("words >= 2").withColumnRenamed("f", "a")

    cuts = [candidates.filter(F.col("words") == length).select(
        "lang", "phrase", "a", F.lit(k).alias("k"), _part(1, k).alias("left"), _part(k + 1, length).alias("right"))
        for length in range(2, LONGEST + 1) for k in range(1, length)]
    inside = [candidates.filter(F.col("words") == longer).select(
        "lang", F.col("a").alias("longer"), _part(first, first + length - 1).alias("phrase"))
        for longer in range(3, LONGEST + 1) for length in range(2, longer) for first in range(1, longer - length + 2)]

    def union(frames: list[DataFrame]) -> DataFrame:
        return frames[0] if len(frames) == 1 else frames[0].unionByName(union(frames[1:]))

    left = counted.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    # Decimals: at scale, the products pass 64 bits.
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV CAST(l + r AS DECIMAL(20, 0)) AS BIGINT)")
    scored = (union(cuts).join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    containing = union(inside).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    fragment = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {MOSTLY_INSIDE_PERCENT} * CAST(a AS DECIMAL(20, 0))")
    kept = (scored.join(containing, ["lang", "phrase"], "left")
            .filter(~F.coalesce(fragment, F.lit(False))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)
    words = counted.filter("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"),
                                           "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return strongest_phrases(documents(spark, folder))
