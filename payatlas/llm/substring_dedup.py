"""Removal of long passages that repeat across documents: seed and extend.

1. *Seed.* Every document is winnowed: of each ``length`` consecutive words,
   the run of ``SEED_WORDS`` words with the smallest hash is an anchor.  Two
   documents that share ``length`` words share their anchor too, so joining
   documents on anchors misses no repeat.
2. *Extend.* Around anchors held by several documents, every passage of
   ``length`` words that the anchor stands for is compared, to its left and
   right ends, with the earliest document holding the same passage.
3. *Keep.* Overlapping repeats are merged into maximal ones, and their words
   are removed from the later document.  The earliest copy stays whole.

The work is linear in the text: a passage held by thousands of documents is
compared with its earliest holder, never pair by pair.  Passages are compared
by 64-bit hashes of their words.

Null and empty texts have no words.  Rows without a doc_id neither lose words
nor cause others to.  Of rows that repeat a doc_id none is earlier, so they
leave each other alone.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import documents, map_rows

LENGTH = 50
SEED_WORDS = 16
BASE = np.uint64(0x9E3779B97F4A7C15)


def _run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key of every ``length`` consecutive words."""
    done, keys, width, scale = 0, np.zeros(len(words) - length + 1, np.uint64), 1, BASE
    power, doubled = np.uint64(1), words
    with np.errstate(over="ignore"):
        while width <= length:
            if length & width:
                keys += doubled[done:done + len(keys)] * power
                power *= scale
                done += width
            doubled = doubled[:-width] + doubled[width:] * scale if len(doubled) > width else doubled[:0]
            scale *= scale
            width *= 2
        keys ^= keys >> np.uint64(32)
        keys *= BASE
    return keys ^ (keys >> np.uint64(29))


def _winnow(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the text's words, of its seeds, and each passage's anchor."""
    split = text.split()
    words = np.fromiter(map(xxhash.xxh64_intdigest, split), np.uint64, len(split))
    if len(words) < length:
        return words, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = min(SEED_WORDS, length)
    seeds = _run_keys(words, size)
    choices = np.lib.stride_tricks.sliding_window_view(seeds, length - size + 1)
    return words, seeds, np.arange(len(choices)) + choices.argmin(axis=1)


def _merged(starts: list[int], length: int) -> list[tuple[int, int]]:
    """Maximal spans covered by passages that start at these places."""
    spans: list[tuple[int, int]] = []
    for at in sorted(starts):
        if spans and at <= spans[-1][1]:
            spans[-1] = (spans[-1][0], at + length)
        else:
            spans.append((at, at + length))
    return spans


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document, the starts of passages that an earlier document has."""
    docs = docs.select("doc_id", "text")

    def seed(ids, texts):
        for doc_id, text in zip(ids, texts):
            _, seeds, anchors = _winnow(text, length)
            for at in np.unique(anchors):
                yield doc_id, int(at), int(seeds[at].astype(np.int64))

    def extend(ids, texts, shared):
        for doc_id, text, places in zip(ids, texts, shared):
            if not places:
                continue
            words, seeds, anchors = _winnow(text, length)
            keys = _run_keys(words, length).view(np.int64)
            for at in np.flatnonzero(np.isin(anchors, places)):
                yield doc_id, int(at), int(keys[at])

    seeds = map_rows(docs.filter("doc_id IS NOT NULL AND text IS NOT NULL"), seed, "doc_id long, at int, seed long")
    shared = (seeds.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("seed"))
    anchored = seeds.join(shared, "seed").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    # A left join, like that of remove_repeats: Spark shuffles the texts once for both.
    passages = map_rows(docs.join(anchored, "doc_id", "left"), extend, "doc_id long, at int, passage long")
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("first"))
    return (passages.join(first, "passage").filter("doc_id > first")
            .groupBy("doc_id").agg(F.collect_list("at").alias("repeats")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's remaining words, and the spans of words it loses."""

    def cut(ids, texts, repeats):
        for doc_id, text, starts in zip(ids, texts, repeats):
            words, spans, kept, end = (text or b"").split(), _merged(starts or [], length), [], 0
            for start, stop in spans:
                kept += words[end:start]
                end = stop
            yield doc_id, len(words), b" ".join(kept + words[end:]).decode(), [
                {"start": a, "stop": b} for a, b in spans]

    found = docs.select("doc_id", "text").join(find_repeats(docs, length), "doc_id", "left")
    return map_rows(found, cut, "doc_id long, n_words long, text string, "
                                "removed array<struct<start: int, stop: int>>")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    left = remove_repeats(documents(spark, folder))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return left.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
