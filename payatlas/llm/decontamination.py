"""Finds and removes benchmark text in training documents with suffix arrays.

The corpus is cut into shards of a few megabytes of whole documents.  Each
task sorts the suffixes of its shard's words and looks up every suffix of the
benchmark by binary search, which gives all places of verbatim matches.  Words
that no benchmark item has end a suffix, so only stretches that can match at
all are sorted.

A window is ``WINDOW`` consecutive words of an item, or the whole item if it
is shorter.  A window that many items share is looked up once, so memory grows
with the words of the shard and of the benchmark, not with their product.
Windows that follow each other in a document and in one item are reported as
one match: from the left, each is the longest that any item has from there on.

The corpus is read once for each block of ``BLOCK_BYTES`` of distinct
benchmark text, and none of it is shuffled.

Null and empty texts have no words and no matches.  Items without words never
match; items without an id count as matches but are not listed.  Repeated
items are searched once and listed by distinct id.  Repeated documents are
each reported.  Only ``text`` decides; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import cut_lineage, documents, joined_ids, keep_rows, map_partitions, plain_words

WINDOW = 10
BLOCK_BYTES = 16_000_000
IDS_AT_ONCE = 1_000_000  # item ids that a task holds before it sends its rows on


class Tests(NamedTuple):
    """A block of benchmark items as word numbers, and its distinct windows."""
    numbers: dict[bytes, int]
    words: np.ndarray   # of all items, each ending in 0
    start: np.ndarray   # a place of each window in ``words``
    need: np.ndarray    # its length
    first: np.ndarray   # where its places start in ``places``, and an end
    places: np.ndarray  # ascending for each window
    items: np.ndarray   # where each item starts in ``words``
    ids: list[list]

    def places_of(self, window: int) -> np.ndarray:
        return self.places[self.first[window]:self.first[window + 1]]

    def item_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.items, places, side="right") - 1


class Match(NamedTuple):
    item_ids: list
    item_start: int
    start: int
    length: int


def _ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """Numbers for places, in the order of the ``depth`` words from there on."""
    rank, width = words, 1
    while width < depth:
        step = min(width, depth - width)
        following = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), rank.dtype)])
        rank = np.unique(rank * (following.max(initial=0) + 1) + following, return_inverse=True)[1]
        width += step
    return rank


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _tests(rows: list, window: int) -> Tests:
    numbers: dict[bytes, int] = {}
    ids: dict[tuple[int, ...], set] = {}
    for item_ids, text in rows:
        if words := plain_words((text or "").encode()):
            ids.setdefault(tuple(numbers.setdefault(w, len(numbers) + 1) for w in words), set()).update(item_ids)
    words = np.fromiter((w for text in ids for w in (*text, 0)), np.int64)
    sizes = np.fromiter(map(len, ids), np.int64)
    items = np.cumsum(sizes + 1) - sizes - 1
    whole = sizes < window  # such an item is its own window, which no other short item is
    places = _spread(items[~whole], sizes[~whole] - window + 1)
    window_of = np.unique(_ranks(words, window)[places], return_inverse=True)[1]
    places = np.concatenate([places[np.argsort(window_of, kind="stable")], items[whole]])
    counts = np.concatenate([np.bincount(window_of), np.ones(whole.sum(), np.int64)]).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    need = np.concatenate([np.full(len(counts) - whole.sum(), window), sizes[whole]])
    return Tests(numbers, words, places[first[:-1]], need, first, places, items, [sorted(x) for x in ids.values()])


def _bound(words, order, low, high, depth, wanted, after: bool) -> np.ndarray:
    """Binary search in each low:high for the first word not before ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = words[order[np.minimum(middle, len(order) - 1)] + depth]
        before = found <= wanted if after else found < wanted
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def _hits(texts: list[list[bytes]], tests: Tests) -> np.ndarray:
    """Text, window length, place in the text and window of each match, in this order."""
    none = np.empty((0, 4), np.int64)
    if not len(tests.need):
        return none
    number = tests.numbers.get
    words = np.fromiter((number(w, 0) for text in texts for w in (*text, b"")), np.int64)
    depth = int(tests.need.max())
    # Keep stretches of known words that are long enough, each ending in 0.
    ends = np.flatnonzero(words == 0)
    starts = np.concatenate([[0], ends[:-1] + 1])
    keep = ends - starts >= tests.need.min()
    places = _spread(starts[keep], (ends - starts + 1)[keep])
    if not len(places):
        return none
    shard = np.concatenate([words[places], np.zeros(depth, np.int64)])
    order = np.argsort(_ranks(shard[:len(places)], depth), kind="stable")

    live = np.arange(len(tests.need))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    found = []
    for at in range(depth):
        wanted = tests.words[tests.start[live] + at]
        low, high = (_bound(shard, order, low, high, at, wanted, after) for after in (False, True))
        done = (low < high) & (tests.need[live] == at + 1)
        sizes = (high - low)[done]
        found.append((np.repeat(live[done], sizes), places[order[_spread(low[done], sizes)]]))
        more = (low < high) & ~done
        live, low, high = live[more], low[more], high[more]
    window, place = map(np.concatenate, zip(*found))
    first_word = np.cumsum([0] + [len(text) + 1 for text in texts])
    text = np.searchsorted(first_word, place, side="right") - 1
    hits = np.stack([text, tests.need[window], place - first_word[text], window], axis=1)
    return hits[np.lexsort(hits.T[2::-1])]


def _longest(hits: np.ndarray, tests: Tests) -> Iterator[Match]:
    """Joins the windows of one text that follow each other in an item too."""
    begin = last = length = 0
    places = np.empty(0, np.int64)  # where items have the last window of the match

    def match() -> Match:
        item = int(tests.item_at(places[:1])[0])
        at = int(places[0] - tests.items[item])
        return Match(tests.ids[item], at - (last - begin), begin, last - begin + length)

    for need, start, window in hits[:, 1:].tolist():
        own = tests.places_of(window)
        if len(places) and (need, start) == (length, last + 1):
            near = own[np.minimum(np.searchsorted(own, places + 1), len(own) - 1)]
            following = near[near == places + 1]
        else:
            following = places[:0]
        if not len(following):
            if len(places):
                yield match()
            begin, following = start, own
        places, last, length = following, start, need
    if len(places):
        yield match()


def _covered(spans: list[tuple[int, int]]) -> int:
    """Words inside any of the spans (start, length)."""
    total = done = 0
    for start, length in sorted(spans):
        total += max(0, start + length - max(start, done))
        done = max(done, start + length)
    return total


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Broadcast]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, ready for the tasks."""
    rows = cut_lineage(benchmark.groupBy("text").agg(F.collect_set("item_id").alias("item_ids")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        own = rows.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_ids", "text")
        yield benchmark.sparkSession.sparkContext.broadcast(_tests(own.collect(), window))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside matches, items with a window in it, and the longest matches.

    A match names the first item that has it, by all ids of that item.
    """
    ids = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    matched = f"array<struct<item_ids: {ids}, item_start: int, start: int, length: int>>"
    found = docs.select("doc_id", "text", F.lit(None).cast(ids).alias("item_ids"),
                        F.lit(None).cast(matched).alias("matches"))

    def search(tests: Broadcast):
        def run(slices):
            for doc_ids, texts, item_ids, matches in slices:
                split, block = [plain_words(t) for t in texts], tests.value
                found = _hits(split, block)
                hits = np.split(found, np.searchsorted(found[:, 0], np.arange(1, len(split))))
                rows, held = [], 0
                for i, (doc_id, text, words) in enumerate(zip(doc_ids, texts, split)):
                    items, own = set(item_ids[i] or ()), list(matches[i] or ())
                    if len(hits[i]):
                        places = np.concatenate([block.places_of(w) for w in np.unique(hits[i][:, 3])])
                        items.update(x for item in np.unique(block.item_at(places)) for x in block.ids[item])
                        own += [m._asdict() for m in _longest(hits[i], block)]
                    n_hit = _covered([(m["start"], m["length"]) for m in own])
                    rows.append((doc_id, text, len(words), n_hit, list(items), own))
                    held += len(items) + len(own)
                    if held > IDS_AT_ONCE:
                        yield rows
                        rows, held = [], 0
                yield rows
        return run

    for i, tests in enumerate(_blocks(benchmark, window)):
        found = cut_lineage(found) if i else found
        found = map_partitions(found.select("doc_id", "text", "item_ids", "matches"), search(tests),
                               f"doc_id long, text string, n_words long, n_hit long, item_ids {ids}, matches {matched}")
    return found.drop("text")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark match, unchanged."""

    def clean(tests: Broadcast):
        def test(texts):
            leaked = set(_hits([plain_words(t) for t in texts], tests.value)[:, 0].tolist())
            return [i not in leaked for i in range(len(texts))]
        return test

    for i, tests in enumerate(_blocks(benchmark, window)):
        docs = keep_rows(cut_lineage(docs) if i else docs, "text", clean(tests))
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_ids(F.col("item_ids")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"))
