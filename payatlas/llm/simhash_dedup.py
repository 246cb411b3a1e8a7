"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

Each text becomes a 64-bit fingerprint, the bitwise majority of its word
shingles' hashes.  Fingerprints that differ in at most ``DISTANCE`` bits are
linked, and everything reachable over links forms one group.

Cut into one segment more than ``DISTANCE``, two linked fingerprints agree on
a segment at least.  Spark therefore brings together the distinct
fingerprints that share a segment: the roots of a forest.  Below each root the
fingerprints are sorted by Gray rank, and runs of them hang from nodes that
hold the bits their members share.  A search adds up the differing bits on
its way down and drops a whole node once they exceed ``DISTANCE``.  A node
whose members already belong to the searching fingerprint's group is skipped,
so a dense cluster costs no quadratic time.  Links leave a task as a star
around the smallest fingerprint of each local group, and the stars are joined
into groups by alternating star steps over the whole corpus.

Equal fingerprints, those of texts without words included, enter the index
once.  Null texts count as empty.  Rows without a doc_id link others and join their
group but never name it; a group of such rows alone has a null name.  Rows that
repeat a doc_id are grouped each by its own text.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import cut_lineage, documents, map_rows

SHINGLE = 4
DISTANCE = 4
SEED = 42
FAN_OUT = 8
# Index entries and search steps that a task holds at once.
CHUNK = 50_000
STEPS = 1_000_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:count - 1].tolist()]
    stops = (ends[-count:] - 1).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)),
                         np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, CHUNK):
        part = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Fingerprints below their roots, sorted by Gray rank, under shared bits."""

    def __init__(self, roots: np.ndarray, prints: np.ndarray):
        self.order = np.lexsort((_gray_rank(prints), roots))
        roots, prints = roots[self.order], prints[self.order]
        self.prints = prints
        self.group = np.arange(len(prints))
        # Per level, leaves first: members' bounds, shared bits and which they are.
        first, stop = np.arange(len(prints)), np.arange(1, len(prints) + 1)
        pattern, shared = prints, np.full(len(prints), ~np.uint64(0))
        self.levels = [[first, stop, None, pattern, shared]]
        while len(np.unique(roots)) < len(roots):
            new = np.flatnonzero(np.concatenate([[True], roots[1:] != roots[:-1]]))
            place = np.arange(len(roots)) - np.repeat(new, np.diff([*new, len(roots)]))
            heads = np.flatnonzero(place % FAN_OUT == 0)
            size = np.diff([*heads, len(roots)])
            unlike = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[heads], size), heads)
            above = np.bitwise_and.reduceat(shared, heads) & ~unlike
            # A node keeps only the bits that its parent doesn't hold already.
            self.levels[-1][4] = shared & ~np.repeat(above, size)
            tails = heads + size
            first, stop, roots = first[heads], stop[tails - 1], roots[heads]
            pattern, shared = pattern[heads], above
            self.levels.append([first, stop, np.stack([heads, tails]), pattern, shared])

    def groups(self, distance: int) -> np.ndarray:
        """A group number for each fingerprint, in the order given."""
        top = len(self.levels) - 1
        first, stop = self.levels[top][:2]
        searching = np.arange(len(self.prints))
        stack = [(top, searching, np.repeat(np.arange(len(first)), stop - first),
                  np.zeros(len(searching), np.uint8))]
        while stack:
            level, who, node, differing = stack.pop()
            if len(who) > STEPS // FAN_OUT:
                half = len(who) // 2
                stack += [(level, who[s], node[s], differing[s]) for s in (slice(half, None), slice(half))]
                continue
            first, stop, children, pattern, bits = self.levels[level]
            differing = differing + np.bitwise_count((self.prints[who] ^ pattern[node]) & bits[node])
            # Those before the searching one have searched for it themselves.
            near = (differing <= distance) & (stop[node] > who + 1) & ~self._joined(level, who, node)
            who, node, differing = who[near], node[near], differing[near]
            if level == 0:
                self._link(who, node)
            elif len(who):
                low, high = children[:, node]
                size = high - low
                below = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                stack.append((level - 1, np.repeat(who, size), below, np.repeat(differing, size)))
        found = np.empty_like(self.group)
        found[self.order] = self.group
        return found

    def _joined(self, level: int, who: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Whether all of a node's members are in the searching one's group."""
        first = self.levels[level][0]
        low = np.minimum.reduceat(self.group, first)[node]
        return (low == self.group[who]) & (np.maximum.reduceat(self.group, first)[node] == low)

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        while (apart := self.group[a] != self.group[b]).any():
            a, b = a[apart], b[apart]
            low, high = np.sort([self.group[a], self.group[b]], axis=0)
            np.minimum.at(self.group, high, low)
            while (self.group[self.group] != self.group).any():
                self.group = self.group[self.group]


def _stars(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links (node, smaller node) among rows (root, print, node) sorted by root."""

    def stars(roots, prints, nodes):
        group = GrayIndex(roots, prints.view(np.uint64)).groups(distance)
        smallest = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, nodes)
        hub = smallest[group]
        return pa.RecordBatch.from_arrays([pa.array(nodes[hub < nodes]), pa.array(hub[hub < nodes])], ["u", "v"])

    held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate([a, b.to_numpy()]) for a, b in zip(held, batch.columns)]
        if len(held[0]) >= CHUNK:  # the last root may go on in the next batch
            end = np.searchsorted(held[0], held[0][-1])
            if end:
                yield stars(*(a[:end] for a in held))
                held = [a[end:] for a in held]
    if len(held[0]):
        yield stars(*held)


def connected(links: DataFrame) -> DataFrame:
    """For links (u, v): every u but the smallest of its component, with that."""

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links, state = cut_lineage(ordered.filter("u > v").distinct()), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links
        state = now
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        both = links.union(links.select("v", "u").toDF("u", "v"))
        large = (both.join(smallest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        hubs = smallest(large)
        small = (large.join(hubs, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(hubs.select("u", "m")))
        links = cut_lineage(small.distinct())


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Per document ``doc_id, print, component_id, group, text_key``.

    ``group`` is the smallest fingerprint of its group, and ``text_key`` tells texts of
    one doc_id apart.
    """

    def prints(doc_ids, texts, keys):
        return ((doc_id, fingerprint(text, shingle), key) for doc_id, text, key in zip(doc_ids, texts, keys))

    keyed = docs.select("doc_id", "text", _text_key().alias("text_key"))
    found = cut_lineage(map_rows(keyed, prints, "doc_id long, print long, text_key long"))
    nodes = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    segments = F.array(*(F.shiftrightunsigned("print", a).bitwiseAND((1 << b - a) - 1) * 64 + i
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))
    entries = (nodes.select(F.explode(segments).alias("root"), "print", F.col("print").alias("node"))
               .repartition("root").sortWithinPartitions("root"))
    groups = connected(entries.mapInArrow(lambda batches: _stars(batches, distance), "u long, v long"))
    grouped = (nodes.join(groups, F.col("print") == F.col("u"), "left")
               .select("print", "first", F.coalesce("v", "print").alias("group")))
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return (found.join(grouped.select("print", "group").join(names, "group"), "print")
            .select("doc_id", "print", "component_id", "group", "text_key"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document its fingerprint and the smallest doc_id of its group."""
    return _grouped(docs, shingle, distance).select("doc_id", "print", "component_id")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each group, unchanged: that of the smallest doc_id, null last."""
    def row(text_key: Column) -> Column:
        return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                        text_key.alias("text_key"))

    rows = _grouped(docs, shingle, distance).select("group", row(F.col("text_key")).alias("row"))
    first = rows.groupBy("group", "row").agg(F.count("*").alias("copies")).groupBy("group").agg(
        F.min(F.struct("row", "copies")).alias("first"))
    kept = cut_lineage(first.select(F.col("first.row").alias("_row"), F.col("first.copies").alias("_copies")))
    marked = docs.withColumn("_row", row(_text_key()))
    single = marked.join(kept.filter("_copies = 1"), "_row", "left_semi").select(docs.columns)
    repeated = kept.filter("_copies > 1")
    if repeated.isEmpty():
        return single
    return single.unionByName(marked.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
