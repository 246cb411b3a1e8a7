"""Removal of lines that documents share, by pairwise alignment.

1. *Pair up.* Lines are compared by hash.  A short line is common by chance,
   so its hash covers the words before it as well, ``CONTEXT_WORDS`` at
   least.  Every hash is then rare enough to show that two documents overlap.
   Each document is paired with the earliest holder of each line it shares.
   Where it has a line several times, the second copy is paired with the
   earliest document that has two, the third with the earliest that has three,
   and so on.
2. *Align.* For every pair, patience diff matches the lines that occur once in
   both documents, keeps their longest common order, and goes on between them.
   Held copies left over are then matched with any other copy of the same line
   that fits the order.
3. *Delete.* Aligned lines are deleted from the later document.

The earliest copy of a line always stays.  A line in thousands of documents
makes one pair for each of them, not one for every two, and only shared lines
enter an alignment, so the work is linear in the text.

Null and empty texts have no lines.  Lines without words belong to no pair and
stay.  Rows without a doc_id neither lose lines nor cause others to; rows that
repeat a doc_id lose the same lines.  Other columns pass through.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import documents, map_rows

CONTEXT_WORDS = 5


def line_keys(text: bytes) -> dict[int, int]:
    """A signed 64-bit hash for each line with words, by its place."""
    lines = [(place, line.split()) for place, line in enumerate(text.split(b"\n"))]
    lines = [(place, words) for place, words in lines if words]
    keys = {}
    for i, (place, words) in enumerate(lines):
        before, context = i, list(words)
        while before and len(context) < CONTEXT_WORDS:
            before -= 1
            context = lines[before][1] + context
        after = i
        while len(context) < CONTEXT_WORDS and after + 1 < len(lines):
            after += 1
            context += lines[after][1]
        # The line's own extent tells apart lines that share their context.
        hashed = xxhash.xxh64_intdigest(b"%d %d " % (len(words), after - i) + b" ".join(context))
        keys[place] = hashed - (1 << 64 if hashed >> 63 else 0)
    return keys


def _longest_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first, that ascends in both."""
    tails: list[int] = []
    last: list[int] = []
    before: list[int | None] = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before.append(last[at - 1] if at else None)
        tails[at:at + 1], last[at:at + 1] = [b], [i]
    chain, i = [], last[-1] if last else None
    while i is not None:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def patience(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Aligned places of two sequences of line keys."""
    aligned, todo = [], [(0, len(left), 0, len(right))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and left[a] == right[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        ours, theirs = Counter(left[a:b]), Counter(right[c:d])
        there = {key: i for i, key in enumerate(right[c:d], c) if theirs[key] == 1}
        once = [(i, there[key]) for i, key in enumerate(left[a:b], a) if ours[key] == 1 and key in there]
        for i, j in _longest_order(once):
            aligned.append((i, j))
            todo.append((a, i, c, j))
            a, c = i + 1, j + 1
        if once:
            todo.append((a, b, c, d))
    return aligned


def align_places(ours: set[tuple], theirs: set[tuple]) -> dict[int, int]:
    """Aligned places of two sets of lines, each a place and a key."""
    own, other = sorted(ours, key=itemgetter(0)), sorted(theirs, key=itemgetter(0))
    return {own[i][0]: other[j][0] for i, j in patience([key for _, key in own], [key for _, key in other])}


def shared_lines(docs: DataFrame) -> DataFrame:
    """Per document that loses lines: a flag for each line, true where it does."""

    def lines(doc_ids, texts):
        for doc_id, text in zip(doc_ids, texts):
            copies = Counter()
            for place, key in line_keys(text).items():
                copies[key] += 1
                yield doc_id, key, copies[key], place

    def align(doc_ids, pairs):
        for doc_id, shared in zip(doc_ids, pairs):
            copies, ours, theirs = defaultdict(set), defaultdict(set), defaultdict(set)
            for x in shared:
                copies[x["line"]].add(x["place"])
                if x["holder"] != doc_id:
                    ours[x["holder"]].add((x["place"], x["line"]))
                    theirs[x["holder"]].add((x["held"], x["line"]))
            aligned = {holder: align_places(own, theirs[holder]) for holder, own in ours.items()}
            lost = {place for found in aligned.values() for place in found}
            for holder, found in aligned.items():
                used = set(found.values())
                left = {(place, line) for place, line in theirs[holder] if place not in used}
                free = {(place, line) for line in {line for _, line in left} for place in copies[line] - lost}
                if free:
                    own = free | {(place, ("aligned", held)) for place, held in found.items()}
                    lost |= align_places(own, left | {(held, ("aligned", held)) for held in used}).keys()
            if lost:
                yield doc_id, [place in lost for place in range(max(lost) + 1)]

    held = map_rows(docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL"),
                    lines, "doc_id long, line long, copy int, place int")
    first = (held.groupBy("line", "copy").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                              F.max("doc_id").alias("last"))
             .filter("first.doc_id < last OR copy > 1").select("line", "copy", "first"))
    pairs = (held.join(first, ["line", "copy"]).filter("doc_id > first.doc_id OR copy > 1").groupBy("doc_id")
             .agg(F.collect_list(F.struct("line", "place", F.col("first.doc_id").alias("holder"),
                                          F.col("first.place").alias("held"))).alias("pairs")))
    return map_rows(pairs, align, "doc_id long, lost array<boolean>")


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as column ``row``, its remaining text and line counts."""
    lost = shared_lines(docs).select(F.col("doc_id").alias("id"), "lost")
    rows = docs.select(F.struct("*").alias("row")).join(lost, F.col("row.doc_id") == F.col("id"), "left")
    stays = lambda line, i: ~F.coalesce(F.get("lost", i), F.lit(False))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), stays), "\n")
    return rows.select(
        "row", F.when(F.col("lost").isNull(), F.col("row.text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(F.split("row.text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("lost", lambda x: x)), F.lit(0)).cast("long").alias("n_removed"))


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without shared lines, and without documents left with no word."""
    left = remove_shared_lines(docs).filter(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)
                                    ).otherwise(F.col("row.n_chars"))
    return left.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines of earlier ones are gone."""
    return remove_shared_lines(documents(spark, folder)).select("row.doc_id", "n_lines", "n_removed", "text")
