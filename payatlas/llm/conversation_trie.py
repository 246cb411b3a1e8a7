"""A prefix trie of conversations, for sharing the work on common beginnings.

1. *Collapse.* Every conversation becomes the chain of digests of its prefixes.
   Identical conversations are grouped into one weighted sequence, with the list
   of conversations that end there.
2. *Leaves.* An anti-join drops sequences that are a proper prefix of another.
3. *Aggregate.* Sequences are opened into weighted prefixes, and each distinct
   prefix is a node.  What a node shares is added up over its subtree without
   walking the tree: the sequence of a node's smallest conversation owns it, the
   nodes that a sequence owns are the end of its path, so a running sum along each
   path counts every node once for each of its ancestors.

Texts are digested where they are read, so only digests are shuffled.  Copies and
common beginnings are combined before each shuffle.  A digest is 16 bytes of
SHA-256 for a turn and of BLAKE2b for a prefix.

A null role or text is empty.  Turns are ordered by ``turn``, null first, equal ones
by their digest.  Turns without a conv_id belong to no conversation and are left
out.  Without conversations there is no node.  Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payatlas.llm.common import cut_lineage, map_partitions, map_rows

ROOT = bytes(16)

# Conversation ids joined into one piece of text before a sequence's ids are hashed.
IDS_PER_PIECE = 4096


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, ending, prefixes, chars`` of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    marked = turns.select("conv_id", F.struct(
        "turn", F.unhex(F.substring(F.sha2(said, 256), 1, 32)).alias("mark"), F.length(text).alias("chars")).alias("t"))
    silent = conversations.select("conv_id", F.lit(None).cast(marked.schema["t"].dataType).alias("t"))
    ordered = (marked.unionByName(silent).filter("conv_id IS NOT NULL").groupBy("conv_id")
               .agg(F.array_sort(F.collect_list("t")).alias("t"))
               .select("conv_id", "t.mark", "t.chars"))

    def chain(ids, marks, chars):
        for conv_id, sequence, lengths in zip(ids, marks, chars):
            prefixes = [ROOT]
            for mark in sequence:
                prefixes.append(hashlib.blake2b(prefixes[-1] + mark, digest_size=16).digest())
            yield conv_id, prefixes[-1], prefixes, [0, *lengths]

    return map_rows(ordered, chain, "conv_id long, ending binary, prefixes array<binary>, chars array<int>")


def _digests_of_ends(sequences: DataFrame) -> DataFrame:
    """``ending, ends_sha256``: the hash of the ids that end there, in order.

    Ids are joined in pieces of a bounded id range, then each sequence's pieces
    pass through one hash in order, however many there are.
    """
    pieces = (sequences.groupBy("ending", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(slices: Iterator[list[list]]) -> Iterable[list[tuple]]:
        current, state = None, None
        for endings, ids in slices:
            done = []
            for ending, piece in zip(endings, ids):
                if ending == current:
                    state.update(b"," + piece)
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = ending, hashlib.sha256(piece)
            yield done
        if state:
            yield [(current, state.hexdigest())]

    ordered = pieces.repartition("ending").sortWithinPartitions("ending", "piece").select("ending", "ids")
    return map_partitions(ordered, digest, "ending binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie's nodes, from rows of ``conv_id, turn, role, text``.

    ``conversations`` lists every ``conv_id``, those without turns included.  Returns
    per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, the
    counts ``n_convs`` (members), ``n_children`` and ``n_leaves`` (below it or itself),
    ``saved_tokens`` (characters that its subtree need not process again) and
    ``ends_sha256`` of the conversations that end there.
    """
    every = cut_lineage(_sequences(turns, conversations))
    sequences = (every.groupBy("ending").agg(F.count("*").alias("weight"),
                                             F.min(F.struct("conv_id", "prefixes", "chars")).alias("s"))
                 .select("ending", "weight", "s.*"))
    steps = cut_lineage(sequences.select(
        "ending", "weight", "conv_id", (F.size("prefixes") - 1).alias("length"),
        F.inline(F.transform("prefixes", lambda p, at: F.struct(
            at.alias("depth"), p.alias("node"), F.col("chars")[at].alias("chars"))))))

    inner = steps.filter("depth < length").select(F.col("node").alias("ending")).distinct()
    ends = steps.filter("depth = length")
    leaves = ends.join(inner, "ending", "left_anti").select("ending", F.lit(1).alias("leaf"))
    marked = leaves.join(_digests_of_ends(every.select("ending", "conv_id")), "ending", "right")

    # Checkpointed, so that Spark may split the join where one beginning is very common.
    nodes = cut_lineage(steps.groupBy("node").agg(F.sum("weight").alias("n_convs"), F.min("conv_id").alias("owner")))
    path = Window.partitionBy("ending").orderBy("depth")
    below = Window.partitionBy("ending").orderBy(F.desc("depth"))
    owned = F.col("owner") == F.col("conv_id")
    shared = F.when(owned, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    counted = (steps.join(nodes, "node").join(marked, "ending")
               .select("node", "depth", "owner", "n_convs", F.lag("owner").over(path).alias("parent"),
                       F.lead(owned.cast("long"), 1, 0).over(path).alias("child"),
                       F.sum(shared).over(below).alias("saved"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
                       F.when(F.col("depth") == F.col("length"), F.col("ends_sha256")).alias("ends")))
    return (counted.groupBy("node").agg(
        F.min("owner").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
        F.min("parent").alias("parent_conv_id"), F.min("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.coalesce(F.max("ends"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")).drop("node"))
