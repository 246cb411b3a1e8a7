"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized once into pieces of at most ``capacity`` tokens.  How
pieces share sequences depends on their lengths alone, and there are at most
``capacity`` different lengths.  So the plan is made from the counts of each
length, whatever the corpus size:

* Pieces above a third of the capacity fit at most twice into a sequence.
  From the longest down, each is matched with the longest partner that fits.
* Shorter pieces go, from the longest down, into the smallest gap that holds
  them, and open new sequences only when no gap does.

The plan says where the first, second, ... piece of each length goes; pieces
are numbered within their length and look up their place.

Null and empty texts consist of the end token alone.  Repeated rows and
repeated doc_ids are packed like any others.  Only ``doc_id`` and ``text``
are read.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from payatlas.llm.common import cut_lineage, documents, map_rows, number_within

CAPACITY = 2048
END = 0
TOKENIZER = "byte_bpe_50k.json"
# Latin, Greek and Cyrillic letters and general punctuation.
COMMON = re.compile(r"[\u0000-\u052F\u2000-\u206F]*")
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = count(0x100)
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


@lru_cache(maxsize=1)
def _encoder(path: str) -> Callable[[str], np.ndarray]:
    """Text to token ids of a byte-level BPE file.

    ``tiktoken`` gives the same ids several times faster.  Rare scripts go to
    ``tokenizers`` itself, as the libraries' tables of letters may differ, and so do
    texts with runs of spaces that are too long for ``tiktoken``.
    """
    exact = Tokenizer.from_file(path)
    letters, special = _byte_letters(), {t.content: i for i, t in exact.get_added_tokens_decoder().items()}
    ranks = {bytes(letters[c] for c in token): i
             for token, i in exact.get_vocab(with_added_tokens=False).items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if COMMON.fullmatch(text):
            with suppress(ValueError):
                return fast.encode_to_numpy(text, allowed_special="all")
        return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token ids in pieces; of a long one the first is shorter."""

    def pieces(doc_ids, texts):
        encode = _encoder(tokenizer)
        for doc_id, text in zip(doc_ids, texts):
            ids = np.append(encode((text or b"").decode()), END).astype("<u4")
            stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            start = 0
            for piece, stop in enumerate(stops):
                yield doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())
                start = stop

    return map_rows(docs.select("doc_id", "text"), pieces,
                    "doc_id long, piece int, start long, length long, ids_crc32 long")


class Run(NamedTuple):
    """A number of sequences that hold pieces of the same lengths."""
    sequences: int
    lengths: tuple[int, ...]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Sequences for so many pieces of each length, as few as it can."""
    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    gaps: dict[int, list[Run]] = defaultdict(list)
    open_gaps: list[int] = []

    def put(run: Run) -> None:
        gap = capacity - sum(run.lengths)
        if run.sequences:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append(run)

    while large:
        longest = large.pop()
        while number := left[longest]:
            fits = [n for n in large[:bisect_left(large, capacity - longest + 1)] if left[n]][-1:]
            if 2 * longest <= capacity and number > 1:
                put(Run(number // 2, (longest, longest)))
                left[longest] = number % 2
            elif fits:
                pairs = min(number, left[fits[0]])
                put(Run(pairs, (longest, fits[0])))
                left[longest] -= pairs
                left[fits[0]] -= pairs
            else:
                put(Run(number, (longest,)))
                left[longest] = 0

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while number := left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                each = min(capacity // length, number)
                put(Run(number // each, (length,) * each))
                left[length] = number % each
                continue
            gap = open_gaps[at]
            run = gaps[gap].pop()
            if not gaps[gap]:
                del open_gaps[at]
            used = min(run.sequences, number)
            put(Run(run.sequences - used, run.lengths))
            put(Run(used, (*run.lengths, length)))
            left[length] -= used
    return [run for runs in gaps.values() for run in runs]


def _places(runs: list[Run]) -> np.ndarray:
    """(length, number of its first piece, sequence, offset) for each run's pieces."""
    places, numbered, sequence = [], defaultdict(int), 0
    for run in runs:
        offset = 0
        for length in run.lengths:
            places.append((length, numbered[length], sequence, offset))
            numbered[length] += run.sequences
            offset += length
        sequence += run.sequences
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence and offset where each one goes."""
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = places.value.T
        keys = (length << 48) + first
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + number - first[at]), pa.array(offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number").select(*pieces.columns, "number")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(look_up, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes.

    ``tokenizer`` is a byte-level BPE file; without it, that in the folder
    which the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(token_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(documents(spark, folder))
