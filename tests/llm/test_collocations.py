"""Collocations, against counting every phrase one by one."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from payatlas.llm import collocations


def counted(rows):
    """The scored phrases of each language, by definition."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
        for piece in re.split(rb"[.,;:!?\n-\r]", lower):
            words = re.findall(rb"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(
                tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:50], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = ["New", "York", "city", "of", "the", "über", "日本", "a b", "x-y", "-"]
    made = [(pick.choice(["en", "de", None]), "".join(
        pick.choice(words) + pick.choice(["  ", " ", " ", "\t", ", ", ".\r\n"]) for _ in range(pick.randint(0, 90))))
        for _ in range(600)]
    return [*made, ("en", "new york city, " * 900), ("fr", None), (None, ""), ("de", "so " * 3_000), ("en", "z" * 9_000)]


@pytest.mark.parametrize("block", [4_000_000, 500])
def test_phrases_match_a_plain_count(spark, rows, block, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, words int").repartition(3)
    found = [tuple(r) for r in collocations.strongest_phrases(docs, per_language=50).collect()]
    assert sorted(found) == sorted(counted(rows)) and len(found) > 20
    assert collocations.strongest_phrases(docs.limit(0)).count() == 0


def test_equal_fingerprints_of_different_phrases_are_told_apart(monkeypatch):
    monkeypatch.setattr(collocations.Block, "fingerprints", lambda self, starts, n: np.zeros(len(starts), np.uint64))
    block = collocations.Block(b"a b a c a b".split(), 0, "en")
    phrases, counts = block.phrases(block.starts(2), 2)
    assert dict(zip(phrases, counts.tolist())) == {b"a b": 2, b"b a": 1, b"a c": 1, b"c a": 1}
