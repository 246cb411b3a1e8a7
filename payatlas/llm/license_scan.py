"""Licence notices in documents, by templates with optional wording.

A template is a notice in template markup: ``<<opt>>...<</opt>>`` encloses
wording that may be missing, and ``<<var>>`` stands for any words, such as
names: as many as there are up to the next wording of the template, which must
follow before the paragraph ends or right after it.  Everything else is
mandatory and must match word for word.  Case and punctuation don't count.
Optional wording may hold further optional wording.  Of notices that start at
the same word only the longest count, so that a work under CC BY-NC isn't taken
for one under CC BY.

Each piece of wording is compiled into an automaton over words.  A document
runs only through automata of templates whose mandatory words it has, and only
from places where the piece can start.  Beside the templates, short phrases are
looked up as such.

Null and empty texts have no words and no labels, with score 0.  Repeated rows
are each scanned.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import documents, map_rows, plain_words
from payatlas.llm.license_texts import TEMPLATES

PARAGRAPH_END = re.compile(rb"\n[^0-9A-Za-z\x80-\xff]*\n")

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Automaton(NamedTuple):
    """States are places in the wording; the last one accepts."""
    words: list[bytes]              # what each state reads
    skips: list[list[int]]          # where a state may go without reading
    first: frozenset[bytes]
    mandatory: frozenset[bytes]

    def match(self, text: list[bytes], at: int) -> int:
        """Where the longest match from ``at`` ends, or ``at``."""
        states, end = self._reach({0}), at
        for place in range(at, len(text) + 1):
            if len(self.words) in states:
                end = place
            if place == len(text) or not states:
                break
            word = text[place]
            states = self._reach({s + 1 for s in states if s < len(self.words) and self.words[s] == word})
        return end

    def _reach(self, states: set[int]) -> set[int]:
        more = list(states)
        while more:
            new = set(self.skips[more.pop()]) - states
            states |= new
            more += new
        return states


class Template(NamedTuple):
    """Pieces of wording with a replaceable region between each two."""
    label: str
    parts: list[Automaton]
    mandatory: list[bytes]  # the longest first, as most texts lack it

    def notices(self, text: list[bytes], known: dict[bytes, list[int]],
                paragraphs: list[int]) -> Iterator[tuple[int, int]]:
        """Start and end of each notice; ``known`` has the places of words."""
        first, *others = [[(at, end) for at in sorted(at for word in part.first for at in known[word])
                           if (end := part.match(text, at)) > at] for part in self.parts]
        done = 0
        for start, end in first:
            if start < done:
                continue
            for matches in others:
                after = bisect_right(paragraphs, end)
                last = paragraphs[after] if after < len(paragraphs) else len(text)
                following = bisect_left(matches, (end,))
                if following == len(matches) or matches[following][0] > last:
                    break
                end = matches[following][1]
            else:
                yield start, end
                done = end


def paragraph_starts(text: bytes) -> list[int]:
    """The number of words before each paragraph; lines without words part them."""
    return list(accumulate((len(plain_words(part)) for part in PARAGRAPH_END.split(text)), initial=0))


def compile_part(markup: str) -> Automaton:
    words: list[bytes] = []
    skips: list[list[int]] = [[]]
    mandatory: set[bytes] = set()
    opened: list[int] = []
    for part in re.split(r"(<<.*?>>)", markup):
        if part == "<<opt>>":
            opened.append(len(words))
        elif part == "<</opt>>":
            skips[opened.pop()].append(len(words))
        else:
            own = plain_words(part.encode())
            words += own
            skips += [[] for _ in own]
            if not opened:
                mandatory |= set(own)
    if opened:
        raise ValueError(f"optional wording isn't closed: {markup}")
    automaton = Automaton(words, skips, frozenset(), frozenset(mandatory))
    return automaton._replace(first=frozenset(words[s] for s in automaton._reach({0}) if s < len(words)))


def compile_template(label: str, markup: str) -> Template:
    parts = [compile_part(part) for part in markup.split("<<var>>")]
    if not all(part.mandatory for part in parts):
        raise ValueError(f"the template of {label} needs mandatory wording before and after each region")
    return Template(label, parts, sorted(set().union(*(part.mandatory for part in parts)), key=len, reverse=True))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES,
         templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Per document: its words, and places and labels of phrases and notices."""
    compiled = [compile_template(*t) for t in templates]
    wanted = [(phrase.encode(), label) for phrase, label in phrases.items()]

    def find(doc_ids, texts):
        for doc_id, text in zip(doc_ids, texts):
            words = plain_words(text)
            line = b" " + b" ".join(words) + b" "
            found, known = [], None
            for phrase, label in wanted:
                start = counted = 0
                at = line.find(b" " + phrase + b" ")
                while at >= 0:
                    start += line.count(b" ", counted, at)
                    found.append({"label": label, "start": start, "template": False,
                                  "length": phrase.count(b" ") + 1})
                    counted, at = at, line.find(b" " + phrase + b" ", at + 1)
            longest: dict[int, tuple[int, set[str]]] = {}
            for template in compiled:
                if not all(b" " + w + b" " in line for w in template.mandatory):
                    continue
                if known is None:
                    known = {w: [] for t in compiled for part in t.parts for w in part.first}
                    for at, word in enumerate(words):
                        if word in known:
                            known[word].append(at)
                    paragraphs = paragraph_starts(text)
                for start, end in template.notices(words, known, paragraphs):
                    best, labels = longest.get(start, (0, set()))
                    if end > best:
                        longest[start] = end, {template.label}
                    elif end == best:
                        labels.add(template.label)
            found += [{"label": label, "start": start, "template": True, "length": end - start}
                      for start, (end, labels) in sorted(longest.items()) for label in sorted(labels)]
            yield doc_id, len(words), found

    return map_rows(docs.select("doc_id", "text"), find, "doc_id long, n_words long, notices array<struct<"
                                                         "label: string, start: long, template: boolean, length: long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document.

    ``score`` is 1 where a whole notice matched, 0.5 where only a phrase did.
    """
    base = F.filter("notices", lambda x: ~x["template"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return scan(documents(spark, folder)).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.when(F.exists("notices", lambda x: x["template"]), 1.0).when(F.size("notices") > 0, 0.5)
        .otherwise(0.0).alias("score"))
