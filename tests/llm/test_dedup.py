"""Deduplication against plain restatements over every pair or window."""

import re
from collections import defaultdict

import numpy as np
import xxhash

from payatlas.llm import line_dedup, simhash_dedup, substring_dedup


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_of_earlier_documents_are_removed(docs, no_docs, texts):
    length, first = 50, {}
    for doc_id, text in sorted((i, t) for i, t in texts if i is not None and t):
        w = words(text)
        for a in range(len(w) - length + 1):
            first.setdefault(tuple(w[a:a + length]), doc_id)
    expected = []
    for doc_id, text in texts:
        w, hit = words(text), set()
        for a in range(len(w) - length + 1):
            if doc_id is not None and first[tuple(w[a:a + length])] < doc_id:
                hit |= set(range(a, a + length))
        expected.append((doc_id, len(w), " ".join(x for i, x in enumerate(w) if i not in hit)))
    found = substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(len(words(t)) < n for _, n, t in expected)
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def plain_fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_the_comparison_of_all_pairs(docs, no_docs, texts):
    prints = [plain_fingerprint(t) for _, t in texts]
    members = defaultdict(list)
    groups = plain_groups(prints, 4)
    for (doc_id, _), g in zip(texts, groups):
        members[g] += [doc_id] if doc_id is not None else []
    expected = [(i, p, min(members[g])) for (i, _), p, g in zip(texts, prints, groups)]
    found = [(i, p % 2**64, c) for i, p, c in simhash_dedup.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {c for _, _, c in expected}
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = lambda n: " ".join(f"word{n}x{i}" for i in range(60))
    rows = [(1, text(1)), (3, text(1)), (3, text(2)), (4, text(3)), (4, text(3)), (4, text(3)), (None, text(3)),
            (None, text(4)), (None, text(4)), (None, text(5)), (7, None), (8, ""), (9, text(4) + " more")]
    docs = spark.createDataFrame([(*r, "row") for r in rows], "doc_id long, text string, _row string")
    kept = simhash_dedup.keep_one_of_each(docs.withColumnRenamed("_row", "group"))
    expected = [(1, text(1)), (3, text(2)), (4, text(3)), (9, text(4) + " more"), (None, text(5)), (7, None)]
    if simhash_dedup.fingerprint(text(4).encode()) ^ simhash_dedup.fingerprint((text(4) + " more").encode()):
        near = bin((simhash_dedup.fingerprint(text(4).encode())
                    ^ simhash_dedup.fingerprint((text(4) + " more").encode())) % 2**64).count("1") <= 4
        expected += [] if near else [(None, text(4))]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_index_finds_all_groups_of_dense_and_sparse_clusters():
    random = np.random.default_rng(3)
    for flips, roots in ((3, 1), (9, 1), (7, 5)):
        prints = np.full(900, random.integers(0, 2**63, dtype=np.uint64))
        for _ in range(flips):
            prints ^= np.uint64(1) << random.integers(0, 64, 900).astype(np.uint64)
        prints = np.unique(prints)
        root = random.integers(0, roots, len(prints))
        found = simhash_dedup.GrayIndex(root, prints).groups(4)
        for r in range(roots):
            own = found[root == r]
            expected = plain_groups([int(p) for p in prints[root == r]], 4)
            assert len(set(zip(own, expected))) == len(set(own)) == len(set(expected))


def test_components_of_long_chains(spark):
    chain = [(i + 1, i) for i in range(60)] + [(100, 200), (300, 200), (7, 7)]
    found = simhash_dedup.connected(spark.createDataFrame(chain, "u long, v long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 61)} | {(200, 100), (300, 100)}


def test_patience_keeps_the_longest_common_order():
    assert sorted(line_dedup.patience([1, 2, 3, 4, 5], [9, 4, 2, 3, 5])) == [(1, 2), (2, 3), (4, 4)]
    assert len(line_dedup.patience([1, 1, 2, 1], [1, 2, 1, 1])) == 3
    assert line_dedup.patience([], [1]) == []


def test_shared_lines_leave_the_later_document(spark):
    first = "one two three four five\nOf.\nsix seven eight nine ten\n\nunlike any other line here"
    rows = [(1, first), (2, f"a new line of own words\n{first}\nOf."), (3, "Of.\nsomething else that is new here"),
            (4, None), (5, ""), (None, first), (6, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_shared_lines(docs)
             .select("row.doc_id", "text", "n_removed").collect()}
    assert found == {1: (first, 0), 2: ("a new line of own words\n\nOf.", 4), 3: (rows[2][1], 0), 4: (None, 0),
                     5: ("", 0), None: (first, 0), 6: ("", 4)}
    assert {r.doc_id for r in line_dedup.keep_new_lines(docs).collect()} == {1, 2, 3, 4, 5, None}


def test_copies_lose_lines_that_the_earliest_holder_has_less_often(spark):
    line = "a line that many documents have"
    one = f"the first document has it once\n{line}"
    many = "\n".join(f"{line}\nverse {i} of the song goes here" for i in range(4))
    docs = spark.createDataFrame([(1, one), (2, many), (3, many), (4, many)], "doc_id long, text string")
    left = line_dedup.remove_shared_lines(docs).select("row.doc_id", "n_removed").collect()
    found = {r.doc_id: r.n_removed for r in left}
    assert found == {1: 0, 2: 1, 3: 8, 4: 8}


def test_a_copied_text_loses_a_line_that_also_stands_before_it(spark):
    text = "the first line of a text\nits title comes a second time\nthe last line of a text"
    rows = [(1, text), (2, f"its title comes a second time\nsome words of its own here\n{text}")]
    left = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.text for r in left.filter("row.doc_id = 2").collect()} == {
        "its title comes a second time\nsome words of its own here"}


def test_first_copy_of_every_line_stays(docs, no_docs, texts):
    left = line_dedup.remove_shared_lines(docs).select("row.doc_id", "text").collect()
    lines = lambda rows: {line for _, t in rows for line in (t or "").split("\n") if line.strip()}
    assert lines(left) == lines(texts)
    assert len(left) == len(texts)
    assert line_dedup.keep_new_lines(docs).columns == docs.columns
    assert line_dedup.remove_shared_lines(no_docs).count() == 0
