"""Filters and scans against plain restatements over small made-up texts."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from payatlas.llm import decontamination, license_scan, license_texts, quality_rules, toxicity


def plain_words(text):
    return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [16_000_000, 400])
def test_leaks_equal_a_lookup_of_every_window(spark, docs, no_docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    long = plain_words(texts[40][1])
    items = [(1, " ".join(long[15:60])), (2, " ".join(long[30:45]).upper()), (3, "naïve the"), (4, None), (5, "..."),
             (None, " ".join(long[2:14])), (2, " ".join(long[30:45])), (6, "words that no text has at all, not one")]
    windows = defaultdict(set)
    for item, text in items:
        w = plain_words(text)
        for a in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[a:a + 10])].add(item)
    expected = []
    for doc_id, text in texts:
        w, hit, leaked = plain_words(text), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[a:a + n]))):
                    hit |= set(range(a, a + n))
                    leaked |= own - {None}
        expected.append((doc_id, len(w), len(hit), sorted(leaked)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.array_sort("item_ids"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    clean = decontamination.remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not hit for _, _, hit, _ in expected)
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.remove_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_longest_match_is_reported_where_it_starts(spark):
    docs = spark.createDataFrame([(1, "x y " + " ".join(f"t{i}" for i in range(30)))], "doc_id long, text string")
    item = spark.createDataFrame([(9, " ".join(f"t{i}" for i in range(5, 50)))], "item_id long, text string")
    (match,) = decontamination.find_leaks(docs, item).first().matches
    assert (match.item_ids, match.item_start, match.start, match.length) == ([9], 0, 7, 25)


def test_items_with_one_preamble_and_texts_of_one_word(spark):
    preamble = " ".join(f"p{i}" for i in range(15))
    items = [(i, f"{preamble} own{i} a{i} b{i}") for i in range(3_000)] + [(-1, "same " * 1_000)]
    rows = [(i, f"{i} {preamble} own{i} a{i} b{i} end") for i in range(500)] + [(-1, "same " * 100_000)]
    found = {r.doc_id: r for r in decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    same = found.pop(-1)
    assert (same.n_hit, same.item_ids, max(m.length for m in same.matches)) == (100_000, [-1], 1_000)
    for i, row in found.items():
        assert (row.n_hit, len(row.item_ids)) == (18, 3_000)
        assert [(m.item_ids, m.item_start, m.start, m.length) for m in row.matches] == [([i], 0, 1, 18)]


def test_quality_measures(docs, no_docs, texts):
    def measures(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        seen, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            covered |= set(range(i, i + 5)) if seen[window] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(covered), len(w) < 10 or 100 * len(covered) > 20 * len(w))

    judged = quality_rules.judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, judged), key=str) == sorted(((i, *measures(t)) for i, t in texts), key=str)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.judge(no_docs).count() == 0


def test_quality_rules_tell_prose_from_junk(spark):
    prose = "The old bridge over the river was closed for repairs, and the ferry took people to the market. "
    rows = [(1, prose, "en"), (2, "$$$ ### | %% a & b | c " * 9, "en"), (3, None, None),
            (4, " ".join(f"QX{i}!!" for i in range(60)), "en"), (5, " ".join(f"žluť{i}" for i in range(60)), "cs")]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {1, 5}


def test_license_phrases_and_notices(spark, docs, no_docs, texts):
    rows = [(1, "CC-BY cc by. Licensed under CC BY-NC 4.0"), (2, "Copyright 2020 Some Firm Ltd. All rights reserved."),
            (3, "Licensed under the terms of the GNU General Public License, version 3"), (4, None),
            (5, "Permission to use, copy, modify, and distribute this program")]
    found = {r.doc_id: [(n.label, n.start, n.length) for n in r.notices]
             for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {
        1: [("cc-by", 0, 2), ("cc-by", 2, 2), ("cc-by", 6, 2), ("cc-by-nc", 4, 5)],
        2: [("reserved", 5, 3), ("copyright", 0, 8)],
        3: [("gpl", 7, 3), ("gpl-3.0", 0, 12)], 4: [], 5: []}
    assert {(r.doc_id, r.n_words) for r in license_scan.scan(docs).collect()} == {
        (i, len(plain_words(t))) for i, t in texts}
    assert license_scan.scan(no_docs).count() == 0


def test_copyright_notices_with_many_words(spark):
    regents = ("Copyright (c) 1982, 1986, 1990, 1991, 1993\n *\tThe Regents of the University of California.  "
               "All rights reserved.")
    rows = [(1, regents), (2, f"{regents} {regents}"), (3, "Copyright\n\n2020 Some Firm\n\nAll rights reserved"),
            (4, "On copyright in general.\nMore of it.\n *\n Another matter.\n\nAll rights reserved"),
            (5, "copyright " * 50_000 + "\n\nof\n\nall rights reserved")]
    found = {r.doc_id: [(n.start, n.length) for n in r.notices if n.label == "copyright"]
             for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [(0, 17)], 2: [(0, 17), (17, 17)], 3: [(0, 7)], 4: [], 5: [(49_999, 5)]}


def test_standard_gpl_notice(spark):
    notice = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
              "General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n"
              "(at your option) any later version.")
    rows = [(2, notice.format(2)), (3, notice.format(3)), (4, notice.format(3).replace("General", "Lesser General")),
            (5, "redistribute it and/or modify it under the terms of the General Public License version 2 as published")]
    found = {r.doc_id: {n.label for n in r.notices}
             for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {2: {"gpl", "gpl-2.0"}, 3: {"gpl", "gpl-3.0"}, 4: {"gpl"}, 5: {"gpl", "gpl-2.0"}}


def test_creative_commons_licences_keep_apart(spark):
    names = {"cc-by": "Attribution 4.0 International", "cc-by-nc": "Attribution-NonCommercial 3.0 Unported",
             "cc-by-nd": "Attribution-NoDerivs 2.0 Generic", "cc-by-sa": "Attribution-Share Alike 2.5",
             "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike 4.0 International",
             "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives 4.0"}
    rows = [(label, f"This work is licensed under a Creative Commons {name} License.") for label, name in names.items()]
    rows += [(label, f"Licensed under {label.upper()} 4.0") for label in names]
    for r in license_scan.scan(spark.createDataFrame(enumerate(t for _, t in rows), "doc_id long, text string")).collect():
        assert {n.label for n in r.notices if n.template} == {rows[r.doc_id][0]}


def test_whole_licence_texts_and_altered_ones(spark):
    def filled(markup):
        return re.sub("<<.?opt>>", "", markup.replace("<<var>>", "Some Firm Ltd"))

    two = filled(license_texts.BSD_CONDITIONS + license_texts.BSD_DISCLAIMER)
    three = filled(license_texts.BSD_CONDITIONS + license_texts.BSD_ENDORSEMENT + license_texts.BSD_DISCLAIMER)
    mit = filled(license_texts.MIT)
    rows = [(2, two), (3, "x y " + three.replace("1.", "*").replace("2.", "*")), (4, mit), (5, filled(license_texts.ISC)),
            (6, mit.replace("sublicense", "rent")), (7, two.replace("must retain", "may drop"))]
    found = {r.doc_id: {n.label for n in r.notices}
             for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {2: {"bsd-2-clause"}, 3: {"bsd-3-clause"}, 4: {"mit"}, 5: {"isc"}, 6: set(), 7: set()}


def test_optional_wording_inside_optional_wording():
    part = license_scan.compile_part("under<<opt>> the<<opt>> full<</opt>> terms of<</opt>> this licence")
    ends = [part.match(text.encode().split(), 0) for text in (
        "under this licence", "under the terms of this licence", "under the full terms of this licence", "under full terms")]
    assert ends == [3, 6, 7, 0]


def test_phrases_equal_a_look_at_every_place(spark, texts):
    phrases = [p.split() for p in license_scan.PHRASES]
    rows = [(i, f"{text} CC-BY {text}, all rights reserved; General Public License. All") for i, (_, text) in enumerate(texts)]
    rows.append((-1, "cc by " * 80_000))
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {}
    for doc_id, text in rows:
        w = plain_words(text)
        expected[doc_id] = sorted(a for p in phrases for a in range(len(w)) if w[a:a + len(p)] == p)
    assert {r.doc_id: sorted(n.start for n in r.notices if not n.template) for r in found} == expected


def test_toxicity_on_documents_not_seen_in_the_fit(spark, docs, no_docs):
    # Invented insults stand in for real ones.
    rows = [(i, " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(40)) + " grumblefink" * (i % 5 == 0) * (1 + i % 3))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    for r in toxicity.score(table, model).collect():
        assert r.toxic == (r.doc_id % 5 == 0)
        assert 0 <= r.expected_severity <= 2 and r.severity in (0, 1, 2)
    assert toxicity.score(docs, model).count() == docs.count()
    assert toxicity.score(no_docs, model).count() == 0
    assert not toxicity.score(table, toxicity.train(table, labels.limit(0))).filter("toxic").count()


def test_insults_count_beside_a_toxic_text_with_many_copies(spark):
    # Invented insults stand in for real ones.
    copied = " ".join(f"{a}{b}{c}" for a in ("bral", "kosh", "vint") for b in ("omu", "ezi", "uga", "iro") for c in
                      ("dak", "fen", "lup", "mox", "nid", "pez", "ruj", "sev", "tiq", "wob"))
    prose = [" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(40)) for i in range(400)]
    rows = [(i, text + " grumblefink" * (i % 20 == 0)) for i, text in enumerate(prose)]
    table = spark.createDataFrame(rows + [(1000 + i, copied) for i in range(60)], "doc_id long, text string")
    labels = table.select("doc_id", F.expr("int(doc_id >= 1000 OR doc_id % 20 = 0)").alias("toxic"))
    model = toxicity.train(table, labels.filter("doc_id < 200 OR doc_id >= 1000"))
    toxic = {r.doc_id for r in toxicity.score(table, model).filter("toxic AND doc_id < 1000").collect()}
    assert toxic == set(range(0, 400, 20))
