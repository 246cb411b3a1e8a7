"""Archives, shards and packed sequences: exact round trips and laws."""

import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payatlas.llm import packing, sharding, web_archives


def test_archived_pages_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "FRAME_BYTES", 3_000)
    long, short = "<p>ü</p>" * 500, "tiny"
    rows = [(5, "http://a\r\nb", long, 1), (3, None, long, 1), (9, "u", long, 1), (4, "u", short, 1), (6, "u", short, 1),
            (7, "u", None, 1), (8, "", "", 1), (None, "u", "\r\n\r\n WARC/1.1" * 20, 1), (10, "u", "z" * 99_999, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    index = web_archives.write_archives(pages, str(tmp_path))
    found = {r.page_id: r for r in web_archives.read_archives(index).collect()}
    assert len(found) == len(rows) == index.count()
    for page_id, _, html, _ in rows:
        first = 3 if html == long else page_id
        assert found[page_id].refers_to == (None if first == page_id else first)
        assert found[page_id].payload_bytes == len((html or "").encode())
        if first == page_id:
            assert bytes(found[page_id].payload).decode() == (html or "")
    place = index.filter("page_id = 10").first()
    headers, payload = web_archives.ArchiveReader(place.archive).record(place.frame, place.offset)
    assert headers["WARC-Record-ID"] == "<urn:page:10>" and payload == b"z" * 99_999
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_archives_on_mounted_storage(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.archives.link./data", f"file://{tmp_path}")
    pages = spark.createDataFrame([(1, "u", "page " * 50)], "page_id long, url string, html string")
    row = web_archives.read_archives(web_archives.write_archives(pages, "viewfs://archives/data/new")).first()
    assert bytes(row.payload) == b"page " * 50 and list((tmp_path / "new").glob("*.warc.zst"))


def test_equal_texts_share_a_balanced_shard(docs, no_docs, texts):
    text = F.coalesce("text", F.lit(""))
    keyed = lambda d: d.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.xxhash64(text).alias("group"))
    found = sharding.assign_shards(keyed(docs), 3).collect()
    assert len(found) == len(texts)
    shards = defaultdict(set)
    for r in found:
        shards[r.group].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(keyed(no_docs), 3).count() == 0


def test_schedule_takes_the_largest_first():
    assert sharding.schedule({1: 3, 2: 3, 3: 2, 4: 2, 5: 2}, 2) == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0}


def test_packed_pieces_hold_every_token_once(docs, no_docs, texts, tokenizer):
    exact, capacity = Tokenizer.from_file(tokenizer), 256
    found = packing.pack_documents(docs, tokenizer, capacity).collect()
    pieces = sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found)
    expected = []
    for doc_id, text in texts:
        ids = np.array(exact.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        start, stop, piece = 0, len(ids) % capacity or capacity, 0
        while start < len(ids):
            expected.append((str(doc_id), piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            start, stop, piece = stop, stop + capacity, piece + 1
    assert pieces == sorted(expected)
    used = defaultdict(list)
    for r in found:
        used[r.sequence_id].append((r.offset, r.length))
    for own in used.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.pack_documents(no_docs, tokenizer, capacity).count() == 0


def test_plan_pairs_large_pieces_and_fills_gaps():
    runs = packing.plan_sequences({60: 3, 40: 2, 35: 1, 10: 4, 100: 2}, capacity=100)
    assert sum(r.sequences for r in runs) == 6  # 535 tokens in all
    assert all(sum(r.lengths) <= 100 and sum(3 * n > 100 for n in r.lengths) <= 2 for r in runs)


def test_both_tokenizer_paths_agree(tokenizer):
    exact, encode = Tokenizer.from_file(tokenizer), packing._encoder(tokenizer)
    for text in ("a<|endoftext|>b", " \n\n  x\t y  ", "it's   we'll", "日本語 text", "", "\x85 a \x1c b", "“q” — déjà"):
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_long_runs_of_spaces_have_exact_ids(tokenizer):
    text = " " * 1_000_000 + "word"
    assert packing._encoder(tokenizer)(text).tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
