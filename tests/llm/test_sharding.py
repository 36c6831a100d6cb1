"""Shards of documents on odd rows against plain Python, and what counts as a letter."""

import zlib
from collections import defaultdict

from touchline.llm.language import LETTER
from touchline.llm.sharding import sharded_documents

COLUMNS = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]


def test_odd_rows(spark, tmp_path):
    texts = [(i, f"text {i % 7} é") for i in range(300)] + [(5, "text 5 é")] * 3 + [(1000, None), (1001, ""), (None, "lost"), (None, None)]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in texts], "doc_id long, text string, shard string, slot int, size int")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    result = sharded_documents(spark, str(tmp_path), shards=5)
    rows = result.collect()
    assert result.columns == COLUMNS
    data = sorted((str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts)
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in rows) == data
    places, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        places[r.shard].append(r.slot)
        shards[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert set(places) == set(range(5)) and all(len(s) == 1 for s in shards.values())


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharded_documents(spark, str(tmp_path)).count() == 0


def test_only_letters_make_a_language():
    assert not any(LETTER.search(t) for t in ("½ ² ①", "12_3 -", "Ⅷ", ""))
    assert all(LETTER.search(t) for t in ("a", "1é", "中", "ª"))
