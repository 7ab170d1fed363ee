"""Shards: complete, even, gapless, and mixed like the whole table."""

from __future__ import annotations

from collections import Counter

from cohortlens.llm.sharding import interleave


def test_every_shard_matches_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", i) for i in range(1000)]
    rows += [(None, None, 0), (None, None, 0), (5, None, 1), (5, "hot", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard long")
    out = [tuple(r) for r in interleave(docs, 7, slice_rows=90).collect()]
    assert Counter(r[:2] for r in out) == Counter(r[:2] for r in rows)
    by_shard = Counter(r[2] for r in out)
    assert max(by_shard.values()) - min(by_shard.values()) <= 1 and len(by_shard) == 7
    for shard, n in by_shard.items():
        assert sorted(r[3] for r in out if r[2] == shard) == list(range(n))
        hot = sum(r[1] == "hot" for r in out if r[2] == shard)
        assert abs(hot - 667 / 7) <= 2
    again = [tuple(r) for r in interleave(docs.repartition(5), 7, slice_rows=90).collect()]
    assert sorted(out, key=str) == sorted(again, key=str)
    assert interleave(docs.filter("false"), 7).count() == 0
    assert sorted(r.shard for r in interleave(docs.limit(3), 24).collect()) == [0, 8, 16]


def test_small_sources_spread_over_all_shards(spark):
    docs = spark.range(2400).selectExpr("id as doc_id", "if(id % 2 = 0, 'hot', concat('s', id)) as source")
    out = interleave(docs, 24, slice_rows=200)
    alone = [r["count"] for r in out.filter("source != 'hot'").groupBy("shard").count().collect()]
    assert len(alone) == 24 and min(alone) >= 25 and max(alone) <= 75
