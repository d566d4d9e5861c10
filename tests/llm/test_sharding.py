"""Shards are balanced and complete, and rebalancing moves few slots."""

import zlib
from collections import Counter, defaultdict

from seriesflow.llm import queries
from seriesflow.llm.sharding import SLOTS, SlotMapStore, measure_records, write_shards
from tests.support.compare import assert_rows


def test_assigns_each_document_a_unique_shard_slot(spark, corpus, sample_corpus):
    result = queries.balanced_shards(spark, corpus.path)
    assert_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        "doc_id bigint, size bigint, text_crc32 bigint, law string, grown_shard int",
        (
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in corpus.texts
        ),
    )
    assert result.dtypes[4:6] == [("shard", "int"), ("slot", "bigint")]
    rows = result.collect()
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert slots_by_shard.keys() <= set(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    if corpus is sample_corpus:
        texts = dict(corpus.texts)
        assert len(sizes) == 8 and max(sizes.values()) < 1.01 * min(sizes.values())
        assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
            set(texts.values())
        )


def test_rebalance_versions_slot_map_and_distributes_hot_key(spark, tmp_path):
    text_expr = (
        "IF(id % 3 = 0, repeat('hot', 9), repeat(string(id), 1 + id % 9)) AS text"
    )
    records = measure_records(
        spark.range(0, 30_000, 1, 2).selectExpr("id AS doc_id", text_expr)
    )
    store = SlotMapStore(spark, f"{tmp_path}/maps")
    assert store.load() is None

    versions = []
    for num_shards in (8, 8, 9, 6):
        versions.append(store.rebalance(records, num_shards))
        sizes = dict(
            versions[-1].assign(records).groupBy("shard").sum("size").collect()
        )
        assert sorted(sizes) == list(range(num_shards))
        assert max(sizes.values()) < 1.01 * min(sizes.values())
    initial, unchanged, scaled_up, scaled_down = versions
    assert len(initial.spread) == 1 and unchanged.moved_since(initial) == []
    assert len(scaled_up.moved_since(unchanged)) < SLOTS / 8
    assert len(scaled_down.moved_since(scaled_up)) < SLOTS / 2
    assert (store.load(initial.version), store.load()) == (initial, scaled_down)

    assert (
        write_shards(scaled_down.assign(records), f"{tmp_path}/shards").count()
        == 30_000
    )
    assert len(list(tmp_path.glob("shards/*/shard=*"))) == 6
