from collections import Counter

import pytest

from starmill.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import get_final_plan, collect_sorted


def test_lookup_table_has_prime_size_and_balanced_shards():
    lookup_table = build_lookup_table(7, slots=1000)
    assert len(lookup_table) == 1009
    assert sorted(Counter(lookup_table).values()) == [144] * 6 + [145]


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table([shard for shard in range(50) if shard != 17])
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "slots"), [(0, 11), (12, 11), (2, 10**9)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_every_row_to_shard_with_broadcast_join(spark):
    rows = [
        (doc_id, EDGE_CASE_TEXTS[doc_id % len(EDGE_CASE_TEXTS)], "hot")
        for doc_id in range(2000)
    ]
    rows += [(None, "no id"), (None, "neither"), (5, "long " * 100_000), rows[6]]
    sharded_df = assign_shards(create_documents_df(spark, rows), 4, slots=401)
    lookup_table = build_lookup_table(4, 401)
    assignments = collect_sorted(sharded_df, "doc_id", "slot", "shard")
    assert len(assignments) == len(rows) and len(set(assignments)) == 2001
    assert all(shard == lookup_table[slot] for _, slot, shard in assignments)
    assert min(Counter(shard for *_, shard in assignments).values()) > 430
    plan = get_final_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS * 5)))
    manifest = write_shards(docs, str(tmp_path / "shards"), 3)
    expected_df = assign_shards(docs, 3)
    assert collect_sorted(manifest, "shard", "documents") == collect_sorted(
        expected_df.groupBy("shard").count()
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted(expected_df)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(
            create_documents_df(spark, []), str(tmp_path / "shards"), 3
        ).count()
        == 0
    )
