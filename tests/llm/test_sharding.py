import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.samples import collect_sorted_rows
from tillroll.llm.sharding import assign_shards, write_shards


@pytest.fixture(scope="module")
def texts():
    """Return a skewed corpus: duplicate pairs of widely varying size, plus one text making up a third of all rows."""
    rng = random.Random(4)
    return [
        f"{i} {generate_text(rng, int(rng.lognormvariate(2, 1)))}" for i in range(2000)
    ] * 2 + [generate_text(rng, 20)] * 2000


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_balances_shards_by_bytes_and_splits_only_oversized_groups(
    spark, like_a_cluster, texts
):
    rows = assign_shards(make_documents(spark, texts), 8, ranges_per_shard=32).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert_contiguous_slots(rows)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row["size"] == len(row.text.encode()) + 1
        shard_sizes[row.shard] += row["size"]
        shards_by_text[row.text].add(row.shard)
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=2 / 32
    )
    assert len(shards_by_text.pop(texts[-1])) >= 3
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) <= 1


def test_assignment_is_independent_of_row_order_and_partitioning(spark, texts):
    docs = make_documents(spark, texts[::10])
    assert collect_sorted_rows(assign_shards(docs, 3)) == collect_sorted_rows(
        assign_shards(docs.repartition(7), 3)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000, "twin", "twin", "twin"]
    docs = make_documents(spark, texts, [*range(len(texts) - 3), None, 99, 99])
    docs = docs.withColumns(
        {name: lit(name) for name in ("shard", "key", "range", "first", "row", "a.b")}
    )
    sharded_rows = assign_shards(docs, 4).collect()
    assert Counter(row.text for row in sharded_rows) == Counter(texts)
    assert {(row["key"], row["range"], row["a.b"]) for row in sharded_rows} == {
        ("key", "range", "a.b")
    }
    assert [row["size"] for row in sharded_rows if not row.text] == [1, 1]
    assert {row.shard for row in sharded_rows} <= {0, 1, 2, 3}
    assert_contiguous_slots(sharded_rows)


def test_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 8).collect() == []


def test_written_shards_contain_assigned_documents(spark, texts, tmp_path):
    sharded_df = assign_shards(make_documents(spark, texts[:100]), 2)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert (
        collect_sorted_rows(written_df, "slot", "text")
        == collect_sorted_rows(sharded_df.filter("shard = 1"), "slot", "text")
        != []
    )
