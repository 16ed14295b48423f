import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlytics.llm.sharding import assign_shards, permute_index, write_shards
from tests.build import create_df
from tests.compare import collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, documents


@pytest.mark.parametrize("count", [1, 2, 3, 7, 64, 65, 1001, 100_003])
def test_permute_index_produces_valid_permutation(spark, count):
    positions_df = spark.range(count).select(
        permute_index(F.col("id"), count, seed=5).alias("p")
    )
    assert tuple(
        positions_df.agg(F.min("p"), F.max("p"), F.count_distinct("p")).first()
    ) == (
        0,
        count - 1,
        count,
    )


def test_permuted_indices_are_unique_and_in_range_for_trillions_of_rows(spark):
    count = 3 * 10**12 + 7
    positions_df = spark.range(count - 5000, count).select(
        permute_index(F.col("id"), count, 0).alias("p")
    )
    assert (
        positions_df.filter(F.col("p").between(0, count - 1)).distinct().count() == 5000
    )


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds(spark):
    permutations_df = spark.range(5000).withColumns(
        {f"s{n}": permute_index(F.col("id"), 5000, n) for n in (0, 1)}
    )
    assert (
        max(
            map(
                abs, permutations_df.agg(F.corr("id", "s0"), F.corr("s0", "s1")).first()
            )
        )
        < 0.05
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, scattered
):
    rows = [(n * 7, f"text {n}") for n in range(150)]
    rows += [*[(1, "copy")] * 90, (1, "x"), (None, None)]
    docs_df = create_df(spark, DOCS_SCHEMA, rows)
    sharded_df = assign_shards(docs_df, 40)
    assert collect_tuples(sharded_df, "shard", "slot") == sorted(
        (n % 40, n // 40) for n in range(len(rows))
    )
    ordered_ids = [
        doc_id for _, doc_id in collect_tuples(sharded_df, "row_number", "doc_id")
    ]
    assert ordered_ids == [None, *sorted(doc_id for doc_id, _ in rows[:-1])]
    assert collect_tuples(sharded_df) == collect_tuples(
        assign_shards(docs_df.repartition(5), 40)
    )


def test_writes_shard_files_in_slot_order(spark, tmp_path, scattered):
    write_shards(
        assign_shards(documents(spark, ["text"] * 100), 3), str(tmp_path / "out")
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(size))
