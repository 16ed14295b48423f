"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlytics.operators.skew import array_literal, salted_join
from barlytics.session import fallback_settings
from barlytics.workspace import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Kernels process a whole batch at once and allocate roughly 20 times its size in arrays.
BATCH_BYTES = 2 * 1024 * 1024

# Maximum number of ids to broadcast, as 8-byte hashes.
BROADCAST_IDS = 1_000_000

# monotonically_increasing_id() puts the row offset in these low bits and the partition id above.
_PLACE_BITS = 33


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def make_temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows to a scratch table and clean up the upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with fallback_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table with unique keys, salting hot keys by ``spread_by``.

    The lookup is materialized first so that Spark knows its size and can split any partitions
    that are still skewed, which it may not do directly after an aggregation.
    """
    return salted_join(rows, stored(lookup), on, spread_by, how)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has set it. Spark reads it at execution time."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def with_kernel_columns(
    rows: DataFrame, input_col: Column, kernel: Callable[[pa.Array], Sequence], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to batches of ``input_col`` as an Arrow UDF and add its output columns.

    Only ``input_col`` is sent to Python. Output columns replace existing columns of the same name.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(values: pa.Array) -> pa.Array:
        return _to_record_batch(kernel(values), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it twice.
    kernel_udf = F.arrow_udf(compute, spark_schema).asNondeterministic()
    result_col = make_temp_column_name()
    return (
        rows.withColumn(result_col, kernel_udf(input_col))
        .withColumns({name: F.col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_batches(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Map each non-empty Arrow batch through ``kernel``, which may change the row count."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(kernel(batch), schema) for batch in batches if len(batch)
        )

    return rows.mapInArrow(apply_kernel, ddl)


def filter_kept_rows(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``operator`` marks ``kept``, unchanged. It may only read ``text``."""
    row_col = make_temp_column_name()
    return (
        operator(docs.select("text", F.struct("*").alias(row_col)))
        .where("kept")
        .select(f"{row_col}.*")
    )


def fetch_texts_by_digest(
    digests: DataFrame, docs: DataFrame, content: Column
) -> DataFrame:
    """Fetch one ``(digest, text)`` row for each ``digest`` in a materialized table.

    Partial aggregation removes duplicates before the shuffle. If ``digests`` is small enough to
    broadcast, Spark applies the semi join first, so unmatched texts are never shuffled.
    """
    texts = docs.select(content.alias("text")).withColumn(
        "digest", sha256(F.col("text"))
    )
    distinct_texts = texts.groupBy("digest").agg(F.first("text").alias("text"))
    return distinct_texts.join(digests.select("digest"), "digest", "left_semi")


def _id_hash() -> Column:
    return F.xxhash64("doc_id").alias("id_hash")


def _filter_by_id_hashes(
    docs: DataFrame, id_hashes: DataFrame, n_hashes: int, how: str
) -> DataFrame:
    """Semi or anti join the documents with ``n_hashes`` id hashes, without sorting them."""
    rows = docs.select(F.struct("*").alias("row"), _id_hash())
    if n_hashes <= BROADCAST_IDS:
        return rows.join(F.broadcast(id_hashes), "id_hash", how).select("row.*")
    rows = rows.withColumn("origin", F.spark_partition_id())
    joined = salted_join(
        rows, id_hashes.hint("shuffle_hash"), ["id_hash"], "origin", how
    )
    return joined.select("row.*")


def select_rows_by_keys(docs: DataFrame, digest: Column, names: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``(doc_id, digest)`` key in ``names``.

    Keys must be distinct and present in ``docs``. If all or none of an id's rows are selected,
    they are filtered by id alone and their texts are not rehashed. They also avoid a shuffle if
    either the selected or the excluded ids are few enough to broadcast.
    """
    id_type = docs.schema["doc_id"].dataType
    names = stored(names.select(F.col("doc_id").cast(id_type), "digest"))
    tagged_ids = docs.select(_id_hash(), F.lit(False).alias("is_name"))
    tagged_ids = tagged_ids.union(names.select(_id_hash(), F.lit(True)))
    n_keys = F.count_if("is_name")
    n_rows = F.count_if(~F.col("is_name"))
    coverage = (
        F.when(n_keys == 0, "none").when(n_keys == n_rows, "all").otherwise("some")
    )
    id_coverage = stored(tagged_ids.groupBy("id_hash").agg(coverage.alias("share")))
    counts = Counter(dict(id_coverage.groupBy("share").count().collect()))

    def filter_docs(how: str, *coverages: str) -> DataFrame:
        id_hashes = id_coverage.where(F.col("share").isin(*coverages)).select("id_hash")
        return _filter_by_id_hashes(
            docs, id_hashes, sum(counts[c] for c in coverages), how
        )

    mostly_selected = 2 * counts["all"] > counts.total()
    matched_by_id = (
        filter_docs("left_anti", "none", "some")
        if mostly_selected
        else filter_docs("left_semi", "all")
    )
    if not counts["some"]:
        return matched_by_id
    return matched_by_id.union(
        _select_one_row_per_key(filter_docs("left_semi", "some"), digest, names)
    )


def _select_one_row_per_key(
    docs: DataFrame, digest: Column, names: DataFrame
) -> DataFrame:
    """Select one row per key, using the digest to disambiguate duplicate or null ids.

    Rows with the same id and digest are deduplicated before the shuffle, keeping the one whose
    non-text columns sort first.
    """
    key_col = make_temp_column_name()
    rank_col = make_temp_column_name()
    non_text_fields = F.struct("*").dropFields("text")
    deduplicated = (
        docs.withColumn(key_col, F.struct("doc_id", digest.alias("digest")))
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(key_col).orderBy(F.to_json(non_text_fields))
            ),
        )
        .where(F.col(rank_col) == 1)
    )
    selected_keys = names.select(F.struct("doc_id", "digest").alias(key_col))
    return deduplicated.join(selected_keys, key_col).drop(key_col, rank_col)


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers by ``order``, nulls first, and return the rows and their count.

    Ties are broken by a hash of the whole row, so the result is independent of input partitioning.
    Range partitions are numbered in parallel, and even identical rows are spread across them.
    Only the partition sizes are collected to the driver.
    """
    hash_col = make_temp_column_name()
    row_id_col = make_temp_column_name()
    # Materialize first so range sampling does not recompute rows and retries partition identically.
    with_tiebreakers = stored(
        rows.withColumn(hash_col, F.xxhash64(F.to_json(F.struct("*")))).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    partitioned = stored(
        with_tiebreakers.repartitionByRange(*order, hash_col, row_id_col)
        .sortWithinPartitions(*order, hash_col)
        .withColumn(name, F.monotonically_increasing_id())
        .drop(hash_col, row_id_col)
    )
    partition_id = F.shiftright(name, _PLACE_BITS).cast("int")
    partition_sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = [0]
    for partition in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(partition, 0))
    local_index = F.col(name).bitwiseAND((1 << _PLACE_BITS) - 1)
    return (
        partitioned.withColumn(
            name, array_literal(offsets, "array<bigint>")[partition_id] + local_index
        ),
        offsets[-1],
    )
