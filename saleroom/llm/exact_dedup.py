"""Exact deduplication using an extendible hash index stored in shared Parquet files.

The index follows Fagin et al., "Extendible hashing" (1979), and is bulk-loaded using only built-in functions.

- The *directory* maps the leading bits of a text's hash to a bucket. While a bucket holds too many distinct
  hashes, the directory doubles and that bucket splits on its next bit. Other buckets keep their local depth.
- Each partition covers a contiguous range of buckets and writes their *entries*, one per distinct text.
  Texts are compared byte for byte, and hash collisions are resolved by chaining.
- Splitting cannot separate duplicates of one text, so a skewed hash is salted across several partitions as
  overflow pages. Each page stores its own members, and only the pages' texts and aggregates are merged.

The texts are shuffled once. The directory has at most 2 ** MAX_DEPTH rows and there are at most
BUCKETS_PER_PARTITION skewed hashes per partition, so both are small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from saleroom.llm.rows import ascii_lower, document_key, join_documents, text_or_empty
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch
from saleroom.session import get_shuffle_partitions

HASH_BITS = 63
MAX_DEPTH = 20
# Buckets and overflow pages are sized to 1 / BUCKETS_PER_PARTITION of a partition, and at least MIN_BUCKET_CAPACITY.
BUCKETS_PER_PARTITION = 8
MIN_BUCKET_CAPACITY = 64


@dataclass(frozen=True)
class TextIndex:
    """An index from each distinct text in a corpus to its documents, stored at a path shared by all executors.

    Texts are compared after ASCII lowercasing. Null is treated as an empty string.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bucket_capacity: int | None = None,
        hash_bits: int = HASH_BITS,
    ) -> TextIndex:
        """Build the index at a new path. `bucket_capacity` and `hash_bits` do not affect which texts match."""
        index = cls(docs.sparkSession, path)
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        hashed = _hash_texts(docs, hash_bits)
        with Scratch(index.spark) as scratch:
            hash_counts = scratch.keep(hashed.groupBy("hash").count())
            num_hashes, num_rows = hash_counts.agg(count("*"), F.sum("count")).first()
            capacity = bucket_capacity or _bucket_capacity(num_hashes, num_partitions)
            _build_hash_directory(
                hash_counts, capacity, hash_bits, scratch
            ).write.parquet(f"{path}/directory")

            rows_per_page = _bucket_capacity(num_rows or 0, num_partitions)
            page_count = ceil(col("count") / rows_per_page).alias("pages")
            skewed_hashes = hash_counts.filter(col("count") > rows_per_page).select(
                "hash", page_count
            )
            bucketed = index._addressed(hashed).join(
                broadcast(skewed_hashes), "hash", "left"
            )
            _build_index_entries(bucketed, num_partitions).write.parquet(
                f"{path}/entries"
            )
        return index

    def directory(self) -> DataFrame:
        """Read the directory, which maps each `slot` to a bucket identified by a `local_depth`-bit hash `prefix`."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def entries(self) -> DataFrame:
        """Read one row per `hash`, `page` and chain position (`link`), with normalized `text` and `members` keys."""
        return self.spark.read.parquet(f"{self.path}/entries")

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and document `key` for each indexed row.

        The largest id in each duplicate group is kept; a null id is kept only if there is no other. Duplicate rows
        each count toward `group_size` and get the same result. An empty index produces empty output.
        """
        members = self._resolved().select(
            explode("members").alias("key"), "keeper", "copies", "text_sha256"
        )
        return members.select(
            "key.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("key") == col("keeper")).alias("kept"),
            "text_sha256",
            "key",
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Look up a new batch, returning each row's `doc_id`, `is_indexed` and the `keep_id` of any matching text."""
        hash_bits = self.directory().first().hash_bits
        chain_entries = (
            self._resolved()
            .select("hash", struct("text", "keeper").alias("link"))
            .distinct()
        )
        chains = chain_entries.groupBy("hash").agg(collect_list("link").alias("chain"))
        joined = join_dimensions(
            _hash_texts(docs, hash_bits), {"hash": chains}, spread_by=["key"]
        )
        matched = get(F.filter("chain", lambda entry: entry["text"] == col("text")), 0)[
            "keeper"
        ]
        return joined.select(
            "key.doc_id",
            matched.isNotNull().alias("is_indexed"),
            matched["doc_id"].alias("keep_id"),
        )

    def _addressed(self, hashed: DataFrame) -> DataFrame:
        directory = self.directory()
        hash_bits, global_depth = directory.select("hash_bits", "global_depth").first()
        with_slot = hashed.withColumn(
            "slot", shiftright("hash", hash_bits - global_depth)
        )
        return with_slot.join(broadcast(directory), "slot", "left")

    def _resolved(self) -> DataFrame:
        """Return the entries with `keeper` and `copies` aggregated across each text's overflow pages."""
        entries = self.entries()
        key_cols = ["hash", "page", "link"]
        overflow = entries.filter("is_overflow")
        merged = overflow.groupBy("hash", "text").agg(
            F.max("keeper").alias("keeper"),
            F.sum("copies").alias("copies"),
            collect_list(struct(*key_cols)).alias("places"),
        )
        totals = merged.select(inline("places"), "keeper", "copies")
        return entries.filter(~col("is_overflow")).unionByName(
            overflow.drop("keeper", "copies").join(totals, key_cols)
        )


def group_exact_duplicates(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `TextIndex.groups` for the documents, using an index that lasts as long as the scratch directory.

    Texts are compared in full regardless of length, and null is treated as an empty string. The largest id is kept,
    null ids sort lowest, and duplicate rows are each counted. Other columns are ignored regardless of name, and
    empty input produces empty output.
    """
    return TextIndex.build(docs, scratch.new_path("text-index")).groups()


def drop_exact_duplicates(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep exactly one row per `group_exact_duplicates` group, preserving all its columns and its original text."""
    return join_documents(
        docs,
        group_exact_duplicates(docs, scratch).filter("kept").select("key").distinct(),
    )


def _hash_texts(docs: DataFrame, hash_bits: int) -> DataFrame:
    normalized = docs.select(document_key(), ascii_lower(text_or_empty()).alias("text"))
    return normalized.withColumn(
        "hash", shiftrightunsigned(xxhash64("text"), 64 - hash_bits)
    )


def _bucket_capacity(total: int, num_partitions: int) -> int:
    return max(
        total // (BUCKETS_PER_PARTITION * num_partitions) + 1, MIN_BUCKET_CAPACITY
    )


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _build_hash_directory(
    hashes: DataFrame, capacity: int, hash_bits: int, scratch: Scratch
) -> DataFrame:
    """Double the directory from one bucket until none exceeds capacity. One aggregation finds all buckets to split."""
    max_depth = min(MAX_DEPTH, hash_bits)
    bucket_cols = ["local_depth", "prefix"]
    leaf_counts = hashes.groupBy(
        shiftright("hash", hash_bits - max_depth).alias("bits")
    ).count()
    ancestors = leaf_counts.withColumn(
        "local_depth", explode(sequence(lit(0), lit(max_depth - 1)))
    )
    ancestors = ancestors.withColumn(
        "prefix", _shift_right(col("bits"), max_depth - col("local_depth"))
    )
    overfull = scratch.keep(
        ancestors.groupBy(*bucket_cols)
        .agg((F.sum("count") > capacity).alias("splits"))
        .filter("splits")
    )
    global_depth = overfull.agg(F.max("local_depth") + 1).first()[0] or 0

    directory = hashes.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("slot"), lit(0).alias("local_depth"), col("id").alias("prefix")
    )
    for depth in range(1, global_depth + 1):
        child_slots = explode(array(2 * col("slot"), 2 * col("slot") + 1)).alias("slot")
        doubled = directory.join(broadcast(overfull), bucket_cols, "left").select(
            child_slots, *bucket_cols, "splits"
        )
        directory = doubled.select(
            "slot",
            when(col("splits"), depth)
            .otherwise(col("local_depth"))
            .alias("local_depth"),
            when(col("splits"), col("slot")).otherwise(col("prefix")).alias("prefix"),
        )
    return directory.withColumns(
        {"global_depth": lit(global_depth), "hash_bits": lit(hash_bits)}
    )


def _build_index_entries(bucketed: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition rows by bucket or overflow page, then aggregate duplicate texts within each partition."""
    base_partition = _shift_right(col("prefix") * num_partitions, col("local_depth"))
    page = pmod(xxhash64("key"), coalesce("pages", lit(1)))
    partitioned = bucketed.withColumns(
        {
            "page": page,
            "owner": pmod(base_partition + page, num_partitions).cast("int"),
            "is_overflow": col("pages").isNotNull(),
        }
    ).repartitionById(num_partitions, "owner")
    entries = partitioned.groupBy(
        "hash", "page", "owner", "local_depth", "prefix", "is_overflow", "text"
    ).agg(
        collect_list("key").alias("members"),
        F.max("key").alias("keeper"),
        count("*").alias("copies"),
    )
    chain_window = Window.partitionBy("hash", "page", "owner").orderBy("text")
    return entries.withColumns(
        {"link": row_number().over(chain_window) - 1, "text_sha256": sha2("text", 256)}
    )
