"""Exact deduplication against a persistent index of the digests of all previously ingested texts.

The index is a table bucketed and sorted by digest, so joining a batch to it shuffles only the batch's
digests, never the index or the texts. Duplicates are partially aggregated before that shuffle.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from chatmere import files
from chatmere.llm.corpus import read_table
from chatmere.llm.selection import filter_retained_rows, text_key
from chatmere.scratch import Scratch, materialize, register_cleanup

# The table's directory name encodes its bucket count, which all later readers must also use.
LAYOUT_PREFIX = "buckets-"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of a text with ASCII whitespace runs collapsed to one space. Null counts as empty."""
    normalized = regexp_replace(coalesce(text, lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """Persistent index with one `digest` and `keep_id` per distinct text. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, directory: str, buckets: int | None = None):
        """Open the index in `directory`, or create one with `buckets` (default: one per shuffle partition)."""
        existing_layouts = [
            name
            for name in files.list_visible_names(spark, directory)
            if name.startswith(LAYOUT_PREFIX)
        ]
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(
            existing_layouts[0].removeprefix(LAYOUT_PREFIX)
            if existing_layouts
            else requested_buckets
        )
        location = files.qualify_path(
            spark, f"{directory}/{LAYOUT_PREFIX}{self.buckets}"
        )
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        )
        files.make_directory(spark, location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )
        register_cleanup(self.close)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in the shared scratch directory."""
        return cls(spark, Scratch(spark, "digest-index").path())

    def close(self) -> None:
        """Drop the table from the catalog. Its files are kept, so the index can be reopened."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def read(self) -> DataFrame:
        """Refresh the table and return its current entries."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests.join(self.read().hint("merge"), "digest", "left_anti")

    def admit(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Append a batch's new digests to the index and flag which rows to keep.

        Returns `id`, `text_key`, `digest`, `keep_id`, `group_size` (within the batch) and `kept`.
        A text's `keep_id` is the id indexed by an earlier batch, or else its smallest integer id,
        with nulls last. If several rows share that id and text, only one is kept. Null text is
        treated as empty. The operation is idempotent: retrying a batch, e.g. after a failure, returns
        the same results and appends only missing entries. Texts are hashed in full, other columns
        are ignored, and an empty batch returns no rows.
        """
        digests = docs.select(
            col(id_column).cast("long").alias("id"),
            text_key(text_column).alias("text_key"),
            text_digest(text_column).alias("digest"),
        )
        rows = materialize(
            digests.withColumn("row", monotonically_increasing_id()), "digests"
        )
        sort_key = struct(col("id").isNull(), "id", "text_key", "row")
        groups = rows.groupBy("digest").agg(
            F.min(sort_key).alias("first"), count("*").alias("group_size")
        )
        # Materialize, or Spark would push the anti-join below the aggregation and shuffle every duplicate.
        groups = materialize(groups, "digest-groups")
        self._append_unseen(groups.select("digest", col("first.id").alias("keep_id")))
        # Reading this side from unbucketed files lets Spark split partitions skewed by a heavily duplicated text.
        indexed_groups = materialize(
            groups.join(self.read().hint("merge"), "digest"), "digest-owners"
        )
        is_kept = col("id").eqNullSafe(col("keep_id")) & (
            col("row") == col("first.row")
        )
        return rows.join(indexed_groups, "digest").select(
            "id", "text_key", "digest", "keep_id", "group_size", is_kept.alias("kept")
        )

    def drop_copies(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Index a batch and return its deduplicated rows with all their columns."""
        return filter_retained_rows(
            docs, self.admit(docs, id_column, text_column), id_column, text_column
        )

    def copy_to(self, directory: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to `directory` with one sorted file per bucket. `buckets` defaults to the current count.

        Every batch adds a file to each bucket, and each bucket is one join task, so copy a growing index
        periodically to compact or rebucket it. The source is unchanged. Rerunning adds only missing entries.
        """
        target_index = DigestIndex(self._spark, directory, buckets or self.buckets)
        target_index._append_unseen(self.read())
        return target_index

    def _append_unseen(self, entries: DataFrame) -> None:
        self.unseen(entries).repartition(self.buckets, "digest").write.insertInto(
            self._table
        )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates."""
    results = DigestIndex.temporary(spark).admit(
        read_table(spark, data_dir, "documents")
    )
    return results.select(
        col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DEDUP_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""
