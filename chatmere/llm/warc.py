"""Write pages to sharded WARC archives and read them back.

Output is byte-for-byte deterministic: shard bounds, record ids and file names derive from the
content, never from partitioning, randomness or the clock. Each file is written under a temporary
name and renamed once complete, so task retries are idempotent. The archive is committed when its
manifest is renamed into place, and readers open only the files listed in the manifest.
"""

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    pmod,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chatmere import files
from chatmere.llm.batches import CHUNK_BYTES
from chatmere.llm.corpus import read_table
from chatmere.llm.warc_records import (
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch, materialize

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 2**27
TARGET_SHARD_BYTES = 2**29
# At MOST_SHARDS, shards grow in size instead. This cap and the key length limit bound the collected sample.
FEWEST_SHARDS, MOST_SHARDS = 16, 2**15
SAMPLE_KEYS_PER_SHARD = 16
KEY_URL_BYTES = 96
HEADER_BYTES = 500

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, shard bigint, pages bigint, bytes bigint, sha256 string"
PAGE_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    shard_bytes: int = TARGET_SHARD_BYTES,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a directory shared by all executors.

    Records are sorted by URL prefix, then by id. A file rolls over once its compressed size reaches
    `file_bytes`. Identical payloads of at least `revisit_bytes` are deduplicated: the row with the largest
    id becomes the response and the rest, including duplicates of that row, become revisits. Null html is
    an empty payload, a null id stays null, and a null or empty URL becomes `about:blank`. Whitespace and
    non-ASCII characters in URLs are percent-encoded. Payloads are never truncated, and other columns are
    ignored. Empty input produces an empty manifest. Raises FileExistsError if the directory already holds
    a committed archive.
    """
    spark = pages.sparkSession
    if MANIFEST in files.list_visible_names(spark, archive_dir):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    files.make_directory(spark, archive_dir)
    archive_uri = files.qualify_path(spark, archive_dir)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            members = _iter_gzip_members(shard_rows, captured_at)
            # Each iteration starts a new file, which consumes the same iterator until the file is full.
            for file_index, first_member in enumerate(members):
                name = f"part-{shard:05d}-{file_index:05d}"
                entry = _write_file(
                    archive_uri,
                    name,
                    chain([first_member], members),
                    captured_at,
                    file_bytes,
                )
                yield pa.RecordBatch.from_pylist(
                    [{"file": entry.pop("file"), "shard": shard, **entry}]
                )

    pending_path = f"{archive_dir}/{MANIFEST}-{uuid.uuid4().hex}.pending"
    sorted_df = _range_partition_records(
        _pages_to_records(pages), revisit_bytes, shard_bytes
    )
    sorted_df.mapInArrow(write_shards, MANIFEST_SCHEMA).write.json(pending_path)
    fs, source = files.resolve_path(spark, pending_path)
    if not fs.rename(source, files.resolve_path(spark, f"{archive_dir}/{MANIFEST}")[1]):
        raise OSError(f"the manifest of {archive_dir} could not be committed")


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per file in a committed archive, with its shard, page count, size and SHA-256."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{archive_dir}/{MANIFEST}")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a committed archive as `PAGE_RECORD_SCHEMA` rows. Fails if a record is corrupt or missing.

    A revisit record has a null `payload`, but carries the size and SHA-1 of the payload it refers to.
    """
    archive_uri = files.qualify_path(spark, archive_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(archive_uri, entry)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest_df = read_manifest(spark, archive_dir).repartition(n_partitions, "file")
    return manifest_df.mapInArrow(read_files, from_arrow_schema(PAGE_RECORD_SCHEMA))


def _pages_to_records(pages: DataFrame) -> DataFrame:
    payload = coalesce(F.col("html").cast("binary"), lit(b""))
    records = pages.select(
        F.col("page_id").cast("long").alias("id"), "url", payload.alias("payload")
    )
    url_prefix = substring(coalesce("url", lit("")).cast("binary"), 1, KEY_URL_BYTES)
    tiebreakers = (
        zeroifnull("id"),
        xxhash64(F.col("id").isNull(), F.col("url").isNull(), "url", "payload"),
    )
    key = concat(
        url_prefix,
        lit(b"\0"),
        *[unhex(lpad(F.hex(col), 16, "0")) for col in tiebreakers],
    )
    return records.withColumns(
        {"key": key, "size": octet_length("payload").cast("long")}
    )


def _range_partition_records(
    records: DataFrame, revisit_bytes: int, shard_bytes: int
) -> DataFrame:
    """Range-partition and sort records by `key`, with one `shard` per partition.

    A record's revisit target, if any, is a separate row sorted just before it. This keeps payloads out
    of joins, no matter how many duplicates there are.
    """
    with Scratch(records.sparkSession, "warc-plan") as scratch:
        metadata_df = scratch.save(
            records.withColumn("digest", unhex(sha2("payload", 256))).drop("payload")
        )
        revisit_targets = materialize(
            _find_revisit_targets(metadata_df.where(F.col("size") >= revisit_bytes)),
            "warc-referrals",
        )
        bounds = _compute_shard_bounds(
            metadata_df.withColumn("weight", F.col("size") + HEADER_BYTES), shard_bytes
        )

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    hashed_df = records.withColumn("sha1", unhex(sha1("payload")))
    sharded_df = hashed_df.unionByName(
        revisit_targets, allowMissingColumns=True
    ).withColumn("shard", assign_shard("key"))
    partitioned_df = sharded_df.repartitionById(len(bounds) + 1, "shard")
    return partitioned_df.sortWithinPartitions("key", F.col("original").isNull())


def _find_revisit_targets(metadata_df: DataFrame) -> DataFrame:
    """Map each `key` with a duplicated payload to the `original` record that stores the payload."""
    digest_counts = metadata_df.groupBy("digest").agg(
        F.max(struct("id", "key", "url")).alias("original"), count("*").alias("n")
    )
    return (
        null_safe_join(metadata_df, digest_counts.where("n > 1"), ["digest"])
        .select("key", "original")
        .distinct()
    )


def _iter_gzip_members(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Yield a gzipped WARC record for each page in `rows`, which must be sorted by key."""
    for _, group in groupby(rows, itemgetter("key")):
        first_row = next(group)
        pages = group if first_row["original"] else chain([first_row], group)
        for duplicate_index, page in enumerate(pages):
            yield build_page_record(page, first_row["original"], duplicate_index, date)


def _compute_shard_bounds(weighted_df: DataFrame, shard_bytes: int) -> list[bytes]:
    """Compute boundary keys for shards of roughly equal weight, using a hash-based weighted sample."""
    total_weight = weighted_df.agg(zeroifnull(F.sum("weight"))).first()[0]
    n_shards = min(max(total_weight // shard_bytes + 1, FEWEST_SHARDS), MOST_SHARDS)
    stride = total_weight // (n_shards * SAMPLE_KEYS_PER_SHARD) + 1
    sample_df = (
        weighted_df.where(pmod(xxhash64("key"), stride) < F.col("weight"))
        .select("key")
        .distinct()
    )
    keys = sorted(sample_df.toArrow()["key"].to_pylist())
    return (
        sorted({keys[len(keys) * shard // n_shards] for shard in range(1, n_shards)})
        if keys
        else []
    )


def _write_file(
    archive_uri: str, name: str, members: Iterator[bytes], date: str, file_bytes: int
) -> dict:
    """Write records until the file reaches `file_bytes`, and return its manifest entry.

    The final name includes the content digest, so it can only overwrite an identical file.
    """
    fs, archive_dir = _resolve_filesystem(archive_uri)
    temp_path = f"{archive_dir}/.{name}-{uuid.uuid4().hex}.open"
    warcinfo = build_warcinfo_record(name, date)
    digest = hashlib.sha256(warcinfo)
    size = len(warcinfo)
    n_pages = 0
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as out:
        out.write(warcinfo)
        for member in members:
            out.write(member)
            digest.update(member)
            size, n_pages = size + len(member), n_pages + 1
            if size >= file_bytes:
                break
    final_name = f"{name}-{digest.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{archive_dir}/{final_name}")
    return {
        "file": final_name,
        "pages": n_pages,
        "bytes": size,
        "sha256": digest.hexdigest(),
    }


def _read_file(archive_uri: str, entry: dict) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = _resolve_filesystem(archive_uri)
    buffer, buffer_bytes, n_pages = [], 0, 0
    with fs.open_input_stream(
        f"{archive_dir}/{entry['file']}", compression=None
    ) as stream:
        for n_pages, page in enumerate(
            read_pages(gzip.GzipFile(fileobj=stream)), start=1
        ):
            buffer.append(page)
            if (
                buffer_bytes := buffer_bytes + HEADER_BYTES + page["payload_bytes"]
            ) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, PAGE_RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
    if n_pages != entry["pages"]:
        raise CorruptArchiveError(
            f"{entry['file']} holds {n_pages} pages, not {entry['pages']}"
        )
    yield pa.RecordBatch.from_pylist(buffer, PAGE_RECORD_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new archive, read it back, and return each record's metadata."""
    archive_dir = Scratch(spark, "warc").path()
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
