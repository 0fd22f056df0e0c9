"""Tests for WARC archives: lossless round trips, deterministic output, and commits. Pages are synthetic."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from chatmere.llm import warc
from chatmere.llm.warc import (
    read_archive,
    read_manifest,
    warc_round_trip,
    write_archive,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table_rows,
)

PAGES = [
    (
        page_id,
        f"http://h{page_id % 3}.example/{page_id}",
        generate_text(150, page_id % 250),
    )
    for page_id in range(300)
]


def make_pages(spark, rows: list[tuple], parts: int = 2):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(parts)
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "key", "shard", "payload"], lit("theirs"))
    )


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def expected_records(rows: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads)
        if len(payload) >= 1000
    }
    return [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(make_pages(spark, PAGES), str(archive_dir), file_bytes=8000)
    return archive_dir


def test_round_trip_preserves_pages_and_digests(spark, data_dir):
    expected = expected_records(
        [tuple(row.values()) for row in table_rows(data_dir, "pages")]
    )
    assert_same_rows(warc_round_trip(spark, data_dir), expected)


def test_revisit_records_resolve_to_duplicate_with_highest_page_id(spark, written):
    records = read_archive(spark, str(written))
    metadata_df = records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(metadata_df, expected_records(PAGES))
    by_id = {row.record_id: row for row in records.collect()}
    restored = [
        (r.page_id, r.url, by_id[r.refers_to_record or r.record_id].payload.decode())
        for r in by_id.values()
    ]
    assert sorted(restored) == PAGES


def test_output_is_byte_identical_regardless_of_partitioning_and_row_order(
    spark, written, tmp_path
):
    write_archive(
        make_pages(spark, PAGES[::-1], parts=3), str(tmp_path), file_bytes=8000
    )
    assert read_archive_files(tmp_path) == read_archive_files(written)


def test_files_roll_over_by_compressed_size_in_url_order_and_match_manifest(
    spark, written
):
    files = read_archive_files(written)
    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    urls = [
        line.split()[1].decode()
        for line in lines
        if line.startswith(b"WARC-Target-URI")
    ]
    assert urls == sorted(url for _, url, _ in PAGES)
    assert len(files) > 32 and 8000 <= max(map(len, files.values())) < 9500
    assert all(
        zlib.decompressobj(31).decompress(data).count(b"WARC/1.1") == 1
        for data in files.values()
    )
    manifest_df = read_manifest(spark, str(written)).select("file", "bytes", "sha256")
    assert_same_rows(
        manifest_df,
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in files.items()
        ],
    )


def test_payloads_are_shuffled_once_and_duplicates_do_not_skew_shards(spark):
    rows = [
        (page_id, url, PAGES[0][2] if page_id % 2 else html)
        for page_id, url, html in PAGES
    ]
    partitioned_df = warc._range_partition_records(
        warc._pages_to_records(make_pages(spark, rows)),
        warc.MIN_REVISIT_BYTES,
        warc.TARGET_SHARD_BYTES,
    )
    plan = str(partitioned_df._jdf.queryExecution().executedPlan())
    assert plan.count("Exchange") == 1 and "Join" not in plan
    shard_counts = dict(
        partitioned_df.filter("original is not null").groupBy("shard").count().collect()
    )
    assert (
        sum(shard_counts.values()) > len(rows) / 2
        and max(shard_counts.values()) < len(rows) / 8
    )


def test_writes_one_record_per_edge_case_page(spark, tmp_path):
    large_html = "é" * 500
    rows = [
        (-i, None, html)
        for i, html in enumerate(
            [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n", "x" * 999] * 2
        )
    ]
    write_archive(
        make_pages(
            spark,
            [*rows, *[(1, "a b\r\nX: é", large_html)] * 2, (None, "", large_html)],
        ),
        str(tmp_path),
    )
    records = read_archive(spark, str(tmp_path))
    digest = hashlib.sha1(large_html.encode()).hexdigest()
    large_html_records = [
        (1, 1000, digest, "response", None),
        (1, 1000, digest, "revisit", 1),
        (None, 1000, digest, "revisit", 1),
    ]
    metadata_df = records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(metadata_df, expected_records(rows) + large_html_records)
    actual = records.select("url", "record_id").collect()
    assert {row.url for row in actual} == {"about:blank", "a%20b%0D%0AX:%20%C3%A9"}
    assert len({row.record_id for row in actual}) == len(actual)


def test_commit_requires_manifest_and_rerun_ignores_uncommitted_files(spark, tmp_path):
    archive_dir = str(tmp_path)
    rerun_pages = make_pages(spark, PAGES[:5])
    write_archive(make_pages(spark, PAGES[:9]), archive_dir)
    (tmp_path / "manifest").rename(tmp_path / "manifest-of-a-failed-run.pending")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, archive_dir)
    write_archive(rerun_pages, archive_dir)
    assert read_archive(spark, archive_dir).count() == 5
    with pytest.raises(FileExistsError):
        write_archive(rerun_pages, archive_dir)

    # Deliberately corrupt the archive to trigger digest validation errors.
    corrupt_file = tmp_path / read_manifest(spark, archive_dir).first().file
    corrupt_file.write_bytes(
        gzip.compress(
            gzip.decompress(corrupt_file.read_bytes()).replace(b"200 OK", b"200 NO")
        )
    )
    with pytest.raises(Exception, match="does not match its digests"):
        read_archive(spark, archive_dir).count()
