"""Tests that the fixity audit locates corruption injected into synthetic WARC files."""

import gzip
import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import inline, lit

from farehouse.llm.fixity import MerkleTrees, TreeShape, audit_replica, build_trees
from farehouse.llm.warc import hash_ranges, list_archives
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import sha256

TREE_SHAPE = TreeShape(range_bytes=512, fan_out=3, height=3)


def make_warc_record(record_id: int, size: int = 300, seed: int = 0) -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:test:{record_id}>\r\ncontent-length: {size}\r\n\r\n"
    return (
        header.encode()
        + random.Random(f"{record_id}/{seed}").randbytes(size)
        + b"\r\n\r\n"
    )


def zipped(content: bytes) -> bytes:
    return gzip.compress(content, mtime=0)


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def write(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir()
    for name, content in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


UNCOMPRESSED_RECORDS = [make_warc_record(record_id) for record_id in range(40)]
GZIP_MEMBERS = [zipped(record) for record in UNCOMPRESSED_RECORDS]
ARCHIVE_BYTES = b"".join(GZIP_MEMBERS)
MEMBER_OFFSETS = list(accumulate(map(len, GZIP_MEMBERS), initial=0))

REFERENCE_FILES = dict.fromkeys(
    [
        "sub/a b+%.warc.gz",
        "cut.warc.gz",
        "flip.warc.gz",
        "gone.warc.gz",
        "slip.warc.gz",
    ],
    ARCHIVE_BYTES,
)
REFERENCE_FILES |= {
    "tail.warc.gz": ARCHIVE_BYTES,
    "edit.warc": b"".join(UNCOMPRESSED_RECORDS),
}
CORRUPTED_FILES = {
    "sub/a b+%.warc.gz": ARCHIVE_BYTES,
    "cut.warc.gz": ARCHIVE_BYTES[: MEMBER_OFFSETS[38] + 9],
    "flip.warc.gz": flip_bit(ARCHIVE_BYTES, MEMBER_OFFSETS[18] - 20),
    "gone.warc.gz": b"",
    "slip.warc.gz": ARCHIVE_BYTES[: MEMBER_OFFSETS[37] + 50]
    + ARCHIVE_BYTES[MEMBER_OFFSETS[37] + 51 :],
    "tail.warc.gz": ARCHIVE_BYTES + b"stray bytes" + zipped(make_warc_record(77)),
    "edit.warc": b"".join(
        [
            *UNCOMPRESSED_RECORDS[:5],
            make_warc_record(5, seed=1),
            *UNCOMPRESSED_RECORDS[6:],
        ]
    ),
    "new.warc": b"no record at all",
}


@pytest.fixture(scope="module")
def trees(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("replicas")
    replica_dirs = write(root / "trusted [1]", REFERENCE_FILES), write(
        root / "damaged", CORRUPTED_FILES
    )
    return [
        build_trees(list_archives(spark, directory), TREE_SHAPE, split_bytes)
        for directory, split_bytes in zip(replica_dirs, (2048, 5000))
    ]


@pytest.fixture(scope="module")
def findings(trees):
    return audit_replica(*trees).collect()


def test_reports_status_for_every_file(findings):
    expected = dict.fromkeys(CORRUPTED_FILES, "corrupt") | {
        "sub/a b+%.warc.gz": "intact",
        "gone.warc.gz": "missing",
    }
    assert {
        row.file: row.status for row in findings if row.scope == "file"
    } == expected | {"new.warc": "extra"}


def test_reported_ranges_match_byte_level_diff(findings):
    def read_range(files: dict[str, bytes], name: str, offset: int) -> bytes:
        return files.get(name, b"")[offset : offset + TREE_SHAPE.range_bytes]

    locations = [
        (name, offset)
        for name in CORRUPTED_FILES
        for offset in range(0, 20_000, TREE_SHAPE.range_bytes)
    ]
    mismatches = sorted(
        location
        for location in locations
        if read_range(REFERENCE_FILES, *location)
        != read_range(CORRUPTED_FILES, *location)
    )
    assert (
        sorted((row.file, row.offset) for row in findings if row.scope == "range")
        == mismatches
    )


def test_identifies_corrupted_records(findings):
    records = [row for row in findings if row.scope == "record"]
    assert sorted(
        (row.file, int(row.record_id[10:-1]), row.status) for row in records
    ) == [
        *[("cut.warc.gz", record_id, "lost") for record_id in (38, 39)],
        ("edit.warc", 5, "altered"),
        ("flip.warc.gz", 17, "lost"),
        *[("gone.warc.gz", record_id, "lost") for record_id in range(40)],
        *[
            ("slip.warc.gz", *finding)
            for finding in ((37, "lost"), (38, "moved"), (39, "moved"))
        ],
        ("tail.warc.gz", 77, "extra"),
    ]
    assert [(row.offset, row.length) for row in records if "flip" in row.file] == [
        (MEMBER_OFFSETS[17], len(GZIP_MEMBERS[17]))
    ]


def test_skips_matching_subtrees_and_rejects_mismatched_shapes(trees):
    reference = trees[0]
    tampered = MerkleTrees(
        reference.leaves.withColumn("hash", lit(b"other")), reference.nodes, TREE_SHAPE
    )
    assert collect_sorted_rows(
        audit_replica(reference, tampered), "scope", "status"
    ) == [("file", "intact")] * len(REFERENCE_FILES)
    with pytest.raises(ValueError, match="shapes"):
        audit_replica(
            reference, MerkleTrees(reference.leaves, reference.nodes, TreeShape())
        )


@pytest.mark.parametrize(("name", "stored"), [("a.warc", bytes), ("a.warc.gz", zipped)])
def test_records_are_reported_exactly_once_across_split_boundaries(
    spark, tmp_path, name, stored
):
    records = [
        make_warc_record(1, 0),
        make_warc_record(2, 300_000),
        make_warc_record(3),
        make_warc_record(3),
        b"WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    listing_df = list_archives(
        spark, write(tmp_path / "replica", {name: b"".join(map(stored, records))})
    )
    dirty_listing_df = (
        listing_df.union(listing_df)
        .union(listing_df.withColumn("uri", lit(None)))
        .withColumn("start", lit("clash"))
    )
    records_df = hash_ranges(dirty_listing_df, 4096, 8192).select(inline("records"))
    offsets = accumulate((len(stored(record)) for record in records), initial=0)
    assert collect_sorted_rows(records_df, "offset", "digest") == [
        (offset, bytes.fromhex(sha256(record)))
        for offset, record in zip(offsets, records)
    ]


def test_empty_replicas_have_no_findings(spark, tmp_path):
    empty_trees = build_trees(list_archives(spark, str(tmp_path)))
    assert audit_replica(empty_trees, empty_trees).isEmpty()
