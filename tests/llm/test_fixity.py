"""Tests for WARC fixity checks, using synthetic pages and simulated archive corruption."""

import gzip
import hashlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import pytest

from tablewright.llm.fixity import MerkleForest, MerkleTreeShape, audit_replicas
from tablewright.llm.warc import build_warc_records, read_records, write_archives
from tests.llm.documents import generate_text
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string, archive int"
SMALL_TREE_SHAPE = MerkleTreeShape(range_bytes=1000, fanout=3, height=3)


def make_warc_record(record_id: int) -> bytes:
    block = generate_text(record_id, 30).encode() + b"\xff\x00\r\n\r\n"
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(block)}\r\n"
    )
    header += f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [make_warc_record(record_id) for record_id in range(100)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
VALID_ARCHIVE = b"".join(RECORDS)


def archive_with_bit_flip(position: int) -> bytes:
    return (
        VALID_ARCHIVE[:position]
        + bytes([VALID_ARCHIVE[position] ^ 1])
        + VALID_ARCHIVE[position + 1 :]
    )


@pytest.fixture
def replicas(tmp_path):
    def write_replicas(**files_by_replica: dict[str, bytes]) -> dict[str, str]:
        for replica, files in files_by_replica.items():
            (tmp_path / replica).mkdir()
            for name, content in files.items():
                (tmp_path / replica / name).parent.mkdir(exist_ok=True)
                (tmp_path / replica / name).write_bytes(content)
        return {replica: str(tmp_path / replica) for replica in files_by_replica}

    return write_replicas


def test_record_offsets_are_exact_across_input_splits(spark, replicas):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1777")
    records_df = read_records(
        session, replicas(only={"2024/a.warc": VALID_ARCHIVE})["only"]
    )
    expected = [
        ("2024/a.warc", OFFSETS[i], len(RECORDS[i]), f"<{i}>", True) for i in range(100)
    ]
    assert (
        collect_sorted_rows(
            records_df.select("archive", "offset", "length", "record_id", "intact")
        )
        == expected
    )


def test_edge_case_pages_are_written_as_valid_records(spark, frame, tmp_path):
    pages = [
        (1, "http://a/\r\n", "é\r\n\r\n", 0),
        (None, None, None, None),
        (2, "u", "", 0),
        (2, "u", "", 0),
    ]
    pages.append((3, "long", generate_text(0, 100_000), 0))
    write_archives(
        build_warc_records(
            frame(PAGES_SCHEMA, pages).coalesce(1), "2024-01-01T00:00:00Z", 3
        ),
        str(tmp_path / "out"),
    )
    contents = {
        path.parent.name: gzip.decompress(path.read_bytes())
        for path in Path(tmp_path).rglob("*.gz")
    }
    records = collect_sorted_rows(
        read_records(spark, str(tmp_path / "out")).select(
            "archive", "offset", "length", "intact"
        )
    )
    assert len(contents) == 2 and sum(row[2] for row in records) == sum(
        map(len, contents.values())
    )
    for (archive, offset, length, intact), (_, _, html, _) in zip(
        records, pages, strict=True
    ):
        header, block = contents[f"archive={archive}"][offset : offset + length].split(
            b"\r\n\r\n", 1
        )
        assert intact and block == (html or "").encode() + b"\r\n\r\n"
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )


def test_only_subtree_with_bit_flip_is_traversed(spark, replicas):
    corrupted_archive = archive_with_bit_flip(OFFSETS[62] - 20)
    replica_dirs = replicas(
        east={"a": corrupted_archive, "b": VALID_ARCHIVE},
        west={"a": VALID_ARCHIVE, "b": VALID_ARCHIVE},
    )
    forest = MerkleForest.of(spark, replica_dirs, SMALL_TREE_SHAPE)
    roots = {
        (replica, archive): digest
        for replica, archive, digest in collect_sorted_rows(forest.roots())
    }
    assert (
        roots["east", "a"] != roots["west", "a"]
        and roots["east", "b"] == roots["west", "b"]
    )
    suspect_records = collect_sorted_rows(
        forest.suspect_records().select("archive", "offset").distinct()
    )
    assert suspect_records == [
        ("a", offset) for offset in OFFSETS if offset // 1000 == OFFSETS[61] // 1000
    ]
    location = (OFFSETS[61], len(RECORDS[61]))
    assert collect_sorted_rows(forest.findings()) == [
        ("a", "east", "corrupt", "<61>", None, *location, "west", *location)
    ]


def test_each_corruption_type_is_attributed_to_minority_replica(spark, replicas):
    corrupted_files = {
        "header": archive_with_bit_flip(OFFSETS[5] + 7),
        "cut": VALID_ARCHIVE[: OFFSETS[99] - 9],
        "lost": b"".join(RECORDS[:98] + RECORDS[99:]),
        "repeated": VALID_ARCHIVE + RECORDS[99],
        "swapped": b"".join([RECORDS[1], RECORDS[0], *RECORDS[2:]]),
        "emptied": b"",
        "torn.gz": gzip.compress(RECORDS[0])[:40],
    }
    valid_files = dict.fromkeys(corrupted_files, VALID_ARCHIVE) | dict.fromkeys(
        ["emptied", "absent"], RECORDS[0]
    )
    valid_files["torn.gz"] = gzip.compress(RECORDS[0])
    findings = collect_sorted_rows(
        audit_replicas(
            spark,
            replicas(first=corrupted_files, second=valid_files, third=valid_files),
            SMALL_TREE_SHAPE,
        )
    )
    assert {row[1] for row in findings} == {"first"}
    assert [
        (archive, status, record_id) for archive, _, status, record_id, *_ in findings
    ] == [
        ("absent", "missing", "<0>"),
        ("cut", "corrupt", "<98>"),
        ("cut", "missing", "<99>"),
        ("emptied", "missing", "<0>"),
        ("header", "corrupt", "<5>"),
        ("lost", "missing", "<98>"),
        ("lost", "moved", "<99>"),
        ("repeated", "unexpected", "<99>"),
        ("swapped", "moved", "<0>"),
        ("swapped", "moved", "<1>"),
        ("torn.gz", "missing", "<0>"),
    ]


def test_empty_input_produces_no_findings(spark, frame, tmp_path):
    replica_dirs = {name: str(tmp_path / name) for name in ("east", "west")}
    for replica_dir in replica_dirs.values():
        write_archives(
            build_warc_records(frame(PAGES_SCHEMA, []), "2024-01-01T00:00:00Z"),
            replica_dir,
        )
    assert collect_sorted_rows(audit_replicas(spark, replica_dirs)) == []


def test_saved_trees_detect_corruption_shared_by_all_replicas(
    spark, replicas, tmp_path
):
    corrupted_files = {"a": archive_with_bit_flip(OFFSETS[62] - 20)}
    replica_dirs = replicas(
        then={"a": VALID_ARCHIVE}, east=corrupted_files, west=corrupted_files
    )
    MerkleForest.of(spark, {"then": replica_dirs.pop("then")}, SMALL_TREE_SHAPE).save(
        str(tmp_path / "trees")
    )
    saved = MerkleForest.load(spark, str(tmp_path / "trees"))
    current = MerkleForest.of(spark, replica_dirs, SMALL_TREE_SHAPE)
    findings_df = (
        MerkleForest.together([saved, current])
        .findings()
        .select("replica", "status", "offset", "good_replica")
    )
    assert collect_sorted_rows(findings_df) == [
        (replica, "corrupt", OFFSETS[61], "then") for replica in ("east", "west")
    ]
    with pytest.raises(ValueError, match="different names"):
        MerkleForest.together([saved, saved])
    with pytest.raises(ValueError, match="one shape"):
        MerkleForest.together([saved, replace(current, shape=MerkleTreeShape())])
