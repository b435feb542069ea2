from tablewright.llm.__main__ import main
from tests.support import collect_sorted_rows


def test_report_command_writes_parquet(spark, documents, tmp_path):
    documents(["a", "a"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(["exact-copies", str(tmp_path), str(tmp_path / "report")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")).select("doc_id", "kept")
    ) == [(0, False), (1, True)]


def test_audit_command_reports_corrupt_replica(spark, tmp_path):
    # Two synthetic WARC records that differ in their content block.
    for replica in ("east", "west"):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "a.warc").write_text(
            f"WARC/1.1\r\nWARC-Record-ID: <1>\r\n\r\n{replica}\r\n\r\n"
        )
    main(["audit", *(str(tmp_path / name) for name in ("east", "west", "findings"))])
    findings_df = spark.read.parquet(str(tmp_path / "findings")).select(
        "archive", "replica", "status"
    )
    assert collect_sorted_rows(findings_df) == [
        ("a.warc", str(tmp_path / "west"), "corrupt")
    ]


def test_audit_command_checks_replica_against_saved_merkle_trees(spark, tmp_path):
    replica_dir, trees_dir, findings_dir = (
        tmp_path / name for name in ("replica", "trees", "findings")
    )
    replica_dir.mkdir()
    # Write a synthetic record, then modify it in place after saving its Merkle tree.
    (replica_dir / "a.warc").write_text(
        "WARC/1.1\r\nWARC-Record-ID: <1>\r\n\r\nsound\r\n\r\n"
    )
    main(["seal", str(replica_dir), str(trees_dir)])
    (replica_dir / "a.warc").write_text(
        "WARC/1.1\r\nWARC-Record-ID: <1>\r\n\r\nwound\r\n\r\n"
    )
    main(["audit", "--sealed", str(trees_dir), str(replica_dir), str(findings_dir)])
    findings_df = spark.read.parquet(str(findings_dir)).select(
        "replica", "status", "good_replica"
    )
    assert collect_sorted_rows(findings_df) == [
        (str(replica_dir), "corrupt", str(trees_dir))
    ]
