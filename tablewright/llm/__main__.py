"""Command-line interface for the corpus operators: write corpus reports or audit WARC file replicas."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import reports
from tablewright.llm.fixity import MerkleForest, MerkleTreeShape
from tablewright.session import build_session

REPORT_FUNCTIONS = {
    "toxicity": reports.toxicity_scores,
    "quality": reports.quality_scores,
    "exact-copies": reports.exact_copies,
    "near-copies": reports.near_copies,
    "personal-data": reports.personal_data_spans,
    "urls": reports.url_verdicts,
    "nearest-vectors": reports.nearest_vectors,
    "tokens": reports.token_round_trip,
    "packing": reports.packed_pieces,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, report_fn in REPORT_FUNCTIONS.items():
        report_parser = subparsers.add_parser(name, help=report_fn.__doc__)
        report_parser.add_argument("corpus", help="folder of the corpus tables")
        report_parser.add_argument(
            "output", help="new folder for the report, as Parquet"
        )
    audit_parser = subparsers.add_parser(
        "audit", help="Every record that differs between replicas of WARC files."
    )
    audit_parser.add_argument(
        "replicas", nargs="+", help="the folder of each replica, the most trusted first"
    )
    audit_parser.add_argument("output", help="new folder for the findings, as Parquet")
    audit_parser.add_argument(
        "--sealed",
        action="append",
        default=[],
        help="trees written by seal, trusted before replicas",
    )
    seal_parser = subparsers.add_parser(
        "seal", help="Save the Merkle trees of a replica for later audits."
    )
    seal_parser.add_argument("replica", help="folder of WARC files")
    seal_parser.add_argument("output", help="new folder for the trees")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tablewright.llm {args.command}"
    )
    if args.command == "seal":
        MerkleForest.of(spark, {args.output: args.replica}).save(args.output)
    elif args.command == "audit":
        _run_audit(spark, args.sealed, args.replicas).write.parquet(args.output)
    else:
        REPORT_FUNCTIONS[args.command](spark, args.corpus).write.parquet(args.output)


def _run_audit(
    spark: SparkSession, baseline_paths: Sequence[str], replica_paths: Sequence[str]
) -> DataFrame:
    baselines = [MerkleForest.load(spark, path) for path in baseline_paths]
    current_forest = MerkleForest.of(
        spark,
        {path: path for path in replica_paths},
        baselines[0].shape if baselines else MerkleTreeShape(),
    )
    return MerkleForest.together([*baselines, current_forest]).findings()


if __name__ == "__main__":
    main()
