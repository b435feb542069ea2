"""Audit replicas of WARC files using Merkle trees.

The leaves of an archive's tree are its records. A level-0 node hashes the records that start in one offset range,
and each higher node hashes ``fanout`` child nodes in order. Matching roots prove that two copies are identical.
Otherwise, only the children of mismatched nodes are compared, down to the damaged records.

Trees can be saved, so a later audit can compare files against an earlier snapshot, or against a replica at another
site, without rereading that replica.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.filesystem import HadoopPath
from tablewright.functions.columns import string_array_literal
from tablewright.llm.warc import read_records
from tablewright.operators.joins import Lookup
from tablewright.operators.reshape import union_all
from tablewright.runtime import checkpoint


@dataclass(frozen=True)
class MerkleTreeShape:
    """Tree layout with ``height`` range levels below the root. The default is balanced for archives up to 1 GiB."""

    range_bytes: int = 2**16
    fanout: int = 128
    height: int = 2


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for every archive in a set of replicas.

    ``records`` holds the leaves, and ``levels`` runs from the lowest ranges up to the roots. All have ``replica`` (an
    index into ``replicas``), ``archive``, ``digest`` and a ``parent`` index; nodes also have their own index, ``node``.
    """

    replicas: Sequence[str]
    records: DataFrame
    levels: Sequence[DataFrame]
    shape: MerkleTreeShape

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        replica_dirs: Mapping[str, str],
        shape: MerkleTreeShape = MerkleTreeShape(),
    ) -> "MerkleForest":
        """Build the trees from a mapping of replica name to directory, reading each file once."""
        records = union_all(
            read_records(spark, replica_dir).withColumn("replica", F.lit(index))
            for index, replica_dir in enumerate(replica_dirs.values())
        )
        records = checkpoint(
            records.withColumn("parent", F.floor(F.col("offset") / shape.range_bytes))
        )
        nodes = records.withColumns(
            {"node": F.col("offset"), "digest": F.concat_ws("+", "length", "digest")}
        )
        levels = []
        for level in range(shape.height + 1):
            parent = (
                F.floor(F.col("node") / shape.fanout)
                if level < shape.height - 1
                else F.lit(0).cast("long")
            )
            nodes = checkpoint(
                _hash_children(nodes, level).withColumn("parent", parent)
            )
            levels.append(nodes)
        return cls(list(replica_dirs), records, levels, shape)

    @classmethod
    def together(cls, forests: Sequence["MerkleForest"]) -> "MerkleForest":
        """The replicas of all the forests, in order. They must have one shape and different names."""
        replicas = [name for forest in forests for name in forest.replicas]
        if len({forest.shape for forest in forests}) != 1:
            raise ValueError("only trees of one shape can be compared")
        if len(set(replicas)) < len(replicas):
            raise ValueError(
                f"replicas need different names, but are called {replicas}"
            )
        replica_offsets = list(
            accumulate((len(forest.replicas) for forest in forests), initial=0)
        )
        records, *levels = (
            union_all(
                table.withColumn("replica", F.col("replica") + offset)
                for table, offset in zip(tables, replica_offsets)
            )
            for tables in zip(*([forest.records, *forest.levels] for forest in forests))
        )
        return cls(replicas, records, levels, forests[0].shape)

    def save(self, path: str) -> None:
        """Save to a new directory. The manifest is written last, so an interrupted save cannot be loaded."""
        self.records.write.parquet(f"{path}/records")
        for level, nodes in enumerate(self.levels):
            nodes.write.parquet(f"{path}/level{level}")
        manifest = {"replicas": list(self.replicas), "shape": asdict(self.shape)}
        HadoopPath(self.records.sparkSession, f"{path}/manifest.json").write_text(
            json.dumps(manifest, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MerkleForest":
        """Load a forest previously saved to ``path``."""
        manifest = json.loads(HadoopPath(spark, f"{path}/manifest.json").read_text())
        shape = MerkleTreeShape(**manifest["shape"])
        levels = [
            spark.read.parquet(f"{path}/level{level}")
            for level in range(shape.height + 1)
        ]
        return cls(
            manifest["replicas"], spark.read.parquet(f"{path}/records"), levels, shape
        )

    def roots(self) -> DataFrame:
        """Return each root's ``replica``, ``archive`` and ``digest``, all a site must send to verify its copy."""
        return self.levels[-1].select(
            self._name(F.col("replica")).alias("replica"), "archive", "digest"
        )

    def suspect_records(self) -> DataFrame:
        """Return the records in every offset range that differs between replicas or is missing from one."""
        candidates = self.levels[-1]
        for children in [*reversed(self.levels[:-1]), self.records]:
            is_mismatch = (F.count("*") < len(self.replicas)) | (
                F.min("digest") != F.max("digest")
            )
            nodes = candidates.groupBy("archive", F.col("node").alias("parent")).agg(
                is_mismatch.alias("differs")
            )
            candidates = (
                Lookup.of(nodes.filter("differs"), ["archive", "parent"])
                .attach(children)
                .filter("differs")
            )
        return candidates.drop("differs")

    def findings(self) -> DataFrame:
        """Return one row for each record and replica that fails the audit.

        ``status`` is ``corrupt`` (different bytes), ``missing``, ``unexpected`` (absent from most replicas) or
        ``moved`` (correct bytes at a different offset, e.g. after a lost record). ``offset`` and ``length`` locate the
        record in ``replica``; ``good_replica``, ``good_offset`` and ``good_length`` locate a copy to repair it from.

        The reference copy is chosen by whether it matches its own block digest, then by how common it is, then by
        replica order. Records are matched by ID, or by content if they have none; duplicate IDs are matched in order.
        Records may be empty or very long. Identical replicas, and replicas without files, produce no rows.
        """
        record_key = F.coalesce("record_id", "digest").alias("identity")
        occurrence = F.row_number().over(
            Window.partitionBy("replica", "archive", record_key).orderBy("offset")
        )
        copy = F.struct(
            "replica", "offset", "length", "digest", "intact", "record_id", "target_uri"
        )
        copies = self.suspect_records().select(
            "archive", record_key, occurrence.alias("occurrence"), copy.alias("copy")
        )
        records = copies.groupBy("archive", "identity", "occurrence").agg(
            F.collect_list("copy").alias("copies")
        )

        has_majority = 2 * F.size("copies") + F.array_contains(
            "copies.replica", 0
        ).cast("int") > len(self.replicas)
        records = records.withColumn(
            "good", F.when(has_majority, _select_best_replica(F.col("copies")))
        )
        records = records.withColumn(
            "replica", F.explode(F.sequence(F.lit(0), F.lit(len(self.replicas) - 1)))
        )
        records = records.withColumn(
            "own", F.get(F.filter("copies", lambda x: x.replica == F.col("replica")), 0)
        )
        return records.select(
            "archive",
            self._name(F.col("replica")).alias("replica"),
            _replica_status(F.col("own"), F.col("good")).alias("status"),
            *(
                F.coalesce(f"good.{name}", f"own.{name}").alias(name)
                for name in ("record_id", "target_uri")
            ),
            "own.offset",
            "own.length",
            self._name(F.col("good.replica")).alias("good_replica"),
            F.col("good.offset").alias("good_offset"),
            F.col("good.length").alias("good_length"),
        ).dropna(subset="status")

    def _name(self, replica_index: Column) -> Column:
        return string_array_literal(self.replicas)[replica_index]


def audit_replicas(
    spark: SparkSession,
    replica_dirs: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Find all damaged records in the given replica directories; see ``MerkleForest.findings``."""
    return MerkleForest.of(spark, replica_dirs, shape).findings()


def _hash_children(children: DataFrame, level: int) -> DataFrame:
    sorted_children = F.sort_array(F.collect_list(F.struct("node", "digest")))
    entries = F.transform(
        sorted_children, lambda child: F.concat_ws(":", child.node, child.digest)
    )
    hash_input = F.concat_ws(",", F.lit(level), entries)
    nodes = children.groupBy("replica", "archive", "parent").agg(
        F.sha2(hash_input, 256).alias("digest")
    )
    return nodes.withColumnRenamed("parent", "node")


def _select_best_replica(copies: Column) -> Column:
    def ranking_key(copy: Column) -> Column:
        identical_copies = F.filter(
            copies,
            lambda other: (other.digest == copy.digest) & (other.length == copy.length),
        )
        return F.struct(
            F.coalesce(copy.intact, F.lit(False)).alias("intact"),
            F.size(identical_copies).alias("same_bytes"),
            F.size(
                F.filter(identical_copies, lambda other: other.offset == copy.offset)
            ).alias("same_place"),
            (-copy.replica).alias("precedence"),
            copy.alias("copy"),
        )

    return F.array_max(F.transform(copies, ranking_key))["copy"]


def _replica_status(actual: Column, expected: Column) -> Column:
    return (
        F.when(expected.isNull(), F.when(actual.isNotNull(), "unexpected"))
        .when(actual.isNull(), "missing")
        .when(
            (actual.digest != expected.digest) | (actual.length != expected.length),
            "corrupt",
        )
        .when(actual.offset != expected.offset, "moved")
    )
