"""Audit replicas of WARC archives with Merkle trees.

An archive's leaves are the digests of its records. Each internal node hashes, in order, the
children that start within a fixed offset range, so a corrupt record changes only its own path to
the root. An audit compares the roots and descends only into nodes that differ. A tree is an
ordinary table: store it at ingestion, and any replica can later be audited against it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levymill.llm.documents import digest
from levymill.llm.warc import read_records
from levymill.operators.joins import lookup_join
from levymill.storage import materialize

# Size of the byte range covered by one node at each level between the records and the root.
RANGE_BYTES = (128 * 1024, 4 * 1024**2, 128 * 1024**2)
RECORD_LEVEL, ROOT_LEVEL = 0, len(RANGE_BYTES) + 1

_SIDES = ("expected", "actual")


def _with_level(nodes: DataFrame, level: int) -> DataFrame:
    offset = F.col("offset")
    parent = (
        offset - offset % RANGE_BYTES[level] if level < len(RANGE_BYTES) else offset * 0
    )
    return nodes.withColumns({"level": F.lit(level), "parent": parent})


def build_merkle_trees(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a Merkle tree for each archive, with one row per node.

    Nodes have ``level``, ``offset``, ``length``, ``sha256`` and ``parent``. Level 0 also includes
    record metadata. Unreadable byte ranges are leaves too, so every byte is covered.
    """
    records = read_records(spark, archive_dir, with_content=False).drop("record_type")
    leaves = materialize(_with_level(records, RECORD_LEVEL))
    children = F.transform(
        F.sort_array(F.collect_list(F.struct("offset", "sha256"))),
        lambda child: F.concat_ws(":", child["offset"], F.hex(child["sha256"])),
    )
    nodes, internal_levels = leaves, []
    for level in range(RECORD_LEVEL + 1, ROOT_LEVEL + 1):
        parents = nodes.groupBy("archive", "parent").agg(
            F.sum("length").alias("length"),
            digest(F.concat_ws(",", F.lit(f"level {level}"), children)).alias("sha256"),
        )
        nodes = _with_level(parents.withColumnRenamed("parent", "offset"), level)
        internal_levels.append(nodes)
    return leaves.unionByName(
        materialize(reduce(DataFrame.union, internal_levels)), True
    )


def _align_nodes(nodes: DataFrame, *fields: str) -> DataFrame:
    """Pivot to one row per archive and offset, with nullable ``expected`` and ``actual`` nodes."""
    sides = [
        F.max(F.when(F.col("side") == side, F.struct(*fields))).alias(side)
        for side in _SIDES
    ]
    return nodes.groupBy("archive", "offset").agg(*sides)


def _digests_match() -> Column:
    return F.col("expected.sha256").eqNullSafe(F.col("actual.sha256"))


def _record_findings(leaves: DataFrame) -> DataFrame:
    """Classify the changed records under the mismatched branches."""

    def exists_on_both_sides(*keys: str) -> Column:
        digest_window = Window.partitionBy("archive", "sha256", *keys)
        return F.min("side").over(digest_window) != F.max("side").over(digest_window)

    flagged = leaves.withColumns(
        {"in_place": exists_on_both_sides("offset"), "moved": exists_on_both_sides()}
    )
    changed = flagged.filter(
        ~F.col("in_place") & (~F.col("moved") | (F.col("side") == "expected"))
    )
    finding = (
        F.when(F.col("actual.readable").eqNullSafe(False), "unreadable")
        .when(F.col("expected.moved") & F.isnull("actual"), "moved")
        .when(F.isnull("actual"), "missing")
        .when(F.isnull("expected") | F.col("expected.moved"), "unexpected")
        .otherwise("altered")
    )
    id_fields = ("record_id", "url")
    aligned = _align_nodes(changed, "sha256", "length", "readable", "moved", *id_fields)
    id_cols = [
        F.coalesce(f"expected.{name}", f"actual.{name}").alias(name)
        for name in id_fields
    ]
    return aligned.select(*_report_columns(finding), *id_cols)


def _report_columns(finding: Column) -> list[Column | str]:
    lengths = [F.col(f"{side}.length").alias(f"{side}_length") for side in _SIDES]
    digests = [
        F.lower(F.hex(f"{side}.sha256")).alias(f"{side}_sha256") for side in _SIDES
    ]
    return ["archive", "offset", finding.alias("finding"), *lengths, *digests]


def audit(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare a replica's trees with trusted ones and report a ``finding`` by archive and offset.

    An archive whose roots match has a single ``intact`` row. Otherwise, each affected offset has a
    row: ``altered`` (a different record is there), ``unreadable`` (bytes that are not a valid
    record), ``missing``, ``unexpected``, or ``moved`` (intact, but at another offset). If an
    archive is empty or absent on one side, all its records are missing or unexpected. Two empty
    directories produce no rows.
    """
    trees = expected.withColumn("side", F.lit("expected")).unionByName(
        actual.withColumn("side", F.lit("actual"))
    )

    def expand_mismatches(parents: DataFrame, level: int) -> DataFrame:
        mismatched = parents.filter(~_digests_match()).select(
            "archive", F.col("offset").alias("parent")
        )
        nodes = trees.filter(F.col("level") == level)
        return lookup_join(
            nodes, mismatched, ["archive", "parent"], how="left_semi", spread_by=[]
        )

    root_nodes = trees.filter(F.col("level") == ROOT_LEVEL)
    frontier = aligned_roots = materialize(_align_nodes(root_nodes, "sha256", "length"))
    for level in range(ROOT_LEVEL - 1, RECORD_LEVEL, -1):
        frontier = materialize(
            _align_nodes(expand_mismatches(frontier, level), "sha256").filter(
                ~_digests_match()
            )
        )
    intact = aligned_roots.filter(_digests_match()).select(
        *_report_columns(F.lit("intact"))
    )
    return _record_findings(expand_mismatches(frontier, RECORD_LEVEL)).unionByName(
        intact, True
    )
