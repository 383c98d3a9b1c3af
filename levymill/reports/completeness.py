"""Completeness checks for duplicate and missing sales data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions.aggregates import fingerprint, total
from levymill.operators.containment import find_contained_sets
from levymill.operators.joins import lookup_join
from levymill.operators.placements import filter_placed_intervals
from levymill.reports.returns import RETURN_KEY
from levymill.storage import materialize

# Order lines are duplicates if their raw export values match on these columns.
LINE_CONTENT_COLUMNS = (
    "txn_date",
    "device_number",
    "sku",
    "product_desc",
    "qty",
    "net_sales",
    "txn_status",
)


def _content_digest() -> Column:
    """Hash a line's content with SHA-256, truncated to 128 bits.

    Length prefixes disambiguate field boundaries and nulls.
    """
    values = [F.col(name).cast("string") for name in LINE_CONTENT_COLUMNS]
    lengths = [
        F.coalesce(F.octet_length(value), F.lit(-1)).cast("string") for value in values
    ]
    return F.unhex(F.substring(F.sha2(F.concat_ws("|", *lengths, *values), 256), 1, 32))


def _build_content_blocks(orders: DataFrame) -> DataFrame:
    """Group each file's distinct lines into blocks by the exact set of files that contain them.

    ``member`` is a fingerprint of that set, or null for lines unique to one file. ``weight`` is the
    distinct line count, and ``lines`` is a fingerprint of the lines and their counts in the file.
    Pre-aggregating duplicates limits each window partition to one row per file, which avoids skew.
    """
    content_window = Window.partitionBy("content")
    is_shared = F.count("*").over(content_window) > 1
    return (
        orders.groupBy("source_file", _content_digest().alias("content"))
        .agg(F.count("*").alias("repeats"), F.min("received_at").alias("received_at"))
        .withColumn(
            "member", F.when(is_shared, fingerprint("source_file", over=content_window))
        )
        .groupBy("source_file", "member")
        .agg(
            F.count("*").alias("weight"),
            fingerprint("content", "repeats").alias("lines"),
            F.min("received_at").alias("received_at"),
        )
    )


def _find_duplicate_content(
    orders: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the files that share any line, and the content sets that duplicate an earlier one.

    Files with identical lines share a ``set_id`` and are compared only once. The second DataFrame
    has the ``set_id``, the containing set's ``holder_id`` and ``first`` arrival, and the ``shared``
    line count. A set received more than once is also paired with itself.
    """
    blocks = materialize(_build_content_blocks(orders))
    files = materialize(
        blocks.groupBy("source_file")
        .agg(
            F.struct(F.min("received_at").alias("at"), "source_file").alias("arrival"),
            fingerprint("lines").alias("set_id"),
            F.sum("weight").alias("size"),
            F.count("member").alias("shared_blocks"),
        )
        .filter(F.col("shared_blocks") > 0)
        .drop("shared_blocks")
    )
    sets = materialize(
        files.groupBy("set_id", "size").agg(
            F.min("arrival").alias("first"), F.max("arrival").alias("last")
        )
    )
    containing_sets = sets.select(F.col("set_id").alias("holder_id"), "first")

    def filter_by_arrival_order(pairs: DataFrame) -> DataFrame:
        pairs = lookup_join(
            pairs, sets.select("set_id", "last"), "set_id", spread_by=["holder_id"]
        )
        pairs = lookup_join(pairs, containing_sets, "holder_id", spread_by=["set_id"])
        return pairs.filter(F.col("first") < F.col("last")).drop("last")

    earliest_files = sets.select("set_id", "first.source_file")
    shared_blocks = blocks.filter(F.col("member").isNotNull()).select(
        "source_file", "member", "weight"
    )
    members = lookup_join(
        shared_blocks, earliest_files, "source_file", how="inner", spread_by=["member"]
    )
    pairs = find_contained_sets(
        members.drop("source_file"), sets, min_percent, filter_by_arrival_order
    )
    exact_duplicates = sets.filter(F.col("first") < F.col("last")).select(
        "set_id", "set_id", "size"
    )
    duplicates = materialize(pairs.union(exact_duplicates))
    return files, lookup_join(
        duplicates, containing_sets, "holder_id", spread_by=["set_id"]
    )


def find_resent_files(orders: DataFrame, min_percent: int = 80) -> DataFrame:
    """Pair each file with earlier files containing at least ``min_percent`` of its distinct lines.

    ``is_identical`` flags pairs with the same lines and the same occurrence counts.
    """
    files, duplicates = _find_duplicate_content(orders, min_percent)
    originals = files.select(
        F.col("set_id").alias("holder_id"), F.col("arrival").alias("original")
    )
    pairs = lookup_join(
        files, duplicates, "set_id", how="inner", spread_by=["source_file"]
    )
    pairs = lookup_join(
        pairs, originals, "holder_id", how="inner", spread_by=["source_file"]
    )
    return pairs.filter(F.col("original") < F.col("arrival")).select(
        F.col("source_file").alias("copy_file"),
        F.col("original.source_file").alias("original_file"),
        F.col("size").alias("copy_contents"),
        F.col("shared").alias("shared_contents"),
        (F.col("set_id") == F.col("holder_id")).alias("is_identical"),
    )


def resent_exposure(
    filing_fact: DataFrame, orders: DataFrame, min_percent: int = 80
) -> DataFrame:
    """Total the lines, sales and tax from resent files per tax return.

    Covers the same copies as ``find_resent_files`` without enumerating file pairs.
    ``certain_tax`` comes from identical copies and was definitely double-counted. A partial
    copy may also contain new sales, so ``resent_tax`` is an upper bound.
    """
    files, duplicates = _find_duplicate_content(orders, min_percent)
    first_arrivals = duplicates.groupBy("set_id").agg(
        F.min("first").alias("first_similar"),
        F.min(F.when(F.col("set_id") == F.col("holder_id"), F.col("first"))).alias(
            "first_identical"
        ),
    )
    resent_files = (
        lookup_join(files, first_arrivals, "set_id", spread_by=["source_file"])
        .filter(F.col("first_similar") < F.col("arrival"))
        .select(
            "source_file",
            (F.col("first_identical") < F.col("arrival")).alias("is_identical"),
        )
    )
    return (
        lookup_join(filing_fact, materialize(resent_files), "source_file", how="inner")
        .groupBy(*RETURN_KEY)
        .agg(
            F.count("*").alias("resent_lines"),
            total("net_sales").alias("resent_sales"),
            total("line_tax").alias("resent_tax"),
            total("line_tax", where=F.col("is_identical")).alias("certain_tax"),
        )
    )


def find_reporting_gaps(
    lines: DataFrame, placements: DataFrame, min_days: int = 14
) -> DataFrame:
    """Find gaps between a device's sale dates during which it was placed for at least ``min_days``.

    Lines are first deduplicated by device and date so that high-volume devices do not cause skew.
    """
    device_window = Window.partitionBy("device_number").orderBy("last_sale")
    gaps = (
        lines.select("device_number", F.col("txn_date").alias("last_sale"))
        .filter(F.col("device_number").isNotNull())
        .distinct()
        .withColumn("next_sale", F.lead("last_sale").over(device_window))
        .withColumn("silent_days", F.datediff("next_sale", "last_sale") - 1)
        .filter(F.col("silent_days") >= min_days)
    )
    overlap_start = F.greatest(F.unix_date("last_sale") + 1, "stay_from")
    overlap_end = F.least(F.unix_date("next_sale") - 1, "stay_to")
    return (
        lookup_join(
            gaps,
            filter_placed_intervals(placements),
            "device_number",
            where=overlap_start <= overlap_end,
            how="inner",
        )
        .groupBy(*gaps.columns)
        .agg(F.sum(overlap_end - overlap_start + 1).cast("int").alias("placed_days"))
        .filter(F.col("placed_days") >= min_days)
    )
