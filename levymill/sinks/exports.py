"""CSV exports. Each is written to its own subfolder, overwriting the previous export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.periods import UNDATED_PERIOD

# Lossless standard CSV: escape quotes by doubling, preserve whitespace, distinguish "" from null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Quoted fields may contain newlines, so part files are not splittable. About 40 MB of sales data.
ROWS_PER_PART = 250_000


def write_csv(
    frame: DataFrame, folder: str, name: str, rows_per_part: int = ROWS_PER_PART
) -> str:
    """Write a DataFrame of any size as CSV part files with headers and return the output path.

    Partitions larger than ``rows_per_part`` are split across files. Pass 0 to disable the limit.
    """
    path = f"{folder}/{name}"
    writer = frame.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_part)
    writer.csv(path, mode="overwrite")
    return path


def write_summary_csv(
    summary: DataFrame, folder: str, name: str, order_by: Sequence[str]
) -> str:
    """Write a small summary as a single sorted CSV file. Not suitable for fact tables."""
    sorted_df = summary.repartition(1).sortWithinPartitions(*order_by)
    return write_csv(sorted_df, folder, name, rows_per_part=0)


def write_period_csvs(
    summary: DataFrame, folder: str, name: str, order_by: Sequence[str]
) -> str:
    """Write a summary as one sorted CSV file per ``filing_period``, under ``period=<label>``."""
    path = f"{folder}/{name}"
    (
        summary.withColumn("period", F.coalesce("filing_period", F.lit(UNDATED_PERIOD)))
        .repartition("period")
        .sortWithinPartitions("period", *order_by)
        .write.options(**CSV_WRITE_OPTIONS)
        .partitionBy("period")
        .csv(path, mode="overwrite")
    )
    return path
