"""Jobs that load the import folder into tables. Bad files are quarantined and never fail a load."""

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.operators.policy import sort_by_class
from levymill.reports.lookup_quality import column_map_issues
from levymill.sinks.results import write_tables
from levymill.sources import import_folder, imports, workbooks
from levymill.sources.import_folder import read_import_folder
from levymill.sources.pages import quarantine
from levymill.storage import materialize


def load_orders(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load every order export under a folder into ``orders``, with rejects in ``order_quarantine``.

    The stored table also includes ``received_at``. Other jobs can use ``out`` as a source.
    """
    files = read_import_folder(spark, folder, import_folder.ORDER_FILE)
    pages = materialize(imports.parse_data_pages(files))
    stored = write_tables(
        out,
        orders=imports.parse_orders(pages),
        order_quarantine=quarantine(pages, layouts.ORDERS),
    )
    return stored["orders"].drop("received_at")


def load_device_exports(
    spark: SparkSession, folder: str, column_map: DataFrame, out: str
) -> DataFrame:
    """Load every vendor export under a folder into ``device_exports``, applying the column map.

    Also writes ``export_quarantine`` and ``column_map_issues``.
    """
    files = read_import_folder(spark, folder, import_folder.DEVICE_EXPORT_FILE)
    pages = materialize(imports.parse_data_pages(files))
    stored = write_tables(
        out,
        device_exports=imports.parse_vendor_exports(
            pages, column_map, keep=["received_at"]
        ),
        export_quarantine=quarantine(pages),
        column_map_issues=column_map_issues(column_map),
    )
    return stored["device_exports"].drop("received_at")


def load_policy_files(files: DataFrame, out: str) -> DataFrame:
    """Build ``taxability_map``, sorted by class, from the policy sheet of each given workbook.

    Workbooks missing that sheet or a class column are listed in ``policy_errors``. Rulings from
    the latest workbooks are written to ``policy_sheet``, which other jobs use as input.
    """
    pages = materialize(imports.parse_policy_pages(files))
    policy_map = sort_by_class(imports.policy_map(pages))
    stored = write_tables(
        out,
        taxability_map=policy_map,
        policy_sheet=imports.rulings_to_policy(imports.class_rulings(pages)),
        policy_errors=quarantine(pages),
    )
    return stored["taxability_map"]


def load_policy_workbooks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Run ``load_policy_files`` on all policy workbooks under a folder, including ``_refs``."""
    return load_policy_files(
        read_import_folder(spark, folder, import_folder.POLICY_FILE), out
    )


def scan_workbooks(files: DataFrame, out: str) -> DataFrame:
    """Return the cells of all readable workbooks and list the rest in ``damaged_workbooks``."""
    pages = materialize(
        workbooks.unpack_workbooks(files.select("file_path", "file_bytes"))
    )
    write_tables(out, damaged_workbooks=workbooks.damaged_workbooks(pages))
    return workbooks.extract_workbook_cells(pages)
