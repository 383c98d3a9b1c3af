"""Input discovery for source folders that mix CSV, Parquet, workbooks and raw exports."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import layouts, storage
from levymill.errors import InputError
from levymill.layouts import Layout
from levymill.operators.columns import find_column
from levymill.operators.joins import lookup_join, union_by_name
from levymill.sinks.versioned import VersionedTable
from levymill.sources import csv_files, import_folder, imports
from levymill.sources.csv_files import CORRUPT_RECORD_COLUMN
from levymill.sources.import_folder import (
    DEVICE_EXPORT_FILE,
    ORDER_FILE,
    POLICY_FILE,
    file_kind,
)
from levymill.sources.pages import (
    extract_records_by_layout,
    missing_headers,
    quarantine,
    normalize_sheet_pages,
)
from levymill.sources.tables import Tables, apply_layout
from levymill.sources.workbooks import has_extension, is_input_sheet, unpack_workbooks

log = logging.getLogger(__name__)

REFERENCE_FOLDER = "_refs"
QUARANTINE_SCHEMA = "file_path string, reason string, record string"

_ROLES = {layout.name: role for role, layout in layouts.RUN_INPUTS.items()}
_EXPORT_KINDS = {
    layouts.ORDERS.name: ORDER_FILE,
    layouts.DEVICE_EXPORTS.name: DEVICE_EXPORT_FILE,
}
_FORMATS = (".csv", ".parquet", ".xlsx")


def _find_input_paths(
    paths: Sequence[str], layout: Layout, extension: str
) -> list[str]:
    """Return paths named after an input or its role, ignoring case and prefixes like ``Q4_``."""
    names = {layout.name, _ROLES.get(layout.name, layout.name)}
    suffixes = tuple(
        f"{separator}{name}{extension}" for separator in "/_" for name in names
    )
    return [path for path in paths if path.lower().endswith(suffixes)]


def _has_any_column(df: DataFrame, layout: Layout) -> bool:
    columns = df.drop("source_file").columns
    return any(find_column(columns, field) is not None for field in layout.fields)


def _make_case_insensitive(layout: Layout) -> Layout:
    """Return the layout with lowercased headers and its own names as header and tab aliases."""
    fields = [
        replace(field, headers=tuple(map(str.lower, (*field.headers, field.name))))
        for field in layout.fields
    ]
    return replace(layout, fields=tuple(fields), tabs=(*layout.tabs, layout.name))


class _FolderReader:
    """Reads the inputs in one folder or workbook and tracks quarantined files and records."""

    def __init__(self, spark: SparkSession, source: str, splittable_csv: bool):
        self._spark = spark
        self._splittable_csv = splittable_csv
        self._is_workbook = source.lower().endswith(".xlsx")
        self._entries = storage.glob(
            spark, source if self._is_workbook else f"{source}/*"
        )
        self._root = self._entries[0].rpartition("/")[0] if self._entries else source
        self.left_out: list[DataFrame] = []

    @cached_property
    def _is_flat(self) -> bool:
        """Whether entry names rule out exports and subfolders, so no recursive listing is needed."""
        names = [path.rpartition("/")[2] for path in self._entries]
        export_prefixes = tuple(
            import_folder.FILENAME_PREFIXES[kind] for kind in _EXPORT_KINDS.values()
        )
        is_table_file = [
            name.lower().endswith(_FORMATS) and not name.startswith(export_prefixes)
            for name in names
        ]
        return self._is_workbook or all(is_table_file)

    @cached_property
    def _listing(self) -> DataFrame:
        return import_folder.list_files(
            self._spark, self._root, recursive=not self._is_flat
        )

    @cached_property
    def _places(self) -> list[str]:
        """Candidate input paths, from the folder itself and from reference folders at any depth."""
        if self._is_flat:
            return self._entries
        ref_folder = F.regexp_extract(
            "file_path", rf"\A((?:.*/)?{REFERENCE_FOLDER})/", 1
        )
        ref_folders = sorted(
            self._listing.agg(F.collect_set(F.nullif(ref_folder, F.lit("")))).first()[0]
        )
        ref_paths = [
            storage.glob(self._spark, f"{self._root}/{ref_folder}/*")
            for ref_folder in ref_folders
        ]
        return [path for paths in (self._entries, *ref_paths) for path in paths]

    def _files_of_kind(self, kind: str) -> DataFrame | None:
        listing = import_folder.filter_files_by_kind(self._listing, kind)
        if listing.isEmpty():
            return None
        if arrival_log := self._from_files(layouts.ARRIVALS):
            arrivals = apply_layout(
                csv_files.refuse_ragged(arrival_log), layouts.ARRIVALS
            )
            earliest_arrivals = arrivals.groupBy("file_path").agg(
                F.min("received_at").alias("logged_at")
            )
            listing = lookup_join(listing, earliest_arrivals, "file_path").withColumn(
                "received_at", F.coalesce("logged_at", "received_at")
            )
        return import_folder.read_listed_files(listing, self._root)

    def _workbooks(self) -> DataFrame | None:
        paths = [path for path in self._places if path.lower().endswith(".xlsx")]
        if not paths:
            return None
        is_input_workbook = F.col("file_path").isin(
            [path[len(self._root) + 1 :] for path in paths]
        )
        if not self._is_workbook:
            is_input_workbook &= ~file_kind().isin(*_EXPORT_KINDS.values())
        return import_folder.read_listed_files(
            self._listing.filter(is_input_workbook), self._root
        )

    @cached_property
    def _sheets(self) -> DataFrame | None:
        if not (workbooks := self._workbooks()):
            return None
        pages = storage.materialize(
            normalize_sheet_pages(unpack_workbooks(workbooks, any_date_format=True))
        )
        self.left_out.append(quarantine(pages))
        return pages

    def _from_files(self, layout: Layout) -> DataFrame | None:
        spark = self._spark
        csv_paths, parquet_paths, extensionless_paths = (
            _find_input_paths(self._places, layout, ext) for ext in (*_FORMATS[:2], "")
        )
        versioned_paths = [
            path for path in extensionless_paths if VersionedTable(spark, path).latest()
        ]
        if sum(map(bool, (csv_paths, parquet_paths, versioned_paths))) > 1:
            raise InputError(
                f"{layout.name} comes in several formats: {csv_paths + parquet_paths + versioned_paths}"
            )
        dfs = [
            *[
                csv_files.scan_input(spark, layout, path, self._splittable_csv)
                for path in csv_paths
            ],
            *map(spark.read.parquet, parquet_paths),
            *[VersionedTable(spark, path).read() for path in versioned_paths],
        ]
        if len(dfs) > 1:
            # A file with a matching name but no matching columns is an unrelated table.
            dfs = [df for df in dfs if _has_any_column(df, layout)] or dfs
        if len(dfs) > 1:
            return union_by_name(
                *[
                    apply_layout(
                        df, layout, keep=[CORRUPT_RECORD_COLUMN] * bool(csv_paths)
                    )
                    for df in dfs
                ]
            )
        return dfs[0] if dfs else None

    def _from_sheets(self, layout: Layout) -> DataFrame | None:
        if not self._sheets:
            return None
        layout = _make_case_insensitive(layout)
        pages = self._sheets.withColumn(
            "header", F.transform("header", lambda name: F.lower(name))
        )
        matching_pages = pages.filter(
            is_input_sheet(layout) & missing_headers(layout).isNull()
        )
        if matching_pages.isEmpty():
            return None
        records = extract_records_by_layout(matching_pages, layout, keep=["file_path"])
        if "source_file" in layout.columns:
            records = records.withColumn(
                "source_file", F.coalesce("source_file", "file_path")
            )
        return records.drop("file_path")

    def _order_exports(self) -> DataFrame | None:
        if self._is_flat or not (files := self._files_of_kind(ORDER_FILE)):
            return None
        pages = imports.parse_deduplicated_order_pages(files)
        self.left_out.append(quarantine(pages, layouts.ORDERS))
        return imports.extract_raw_orders(pages.filter(F.col("problem").isNull()))

    def _vendor_exports(self, tables: Tables) -> DataFrame | None:
        if self._is_flat or not (files := self._files_of_kind(DEVICE_EXPORT_FILE)):
            return None
        pages = storage.materialize(imports.parse_data_pages(files))
        self.left_out.append(quarantine(pages))
        return imports.parse_vendor_exports(
            pages, tables[layouts.COLUMN_MAP], keep=["received_at"]
        )

    @cached_property
    def class_rulings(self) -> DataFrame | None:
        """The ruling for each tax class, from policy workbooks or, as a fallback, policy tabs."""
        if self._is_flat and not self._workbooks():
            return None
        policy_files = None if self._is_workbook else self._files_of_kind(POLICY_FILE)
        if not (files := policy_files or self._workbooks()):
            return None
        pages = storage.materialize(imports.parse_policy_pages(files))
        if policy_files:
            self.left_out.append(quarantine(pages))
        else:
            # Exclude the SKU sheet, which uses the same tab name.
            pages = pages.filter(
                F.isnull("problem") & missing_headers(layouts.TAX_CLASSES).isNotNull()
            )
        return (
            imports.class_rulings(pages)
            if policy_files or not pages.isEmpty()
            else None
        )

    def find(self, layout: Layout, tables: Tables) -> DataFrame | None:
        """Return all of the folder's data for one input, with its source schema."""
        table_df = self._from_files(layout)
        exports_df = None
        if layout is layouts.POLICY:
            return table_df or (
                self.class_rulings and imports.rulings_to_policy(self.class_rulings)
            )
        if layout is layouts.ORDERS:
            exports_df = self._order_exports()
        elif layout is layouts.DEVICE_EXPORTS:
            exports_df = self._vendor_exports(tables)
        if table_df and exports_df:
            raise InputError(
                f"{self._root} holds {layout.name} both as a table and as raw exports"
            )
        if (
            layout is layouts.ORDERS
            and (table_df or exports_df)
            and self._from_sheets(layout)
        ):
            log.warning(
                "The order sheets of the workbooks in %s yield to its files", self._root
            )
        return table_df or exports_df or self._from_sheets(layout)


class SourceFolder(Tables):
    """Input tables from folders or workbooks, each read from the first source that contains it.

    An input is the union of all files named after it, such as ``orders.csv``, ``Q4_Orders.csv`` or
    ``order_details.parquet``. Each can be a file, a folder of part files or a versioned table
    written by a job, located in the source folder or in a ``_refs`` folder at any depth. Sales and
    policy may instead come from raw exports anywhere under the folder. As a fallback, an input is
    read from every workbook sheet that has its columns. An input present in two formats raises
    ``InputError``, since choosing either could drop or double-count sales.

    By default, a CSV record with the wrong number of fields fails the job that reads it. Jobs that
    publish ``quarantine()`` enable ``set_aside`` to quarantine such records instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sequence[str],
        *,
        set_aside: bool = False,
        splittable_csv: bool = False,
    ):
        sources = [source] if isinstance(source, str) else source
        self._spark = spark
        self._folders = [_FolderReader(spark, path, splittable_csv) for path in sources]
        self.unsifted = Tables(self._first_found)
        handle_malformed = (
            csv_files.skip_ragged if set_aside else csv_files.refuse_ragged
        )
        super().__init__(
            lambda layout: (
                handle_malformed(self.unsifted.as_stored(layout))
                if layout in self.unsifted
                else None
            )
        )

    def _first_found(self, layout: Layout) -> DataFrame | None:
        return next(
            filter(None, (folder.find(layout, self) for folder in self._folders)), None
        )

    def class_rulings(self) -> DataFrame | None:
        """Return each tax class's ruling and source workbook, if any policy workbooks exist."""
        return next(
            filter(None, (folder.class_rulings for folder in self._folders)), None
        )

    def quarantine(self, *inputs: Layout) -> DataFrame:
        """Return everything rejected so far plus these inputs' malformed records, with reasons."""
        raw_dfs = [
            self.unsifted.as_stored(layout) for layout in inputs if layout in self
        ]
        return union_by_name(
            self._spark.createDataFrame([], QUARANTINE_SCHEMA).limit(0),
            *[
                csv_files.get_corrupt_records(df)
                for df in raw_dfs
                if CORRUPT_RECORD_COLUMN in df.columns
            ],
            *[
                rejected_df
                for folder in self._folders
                for rejected_df in folder.left_out
            ],
        )


def read_workbooks(spark: SparkSession, source: str) -> DataFrame:
    """Read a single ``.xlsx`` file, or all of them under a folder, regardless of name."""
    if not source.lower().endswith(".xlsx"):
        listing = import_folder.list_files(spark, source).filter(has_extension(".xlsx"))
        return import_folder.read_listed_files(listing, source)
    if not (matches := storage.glob(spark, source)):
        raise InputError(f"nothing found at {source}")
    folder, _, name = matches[0].rpartition("/")
    listing = import_folder.list_files(spark, folder, recursive=False)
    return import_folder.read_listed_files(
        listing.filter(F.col("file_path") == name), folder
    )
