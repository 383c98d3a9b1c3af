"""Parse workbooks into DataFrames, resolve their input sheets and extract their cells.

The input is a DataFrame with ``file_path`` and ``file_bytes`` columns. Files are parsed in parallel
into pages, each a size-limited chunk of one sheet's rows together with that sheet's header.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levymill.layouts import RUN_INPUTS, Layout
from levymill.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

EXACT = "exact"
ANY_CASE = "any_case"
FIRST_SHEET = "first_sheet"

_PAGE_SCHEMA = """
    problem string, sheet_names array<string>, sheet_no int, header array<string>,
    rows array<struct<row_no: int, cells: array<string>, kinds: array<string>>>
"""


def has_extension(extension: str) -> Column:
    """Check whether ``file_path`` ends with the given extension, ignoring the path's case."""
    return F.lower("file_path").endswith(extension)


def with_workbook_pages(
    files: DataFrame, any_date_format: bool = False, with_rows: bool = True
) -> DataFrame:
    """Parse each row's ``file_bytes`` into workbook pages. Null bytes produce one empty page."""
    schema = StructType(
        [*files.drop("file_bytes").schema, *StructType.fromDDL(_PAGE_SCHEMA)]
    )
    parse_batches = partial(
        xlsx.unpack_batches, any_date_format=any_date_format, with_rows=with_rows
    )
    pages = files.mapInArrow(parse_batches, schema)
    return pages.withColumn("sheet_name", F.get("sheet_names", F.col("sheet_no") - 1))


def unpack_workbooks(
    files: DataFrame, any_date_format: bool = False, with_rows: bool = True
) -> DataFrame:
    """Parse every ``.xlsx`` file into pages. A corrupt file yields one row with ``problem`` set."""
    return with_workbook_pages(
        files.filter(has_extension(".xlsx")), any_date_format, with_rows
    )


def resolve_sheet(tabs: Sequence[str]) -> Column:
    """Resolve an input's sheet in ``sheet_names`` to a struct of ``sheet_no`` and ``chosen_by``.

    The order of precedence is the first candidate with an exact match, then the first with a
    case-insensitive match, then the first sheet. A candidate ending in ``*`` matches by prefix.
    """

    def find_first_match(names: Column, candidate: str, chosen_by: str) -> Column:
        if candidate.endswith("*"):
            prefix_matches = F.transform(
                names, lambda name: name.startswith(candidate[:-1])
            )
            position = F.array_position(prefix_matches, True)
        else:
            position = F.array_position(names, candidate)
        return F.when(position > 0, build_match(position, chosen_by))

    def build_match(position: Column, chosen_by: str) -> Column:
        return F.struct(
            position.cast("int").alias("sheet_no"), F.lit(chosen_by).alias("chosen_by")
        )

    names = F.col("sheet_names")
    lower_names = F.transform(names, lambda name: F.lower(name))
    return F.coalesce(
        *[find_first_match(names, tab, EXACT) for tab in tabs],
        *[find_first_match(lower_names, tab.lower(), ANY_CASE) for tab in tabs],
        build_match(F.lit(1), FIRST_SHEET),
    )


def is_input_sheet(layout: Layout) -> Column:
    """Check whether a page belongs to the sheet resolved for ``layout`` in its workbook."""
    return F.col("sheet_no") == resolve_sheet(layout.tabs)["sheet_no"]


def resolve_input_sheets(
    files: DataFrame, inputs: Mapping[str, Layout] = RUN_INPUTS
) -> DataFrame:
    """Return the resolved sheet and match rule for each readable workbook and input role."""
    sheet_matches = [
        resolve_sheet(layout.tabs).withField("input_role", F.lit(role))
        for role, layout in inputs.items()
    ]
    return (
        unpack_workbooks(files.select("file_path", "file_bytes"), with_rows=False)
        .filter(F.col("sheet_no") == 1)
        .select("file_path", "sheet_names", F.inline(F.array(*sheet_matches)))
        .withColumn("sheet_name", F.get("sheet_names", F.col("sheet_no") - 1))
        .select("file_path", "input_role", "sheet_name", "chosen_by")
    )


def extract_workbook_cells(pages: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its position and type."""
    sheet_cols = ["file_path", "sheet_no", "sheet_name"]
    cells = F.posexplode(F.arrays_zip("cells", "kinds")).alias("position", "cell")
    return (
        pages.select(*sheet_cols, F.inline("rows"))
        .select(*sheet_cols, "row_no", cells)
        .filter(F.col("cell.cells").isNotNull())
        .select(
            *sheet_cols,
            "row_no",
            (F.col("position") + 1).alias("column_no"),
            F.col("cell.kinds").alias("cell_kind"),
            F.col("cell.cells").alias("cell_value"),
        )
    )


def damaged_workbooks(pages: DataFrame) -> DataFrame:
    """Return the workbooks that could not be parsed, with the reason."""
    return pages.filter(F.col("problem").isNotNull()).select("file_path", "problem")
