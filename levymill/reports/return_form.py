"""Format tax returns for the filing portal as a grid of numbered form lines and portal columns."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.aggregates import total
from levymill.functions.money import TOTAL, coalesce_zero
from levymill.functions.taxability import EXEMPT, LOCAL_ONLY, STATE
from levymill.functions.text import normalize_key, trim, trimmed_or_null
from levymill.operators.joins import lookup_join
from levymill.operators.tax import allocate_line_tax
from levymill.reports.returns import RETURN_KEY, group_by_tax_allocation
from levymill.sources.tables import Tables

# Fallback for components not mapped to a portal column, so their tax is not dropped.
UNASSIGNED_COLUMN = 0
UNASSIGNED_HEADER = "Unassigned"

# Default form layout, used when the source does not provide one.
_PLUS, _MINUS = Decimal(1), Decimal(-1)
_DEFAULTS = {
    layouts.FORM_LAYOUT.name: [
        (1, "Gross sales", [("gross", _PLUS)]),
        (2, "Exempt sales", [("exempt", _PLUS)]),
        (3, "Sales taxed locally only", [("state_exempt", _PLUS)]),
        (4, "Total deductions", [("exempt", _PLUS), ("state_exempt", _PLUS)]),
        (
            5,
            "Net taxable sales",
            [("gross", _PLUS), ("exempt", _MINUS), ("state_exempt", _MINUS)],
        ),
        (6, "Tax due", [("tax", _PLUS)]),
    ],
    layouts.PORTAL_COLUMNS.name: [
        (column_no, name, [name])
        for column_no, name in enumerate(
            ("State", "County", "City", "RTD", "Special"), start=1
        )
    ],
}


def load_form_table(tables: Tables, layout: layouts.Layout) -> DataFrame:
    """Load ``FORM_LAYOUT`` or ``PORTAL_COLUMNS`` from the source, falling back to the default."""
    if layout in tables:
        return tables[layout]
    spark = tables.as_stored(layouts.RATES).sparkSession
    return spark.createDataFrame(_DEFAULTS[layout.name], layout.schema)


def _compute_measures(
    filing_fact: DataFrame, split_weights: DataFrame, portal_columns: DataFrame
) -> DataFrame:
    """Build a map from each ``column_no`` with sales to its measures, for each tax return."""
    component_mapping = (
        portal_columns.select("column_no", F.explode("components").alias("component"))
        .groupBy(normalize_key("component").alias("component"))
        .agg(F.min("column_no").alias("column_no"))
    )
    groups = group_by_tax_allocation(filing_fact.dropna(subset=RETURN_KEY))
    taxability = F.col("taxability")
    column_no = F.coalesce("column_no", F.lit(UNASSIGNED_COLUMN)).alias("column_no")
    measures = {
        "gross": total("net_sales"),
        "exempt": total("net_sales", where=taxability == EXEMPT),
        "state_exempt": total(
            "net_sales", where=(taxability == LOCAL_ONLY) & F.col("only_state")
        ),
        "tax": total(F.col("tax") * F.col("line_count")),
    }
    measure_map = F.map_from_arrays(F.lit(list(measures)), F.array(*measures.values()))
    return (
        lookup_join(
            allocate_line_tax(groups, split_weights), component_mapping, "component"
        )
        .groupBy(*groups.columns, column_no)
        .agg(
            F.sum("component_tax").alias("tax"),
            F.bool_and(F.col("component") == STATE).alias("only_state"),
        )
        .groupBy(*RETURN_KEY, "column_no")
        .agg(measure_map.alias("measures"))
        .groupBy(*RETURN_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column_no", "measures"))).alias(
                "measures"
            )
        )
    )


def _explode_table_rows(table: DataFrame) -> Column:
    """Return a generator expression that emits every row of a small form definition table."""
    return F.inline(table.agg(F.collect_list(F.struct("*"))).scalar())


def build_form_lines(
    filing_fact: DataFrame,
    split_weights: DataFrame,
    form_layout: DataFrame,
    portal_columns: DataFrame,
) -> DataFrame:
    """Compute one ``amount`` per tax return, form line and portal column.

    A column's measures cover sales for which any of its components was in effect, counting each
    sale once. A component mapped to multiple columns is assigned to the lowest-numbered one. Each
    form line sums its terms (measure * factor) and is rounded half-even to cents; terms with an
    unknown measure or a null factor are ignored. Sales without a date or jurisdiction belong to no
    return and are covered by the exception reports instead.
    """
    header = F.coalesce(
        trimmed_or_null("upload_header"), F.concat(F.lit("Column "), "column_no")
    )
    unassigned = portal_columns.sparkSession.range(
        UNASSIGNED_COLUMN, UNASSIGNED_COLUMN + 1
    )
    headers = portal_columns.select("column_no", header.alias("upload_header")).union(
        unassigned.withColumn("upload_header", F.lit(UNASSIGNED_HEADER))
    )
    measure = F.col("measures")[F.col("column_no")][normalize_key("term.measure")]
    cell_keys = [
        *RETURN_KEY,
        "line_no",
        trim("line_label").alias("line_label"),
        *headers.columns,
    ]
    return (
        _compute_measures(filing_fact, split_weights, portal_columns)
        .select("*", _explode_table_rows(headers))
        .select("*", _explode_table_rows(form_layout))
        .withColumn("term", F.explode_outer("terms"))
        .groupBy(*cell_keys)
        .agg(
            coalesce_zero(
                F.bround(F.sum(measure * F.col("term.factor")), 2), TOTAL
            ).alias("amount")
        )
    )


def pivot_for_upload(cells: DataFrame) -> DataFrame:
    """Pivot stored ``build_form_lines`` output to one column per portal column, in portal order."""
    headers = dict(
        sorted(cells.select("column_no", "upload_header").distinct().collect())
    )
    keys = [*RETURN_KEY, "line_no", "line_label"]
    column_numbers = sorted(headers, key=lambda number: number == UNASSIGNED_COLUMN)
    column_names = list(keys)
    for number in column_numbers:
        is_duplicate = headers[number].lower() in map(str.lower, column_names)
        column_names.append(
            f"{headers[number]} {number}" if is_duplicate else headers[number]
        )
    amounts = [
        F.max(F.when(F.col("column_no") == number, F.col("amount")))
        for number in column_numbers
    ]
    return (
        cells.groupBy(*keys).agg(*amounts).toDF(*column_names)
        if amounts
        else cells.select(*keys)
    )
