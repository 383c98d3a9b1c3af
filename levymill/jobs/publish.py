"""Jobs that write one result table, plus any related outputs, and return the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill import layouts
from levymill.models.class_suggestion import holdout_accuracy, suggest_classes
from levymill.operators.policy import sort_by_class, taxability_map
from levymill.plans import facts
from levymill.plans.books import Books
from levymill.reports import exceptions, return_form, returns, sign_off
from levymill.sinks.exports import write_period_csvs
from levymill.sinks.results import write_table


def publish_taxability_map(books: Books, out: str) -> DataFrame:
    """Write the cleaned policy sheet as ``taxability_map``, sorted by class in ascending order."""
    policy_map = taxability_map(books.tables[layouts.POLICY])
    return sort_by_class(write_table(sort_by_class(policy_map), out, "taxability_map"))


def publish_audit_fact(books: Books, out: str) -> DataFrame:
    """Write ``audit_fact_rows`` and copy rows with data quality issues to ``audit_fact_dq``."""
    stored = write_table(
        books.audit_fact.select(facts.AUDIT_COLUMNS), out, "audit_fact_rows"
    )
    audit_exceptions = exceptions.find_audit_row_exceptions(
        stored, books.lookups.rate_timeline
    )
    write_table(audit_exceptions, out, "audit_fact_dq")
    return stored


def publish_exceptions(books: Books, out: str) -> DataFrame:
    """Write ``mapping_exceptions``, with one row per paid line and exception."""
    line_exceptions = exceptions.line_exceptions(
        books.filing_fact, books.lookups.catalog
    )
    return write_table(line_exceptions, out, "mapping_exceptions")


def publish_return(books: Books, out: str) -> DataFrame:
    """Write ``filing_return`` and export it as one CSV per filing period."""
    figures = returns.compute_return_figures(
        books.filing_fact, books.lookups.split_weights
    )
    stored = write_table(figures, out, "filing_return")
    write_period_csvs(stored, out, "filing_return_csv", returns.FIGURE_ORDER)
    return stored


def publish_form_lines(books: Books, out: str) -> DataFrame:
    """Write ``return_form_lines`` and export one upload file per period."""
    form_layout, portal_columns = (
        return_form.load_form_table(books.tables, layout)
        for layout in (layouts.FORM_LAYOUT, layouts.PORTAL_COLUMNS)
    )
    form_lines = return_form.build_form_lines(
        books.filing_fact, books.lookups.split_weights, form_layout, portal_columns
    )
    stored = write_table(form_lines, out, "return_form_lines")
    upload = return_form.pivot_for_upload(stored)
    write_period_csvs(
        upload, out, "return_upload_csv", ["jurisdiction_code", "line_no"]
    )
    return stored


def publish_class_suggestions(books: Books, out: str) -> DataFrame:
    """Write ``class_suggestions`` and their ``holdout_accuracy`` without modifying the catalog."""
    stored = write_table(
        suggest_classes(books.tables[layouts.CATALOG]), out, "class_suggestions"
    )
    write_table(holdout_accuracy(stored), out, "holdout_accuracy")
    return stored


def publish_acceptance(
    books: Books, out: str, quarter: str = sign_off.SIGN_OFF_QUARTER
) -> tuple[DataFrame, bool]:
    """Write ``acceptance_report``. Return the report and whether every check passed."""
    checks = sign_off.run_acceptance_checks(
        books.frozen("stays", "rate_timeline"), quarter
    )
    report = write_table(checks, out, "acceptance_report")
    return report, report.filter(~F.col("passed")).isEmpty()
