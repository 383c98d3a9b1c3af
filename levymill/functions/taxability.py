"""Column expressions for product taxability and the rate components that apply."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levymill.functions import ColumnOrName, as_column
from levymill.functions.money import RATE, coalesce_zero, zero
from levymill.functions.text import normalize_key, trimmed_or_null

TAXABLE = "Taxable"
LOCAL_ONLY = "Local Only"
EXEMPT = "Exempt"
TAXABILITIES = (TAXABLE, LOCAL_ONLY, EXEMPT)

STATE = "state"
OTHER = "other"
# Tax return columns. A rate component with any other name is reported under "other".
RETURN_COMPONENTS = (STATE, "county", "city", "rtd", "special", OTHER)


def parse_taxability(text: ColumnOrName) -> Column:
    """Parse free-text taxability by case-insensitive keyword match, defaulting to taxable.

    Matching is by substring, so ``Non-Exempt`` parses as exempt. The data quality reports flag any
    spelling other than the three canonical values.
    """
    lowercased = F.lower(text)
    return (
        F.when(lowercased.contains("local") & lowercased.contains("only"), LOCAL_ONLY)
        .when(lowercased.contains("exempt"), EXEMPT)
        .otherwise(TAXABLE)
    )


def class_category(product_class: ColumnOrName, category: ColumnOrName) -> Column:
    """Build the ``CLASS/CATEGORY`` policy key from the non-blank parts; null if both are blank."""
    key = F.concat_ws("/", trimmed_or_null(product_class), trimmed_or_null(category))
    return F.when(key != "", F.upper(key))


def is_state(component: ColumnOrName) -> Column:
    """Check whether a raw component name is the state component. All other names are local."""
    return normalize_key(component).eqNullSafe(STATE)


def return_component(component: ColumnOrName) -> Column:
    """Map a raw component name to its tax return column."""
    name = normalize_key(component)
    return F.when(name.isin(*RETURN_COMPONENTS), name).otherwise(OTHER)


def is_due(taxability: ColumnOrName, to_state: Column | bool) -> Column:
    """Check whether a component is due. Exempt sales owe none; local-only sales owe no state tax."""
    taxability = as_column(taxability)
    return (taxability == TAXABLE) | ((taxability == LOCAL_ONLY) & ~F.lit(to_state))


def due_rate(
    taxability: ColumnOrName, rate: ColumnOrName, to_state: Column | bool
) -> Column:
    """Return a component's rate if it is due on the sale, otherwise zero."""
    return coalesce_zero(F.when(is_due(taxability, to_state), as_column(rate)), RATE)


def applied_rate(
    taxability: ColumnOrName, full_rate: ColumnOrName, local_rate: ColumnOrName
) -> Column:
    """Select the full, local or zero rate based on taxability. A null rate defaults to zero."""
    taxability = as_column(taxability)
    rate = F.when(taxability == TAXABLE, as_column(full_rate)).when(
        taxability == LOCAL_ONLY, as_column(local_rate)
    )
    return coalesce_zero(rate, RATE)


def local_share(combined_rate: ColumnOrName, state_share: Column) -> Column:
    """Subtract the state share from a combined rate, flooring the result at zero."""
    return F.greatest(as_column(combined_rate) - state_share, zero(RATE)).cast(RATE)
