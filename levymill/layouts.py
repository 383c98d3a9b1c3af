"""Input table schemas: column names, data types and accepted header aliases."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from levymill.functions.money import MONEY, RATE

TEXT = StringType()
DATE = DateType()
UTC_TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition for an input table.

    ``headers`` lists the accepted aliases in priority order. With ``leftmost``, they have equal
    priority and the leftmost match in the file is used. A column that is not ``required`` takes
    ``default`` when missing from the file. The default never applies to empty cells.
    """

    name: str
    data_type: DataType = TEXT
    headers: tuple[str, ...] = ()
    required: bool = True
    default: str | None = None
    leftmost: bool = False


@dataclass(frozen=True)
class Layout:
    """An input table definition, with its accepted workbook tab names in priority order."""

    name: str
    fields: tuple[Field, ...]
    tabs: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The declared Spark schema."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


def _text_struct(*names: str) -> StructType:
    return StructType([StructField(name, TEXT) for name in names])


_JURISDICTION = Field(
    "jurisdiction_code",
    headers=(
        "Jurisdiction_Code",
        "Jurisdiction",
        "JurisdictionCode",
        "Jurisdiction Code",
    ),
    leftmost=True,
)

ORDERS = Layout(
    "order_details",
    (
        Field("line_id", LongType(), required=False),
        Field("txn_date", headers=("Txn_Date", "Timestamp", "Date")),
        Field("device_number", headers=("Device_Number", "Device")),
        Field("sku", headers=("SKU",)),
        Field("product_desc", headers=("Product_Desc", "Description"), required=False),
        Field("qty", IntegerType(), ("Qty",), required=False),
        Field("net_sales", headers=("Net_Sales",)),
        Field("txn_status", headers=("Txn_Status",), required=False, default="PAID"),
        Field("source_file", required=False),
        Field("received_at", UTC_TIME, required=False),
    ),
    tabs=("Orders", "Order details", "Order Details", "Order details_*"),
)

TAX_CLASSES = Layout(
    "sku_tax_class",
    (
        Field("sku", headers=("SKU", "Class_Key")),
        Field("product_class", headers=("Class",)),
        Field("assumed_taxability", headers=("Assumed_Taxability",)),
        Field("class_key", headers=("Class_Key", "SKU"), required=False),
    ),
    tabs=("Tax_Class", "Tax Class", "TaxClass"),
)

MACHINE_MAP = Layout(
    "machine_map",
    (
        Field("device_number", headers=("Device_Number",)),
        _JURISDICTION,
        Field("jurisdiction_name", headers=("Jurisdiction_Name",), required=False),
        Field("zip", headers=("ZIP",), required=False),
        Field("effective_from", DATE, ("Effective_From",), required=False),
        Field("effective_to", DATE, ("Effective_To",), required=False),
    ),
    tabs=("Machine_Map", "Machine Map", "Machines"),
)

RATES = Layout(
    "jurisdiction_rates",
    (
        _JURISDICTION,
        Field("component", headers=("Component",)),
        Field("rate", RATE, ("Rate",)),
        Field("rate_effective_from", DATE, ("Rate_Effective_From",)),
        Field("rate_effective_to", DATE, ("Rate_Effective_To",)),
    ),
    tabs=("Jurisdiction_Rates", "Rates", "Jurisdiction Rates"),
)

JURISDICTIONS = Layout(
    "jurisdictions",
    (
        _JURISDICTION,
        Field("jurisdiction_name", required=False),
        Field("zips", ArrayType(TEXT)),
        Field(
            "exemptions",
            ArrayType(_text_struct("class_category", "component")),
            required=False,
        ),
    ),
)

POLICY = Layout(
    "policy_sheet",
    (
        Field("sheet_row", LongType(), required=False),
        Field("product_class", headers=("Class/Category", "Class"), required=False),
        Field("category", headers=("Category",), required=False),
        Field(
            "assumed_taxability",
            headers=("Assumed Taxability", "Assumed_Taxability"),
            required=False,
        ),
        Field("rule_code", headers=("Rule Code", "Rule_Code"), required=False),
        Field("class_notes", headers=("Class Notes", "Class_Notes"), required=False),
        Field(
            "tax_class_version",
            headers=("Tax Class Version", "Tax_Class_Version"),
            required=False,
        ),
        Field("last_updated", DATE, ("Last_Updated",), required=False),
        Field("policy_source", headers=("Policy_Source",), required=False),
    ),
    tabs=("Tax_Class",),
)

PRODUCT_RULES = Layout(
    "taxability_rules",
    (
        Field("rule_row", LongType()),
        Field("rule_code"),
        Field("rule_priority", IntegerType()),
        Field("product_class"),
        Field("label_word"),
        Field("taxability"),
    ),
)

CATALOG = Layout(
    "product_catalog",
    (
        Field("entry_id", LongType()),
        Field("sku"),
        Field("edition"),
        Field("listed_on", DATE),
        Field("gtin"),
        Field("description"),
        Field("product_class"),
        Field("category"),
        Field("label_terms", ArrayType(TEXT)),
        Field("unit_cost", DecimalType(12, 4)),
        Field("replaced_by"),
        Field("tax_override", _text_struct("taxability", "decided_by")),
    ),
)

# Columns populated from vendor files. Their headers come from the column map.
VENDOR_FIELDS = (
    Field("device_id"),
    Field("device_name", required=False),
    Field("location_name", required=False),
    Field("sold_at", UTC_TIME),
    Field("order_date", DATE),
    Field("sku"),
    Field("gtin", required=False),
    Field("description", required=False),
    Field("class_label_raw", required=False),
    Field("qty", IntegerType(), required=False),
    Field("unit_price", MONEY, required=False),
    Field("extended_price", MONEY),
    Field("discount", MONEY),
    Field("tax_collected", MONEY, required=False),
)

DEVICE_EXPORTS = Layout(
    "device_exports",
    (
        *VENDOR_FIELDS,
        Field("source_file", required=False),
        Field("source_sheet", required=False),
        Field("received_at", UTC_TIME, required=False),
    ),
)

COLUMN_MAP = Layout(
    "column_map",
    (
        Field("raw_header", headers=("Raw_Header",)),
        Field("target_header", headers=("Target_Header",)),
    ),
)

FILED_RETURNS = Layout(
    "filed_returns",
    (
        Field("filing_id", LongType()),
        Field("license_no"),
        Field("device_number"),
        Field("filing_period"),
        _JURISDICTION,
        Field("filed_on", DATE),
        Field("tax_filed", MONEY),
    ),
)

IMPORT_FILES = Layout(
    "import_files",
    (
        Field("file_path"),
        Field("received_at", UTC_TIME),
        Field("file_bytes", BinaryType()),
    ),
)

# File arrival times, for folders whose file timestamps were lost during a copy.
ARRIVALS = Layout("arrival_log", (Field("file_path"), Field("received_at", UTC_TIME)))

FORM_LAYOUT = Layout(
    "return_form_layout",
    (
        Field("line_no", LongType()),
        Field("line_label"),
        Field("terms", ArrayType(_text_struct("measure").add("factor", RATE))),
    ),
)

PORTAL_COLUMNS = Layout(
    "portal_columns",
    (
        Field("column_no", LongType()),
        Field("upload_header"),
        Field("components", ArrayType(TEXT)),
    ),
)

# All inputs except the sales data.
LOOKUPS = (
    TAX_CLASSES,
    MACHINE_MAP,
    RATES,
    JURISDICTIONS,
    CATALOG,
    PRODUCT_RULES,
    POLICY,
    FILED_RETURNS,
    FORM_LAYOUT,
    PORTAL_COLUMNS,
)

# The four inputs of a tax run, keyed by their role in a workbook or source folder.
RUN_INPUTS = {
    "orders": ORDERS,
    "tax_class": TAX_CLASSES,
    "machine_map": MACHINE_MAP,
    "jurisdiction_rates": RATES,
}
