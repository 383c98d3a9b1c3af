"""Column expressions for cleaning and normalizing manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levymill.functions import ColumnOrName

# Common padding in spreadsheet values: space, tab, carriage return, line feed and no-break space.
WHITE_SPACE = " \t\r\n\u00a0"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trimmed_or_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = trim(text)
    return F.when(trimmed != "", trimmed)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return F.coalesce(trim(text) == "", F.lit(True))


def normalize_key(text: ColumnOrName) -> Column:
    """Trim and lowercase text for use as a comparison key; null if blank."""
    return F.lower(trimmed_or_null(text))


def clean_description(text: ColumnOrName) -> Column:
    """Uppercase a product description and collapse its whitespace; null if blank."""
    return F.upper(F.regexp_replace(trimmed_or_null(text), f"[{WHITE_SPACE}]+", " "))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters, so that ``LOCAL-only`` becomes ``Local-Only``.

    ``initcap`` is unsuitable because it treats only spaces as word boundaries.
    """

    def capitalize(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")
