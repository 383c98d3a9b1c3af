"""Column expressions that map named conditions to labels for findings and outcomes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, falling back to ``otherwise``."""
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per true condition, containing that condition's name.

    Rows that match no condition are dropped. Names must not contain a comma: they are concatenated
    and split again because ``array_compact`` would disable whole-stage codegen for the scan.
    """
    labels = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.explode(F.array_remove(F.split(labels, ","), ""))
