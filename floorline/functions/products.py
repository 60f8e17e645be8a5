"""Product categories encoded as a leading marker in the product name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading markers of the product name: barred from online sale, and not monitored.
RESTRICTED_MARKER = "(RESTRITOS)"
UNMONITORED_MARKER = "(NÃO MONITORADO)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with(text: Column | str, marker: str) -> Column:
    """Case-sensitive, code-point exact prefix test that is False (not NULL) for NULL text."""
    return F.coalesce(_col(text).startswith(marker), F.lit(False))


def is_restricted(product: Column | str) -> Column:
    return starts_with(product, RESTRICTED_MARKER)


def is_unmonitored(product: Column | str) -> Column:
    return starts_with(product, UNMONITORED_MARKER)


def product_category(product: Column | str) -> Column:
    """'restricted', 'unmonitored' or 'unrestricted'; NULL products are unrestricted."""
    return (
        F.when(is_restricted(product), F.lit("restricted"))
        .when(is_unmonitored(product), F.lit("unmonitored"))
        .otherwise(F.lit("unrestricted"))
    )
