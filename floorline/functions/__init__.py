"""Column-level expressions. Everything here builds JVM-side Spark expressions."""

from floorline.functions.dates import format_day_first, parse_day_first, strip_ws
from floorline.functions.groups import (
    client_slug,
    report_key,
    split_group_lenient,
    split_group_strict,
)
from floorline.functions.products import (
    RESTRICTED_MARKER,
    UNMONITORED_MARKER,
    is_restricted,
    is_unmonitored,
    product_category,
)
from floorline.functions.severity import severity_band

__all__ = [
    "RESTRICTED_MARKER",
    "UNMONITORED_MARKER",
    "client_slug",
    "format_day_first",
    "is_restricted",
    "is_unmonitored",
    "parse_day_first",
    "product_category",
    "report_key",
    "severity_band",
    "split_group_lenient",
    "split_group_strict",
    "strip_ws",
]
