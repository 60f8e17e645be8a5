"""Address lists, subjects and bodies of outgoing notices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorline.functions.dates import format_day_first, strip_ws
from floorline.functions.text import html_escape


def non_empty_addresses(cc: Column | str) -> Column:
    """The cc entries that are not NULL or empty, in order; NULL cc is an empty list."""
    c = F.col(cc) if isinstance(cc, str) else cc
    return F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda x: x.isNotNull() & (x != ""))


def cc_header(cc: Column | str) -> Column:
    """Comma-joined copy header, '' when there is nobody to copy."""
    return F.array_join(non_empty_addresses(cc), ", ")


def delivery_list(recipient: Column | str, cc: Column | str) -> Column:
    """Everyone the notice goes to: the recipient, then the copies."""
    r = F.col(recipient) if isinstance(recipient, str) else recipient
    return F.concat(F.array(r), non_empty_addresses(cc))


def render_subject(template: str, placeholder: str, run_date: Column) -> Column:
    """Subject with the run date written dd/mm/yyyy in place of the placeholder."""
    return F.replace(F.lit(template), F.lit(placeholder), format_day_first(run_date))


def render_body(template: str, placeholder: str, client: Column) -> Column:
    """HTML body with the HTML-escaped client name in place of the placeholder."""
    return F.replace(F.lit(template), F.lit(placeholder), html_escape(client))


# Marker that opens the client banner of a restricted report.
CLIENT_MARKER = "Cliente:"


def client_from_label(label: Column | str, marker: str = CLIENT_MARKER) -> Column:
    """The client named by a report banner: the stripped text after the last ``marker``.

    NULL when the label is NULL or lacks the marker, so a banner that names no client is
    never mistaken for one that names an empty client.
    """
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c.contains(marker), strip_ws(F.substring_index(c, marker, -1)))
