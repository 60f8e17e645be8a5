"""Client and representative attribution from ``group_name`` text.

A group name is ``client-representative``. Two split rules exist: the lenient one keeps a
hyphen-less name whole as the client, the strict one gives neither part. Neither trims, and
only U+002D counts as a hyphen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorline.functions.dates import strip_ws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _after_first_hyphen(g: Column) -> Column:
    return F.substr(g, F.instr(g, "-") + 1)


def split_group_lenient(group: Column | str) -> tuple[Column, Column]:
    """``(client, representative)``; without a hyphen the whole text is the client."""
    g = _col(group)
    has_hyphen = F.instr(g, "-") > 0
    return F.substring_index(g, "-", 1), F.when(has_hyphen, _after_first_hyphen(g))


def split_group_strict(group: Column | str) -> tuple[Column, Column]:
    """``(client, representative)``; without a hyphen both parts are NULL."""
    g = _col(group)
    has_hyphen = F.instr(g, "-") > 0
    return (
        F.when(has_hyphen, F.substring_index(g, "-", 1)),
        F.when(has_hyphen, _after_first_hyphen(g)),
    )


def client_slug(client: Column | str) -> Column:
    """File-safe report name: white space stripped, then each '/' and space made '_'."""
    return F.translate(strip_ws(_col(client)), "/ ", "__")


# Separator between client and representative when hashing the pair (ASCII unit separator).
PAIR_SEPARATOR = "\x1f"


def report_id(client: Column | str, representative: Column | str) -> Column:
    """Hash of one (client, representative) pair as it is written, safe as a folder name."""
    return F.md5(F.concat_ws(PAIR_SEPARATOR, _col(client), _col(representative)))


def report_key(client: Column | str, representative: Column | str) -> Column:
    """Name of one (client, representative) report.

    It starts with the client slug, so it sorts and reads like the client, and ends with the
    ``report_id``, so two pairs never share a report even when their slugs collide ('A/B', 'A B'
    and 'A_B') or a client has several representatives.
    """
    return F.concat(client_slug(client), F.lit("-"), report_id(client, representative))
