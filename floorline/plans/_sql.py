"""Access to the DuckDB reference SQL kept beside each job as ``<name>.sql``."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("floorline.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("floorline.plans").iterdir() if p.name.endswith(".sql"))
