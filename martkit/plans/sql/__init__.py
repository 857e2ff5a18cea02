"""Reference SQL, one file per query, stating in plain SQL what the query returns.

Each file reads the raw tables as views named after them (shop_orders, payments,
...) and is used by the tests to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def oracles() -> dict[str, str]:
    """Every reference SQL file by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
