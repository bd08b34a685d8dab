"""The reports, one subpackage per business area.

Each report has two layers: a function over DataFrames with its parameters
(composable, testable on hand-built rows) and a function of
``(spark, base, **parameters)`` that reads the tables from folder ``base``.
Some reports ship a ``<name>.sql`` file beside their code: the same result
stated as plain SQL over the tables, used to check the DataFrame version.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(name: str) -> str | None:
    """The SQL statement of report ``name`` if one ships with the library."""
    for path in _HERE.glob(f"*/{name}.sql"):
        return path.read_text()
    return None


def all_check_sql() -> dict[str, str]:
    """Every shipped SQL statement, keyed by report name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*/*.sql"))}
