"""Jobs over a table folder: each ``name(spark, root)`` returns one result.

Reference SQL for DuckDB, where a result can be stated in SQL, sits beside the
job as ``<name>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job ``name`` returns, or ``None``."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_all() -> dict[str, str]:
    return {p.name[:-4]: p.read_text() for p in resources.files(__name__).iterdir()
            if p.name.endswith(".sql")}
