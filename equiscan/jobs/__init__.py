"""Runnable jobs. Each takes ``(spark, tables_dir)``, reads the tables of that folder and returns
the result DataFrame; jobs with side effects name the folder they write to explicitly.

Where the result can also be stated in plain SQL, the statement sits beside the job as
``<name>.sql`` (DuckDB dialect, tables as views under their names); :func:`reference_sql`
returns it so tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when the job has none."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
