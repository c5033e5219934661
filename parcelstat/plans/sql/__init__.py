"""Independent SQL statements (DuckDB dialect) stating what several jobs return.

Each file is named after the job it restates and reads the raw sources as
views under their table names. Tests run them next to the Spark jobs and
compare the results row by row.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
