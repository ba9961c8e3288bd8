"""Reference SQL queries, in the DuckDB dialect, that define each job's expected output.

The queries are stored in ``sql/`` folders next to the code. They favour clarity and correctness
over performance, and the tests compare each job's output with its reference query.
"""

from importlib.resources import files


def statement(package: str, name: str) -> str:
    """Return the contents of ``shelfmark/<package>/sql/<name>.sql``."""
    return (files("shelfmark") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
