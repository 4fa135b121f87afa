"""Reference implementations of selected jobs in DuckDB SQL, used by the tests to verify job output."""

from importlib import resources


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    sql_files = (
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text(encoding="utf-8"))
            for entry in sql_files
        )
    )
