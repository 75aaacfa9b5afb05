"""DuckDB reference queries used to independently verify the results of the Spark jobs.

``<job>.sql`` reads the source tables as views under their logical names. It may also use the
common table expressions (CTEs) in ``_shared.sql``, which are prepended to it.
"""

from importlib import resources

_SQL_DIR = resources.files(__name__)
_SHARED_CTES_FILE = "_shared.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to form a complete SQL statement."""
    return (
        f"{(_SQL_DIR / _SHARED_CTES_FILE).read_text(encoding='utf-8')}FROM (\n{query})"
    )


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _SHARED_CTES_FILE
    }
