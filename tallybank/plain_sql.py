"""DuckDB reference queries used to verify job results in tests.

Each query is stored in the ``sql`` folder of the corresponding operator package. Queries reference
the tables by name and assume the default business date.
"""

from importlib.resources import files


def plain_sql(package: str, name: str) -> str:
    """Load query ``name`` from an operator package, e.g. ``("reports", "top_customers")``."""
    return (
        files(f"tallybank.operators.{package}")
        .joinpath(f"sql/{name}.sql")
        .read_text("utf-8")
    )
