"""Independent DuckDB SQL reference implementations of some corpus queries, over the same tables.

The statements favour readability over speed. Tests compare each query with its reference on all
columns that do not depend on a trained model or random sampling.
"""

from importlib.resources import files


def get_corpus_statement(name: str) -> str:
    """Load the SQL statement with the given name."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
