"""Independent reference implementations of the plans in DuckDB SQL, over the same tables.

The statements favour readability over speed; tests compare each plan with the statement of the same
name. Shared subqueries are files in ``steps``. Files are chained as
``{{wire_events | lake_rows}}``: the first name is a table or a file, and each later file reads the
previous one as ``{{input}}``.
"""

import re
from importlib.resources import files

_STEP_CHAIN_PATTERN = re.compile(r"\{\{([\w| ]+)\}\}")


def list_statement_names() -> list[str]:
    """List the names of the plans that have a SQL statement."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def render_statement(name: str) -> str:
    """Return the fully expanded SQL statement with the given name."""
    if (template := _load_template(name)) is None:
        raise KeyError(name)
    return expand_template(template)


def expand_template(template: str, source: str = "") -> str:
    """Expand the chains of shared steps in ``template`` into nested subqueries."""

    def expand_chain(match: re.Match) -> str:
        relation = source
        for name in map(str.strip, match[1].split("|")):
            if step := _load_template(name):
                relation = f"(\n{expand_template(step, relation)})"
            elif name != "input":
                relation = name
        return relation

    return _STEP_CHAIN_PATTERN.sub(expand_chain, template)


def _load_template(name: str) -> str | None:
    for directory in (files(__name__), files(__name__) / "steps"):
        if (file := directory / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    return None
