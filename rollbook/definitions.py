"""Reference SQL definitions of job results.

Most jobs have a ``.sql`` file of the same name next to their code. It defines the job's output for
its default arguments in DuckDB SQL, written for clarity rather than scale. The tests compare the
two. Within a definition, ``${other}`` expands to the definition with that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


class _SubqueryResolver(dict):
    def __missing__(self, name: str) -> str:
        return f"(\n{load_sql_definition(name)})"


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Samples, sketches and models cannot have one."""
    return name in _FILES


def load_sql_definition(name: str) -> str:
    """Return a single SQL statement that computes the job's result from the input tables."""
    return Template(_FILES[name].read_text(encoding="utf-8")).substitute(
        _SubqueryResolver()
    )
