"""The queries' results stated a second time, in DuckDB SQL, for testing them against.

A definition reads the input tables by name. It can also read other definitions, which it lists
in a first line such as `-- uses: clean_programs, invoice_lines`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    """Whether the query of this name has a definition."""
    return name in _SQL_FILES


def build_query_sql(name: str) -> str:
    """One self-contained statement that computes the named result."""
    steps: dict[str, str] = {}

    def add(step: str) -> None:
        text = _SQL_FILES[step].read_text(encoding="utf-8")
        uses = re.match(r"-- uses: (.*)", text)
        for used in uses[1].split(", ") if uses else ():
            add(used)
        steps.setdefault(step, text)

    add(name)
    tables = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {tables}\nSELECT * FROM {name}"
