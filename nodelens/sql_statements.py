"""Independent statements, in DuckDB SQL, of what the queries return. The tests compare the two.

The statement of a query is ``sql/<function name>.sql`` beside the module that defines it. A line
``-- uses: a, b as c`` makes the statements ``a.sql`` and ``b.sql`` available as tables ``a`` and ``c``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_statement(query: Callable) -> str | None:
    """The complete statement for a query function, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        resolve_dependencies(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def resolve_dependencies(statement: str) -> str:
    """The statement preceded by all that it uses, directly or not."""
    parts: dict[str, str] = {}
    _add_dependencies(statement, parts)
    tables = ",\n".join(
        f"{name} AS (\n{text}\n)"
        for name, text in {**parts, "answer": statement}.items()
    )
    return f"WITH {tables}\nSELECT * FROM answer"


def _add_dependencies(statement: str, parts: dict[str, str]) -> None:
    for use in (
        use for line in _USES_PATTERN.findall(statement) for use in line.split(", ")
    ):
        name, _, alias = use.partition(" as ")
        (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
        text = path.read_text(encoding="utf-8")
        _add_dependencies(text, parts)
        parts[alias or name] = text
