"""Reference SQL for the queries, used by the tests to verify each Spark plan's results.

``sql/NAME.sql`` is a single DuckDB statement over views of the dataset's tables. ``@fragment(argument)`` expands
to the contents of ``sql/shared/fragment.sql``, with ``$1`` replaced by the argument.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_FRAGMENT_PATTERN = re.compile(r"@(\w+)\(([\w.]*)\)")


def load_statements() -> dict[str, str]:
    """Load the available reference SQL statements, keyed by query name."""
    sql_files = sorted(
        (file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): _expand_fragments(file.read_text())
        for file in sql_files
    }


def _expand_fragments(sql: str) -> str:
    def render_fragment(match: re.Match) -> str:
        template = (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text()
        return f"({_expand_fragments(template.replace('$1', match[2]))})"

    return _FRAGMENT_PATTERN.sub(render_fragment, sql)
