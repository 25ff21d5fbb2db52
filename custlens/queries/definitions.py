"""Reference implementations of the queries in DuckDB SQL, for validating results on small data.

`sql/NAME.sql` defines the expected result of the query with that name, favouring clarity over
scalability. Shared steps live in `sql/steps/`. In these templates, `{step}` expands to that step as
a subquery, and `{step lines=other}` expands to the same step with `other` substituted for every
nested `{lines}`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_PLACEHOLDER = re.compile(r"\{([a-z]\w*)(?: (\w+)=(\w+))?\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def get_query_sql(name: str) -> str:
    """Return the named query as a self-contained SQL statement over the source tables."""
    return expand_template(_read_sql(name))


def expand_template(template: str, **overrides: str) -> str:
    """Recursively expand placeholders into subqueries. `overrides` maps step names to custom SQL."""

    def render_subquery(match: re.Match) -> str:
        step, overridden_step, replacement = match.groups()
        step_sql = overrides | (
            {overridden_step: _read_sql(replacement)} if overridden_step else {}
        )
        return f"(\n{expand_template(step_sql.get(step) or _read_sql(step), **step_sql)}\n)"

    return _PLACEHOLDER.sub(render_subquery, template)


def _read_sql(name: str) -> str:
    query_path = _SQL_DIR / f"{name}.sql"
    step_path = _SQL_DIR / "steps" / f"{name}.sql"
    return (query_path if query_path.is_file() else step_path).read_text(
        encoding="utf-8"
    )
