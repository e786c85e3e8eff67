"""Reference DuckDB SQL definitions of each job's output. Tests compare the jobs against them; they are not tuned for scale.

Each .sql file sits next to its job and contains a single SELECT over the input tables. It can reference other files
as tables. A first line of the form "-- Reads x in place of y." substitutes x for the input table y in those files;
the line can list multiple substitutions.
"""

import re
from importlib.resources import files

TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
SUBSTITUTION_PATTERN = re.compile(r"(\w+) in place of (\w+)")

SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for topic in files(__package__).iterdir()
    if topic.is_dir()
    for file in topic.iterdir()
    if file.name.endswith(".sql")
}


def has_definition(name: str) -> bool:
    return name in SQL_FILES


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the named query and its transitive dependencies, in dependency order."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    queries = {}
    for table in filter(has_definition, TABLE_NAME_PATTERN.findall(sql)):
        queries |= _load_with_dependencies(table)
    return queries | {name: sql}


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with its dependencies as CTEs."""
    queries = _load_with_dependencies(name)
    for replacement, table in SUBSTITUTION_PATTERN.findall(
        queries[name].partition("\n")[0]
    ):
        rewritten = {
            cte_name: re.sub(rf"\b{table}\b", replacement, sql)
            for cte_name, sql in queries.items()
        }
        queries = _load_with_dependencies(replacement) | rewritten
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
