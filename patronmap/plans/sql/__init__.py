"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify query results.

The statements favour readability over performance. They read the tables in a data directory as views
and can reference each other by file name.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    known_names, ctes = set(names()), {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in known_names and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
