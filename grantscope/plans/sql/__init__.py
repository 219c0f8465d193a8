"""Reference implementations of the jobs in plain DuckDB SQL.

These queries favour clarity over speed and share no code with the jobs, so tests can compare the
two independently. A file declares its dependencies on other files in a ``-- uses:`` line.
In that line, ``a as b`` substitutes ``a`` for the table ``b`` in all subsequent SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Replaces the ":blanks" placeholder with the characters trimmed from names: U+0000 to U+0020.
_TRIM_CHARS_SQL = (
    "(" + " || ".join(f"chr({code_point})" for code_point in range(0x21)) + ")"
)


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        body = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE):
            for dependency in line.split(", "):
                dependency, _, alias = dependency.partition(" as ")
                add_cte(dependency)
                if alias:
                    ctes[alias] = f"SELECT * FROM {dependency}\n"
        ctes[cte_name] = body.replace(":blanks", _TRIM_CHARS_SQL)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
