"""Reference SQL for the queries, used to cross-check their results with a second engine.

Each ``sql/<name>.sql`` file in the package is one DuckDB statement. It may read the source tables
and, by name, the result of any other such file.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def read_statements(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Read the statements in all ``sql`` folders under ``root``, keyed by name."""
    files = sorted(root.glob("**/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_sql(name: str, statements: Mapping[str, str]) -> str:
    """Inline a statement's dependencies as CTEs, so that it reads only source tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
