"""Reference SQL definitions of the queries, for validating their results against a second engine.

Each ``sql/<name>.sql`` next to a query's code is one DuckDB SELECT, written for clarity rather than scale.
It may reference the source tables and other definitions by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """SQL definitions loaded from the library and from any additional folders."""

    def __init__(self, *folders: Path):
        files = [
            file
            for folder in (Path(__file__).parent, *folders)
            for file in folder.glob("*/sql/*.sql")
        ]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _dependencies(self, name: str) -> dict[str, list[str]]:
        dependencies = [
            table
            for table in _TABLE_REFERENCE_PATTERN.findall(self._texts[name])
            if table in self
        ]
        graph = {name: dependencies}
        for dependency in dependencies:
            graph |= self._dependencies(dependency)
        return graph

    def statement(self, name: str) -> str:
        """Build a definition's SQL statement, inlining dependencies as CTEs so that it reads only source tables."""
        cte_names = TopologicalSorter(self._dependencies(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
