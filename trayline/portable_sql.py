"""Loader for the package's ``.sql`` files, which are independent DuckDB reference implementations of the jobs.

Each file contains one SELECT over the feeds. It may reference another file by name after FROM or JOIN,
and may call ``iso_time(column)``. The tests compare each job with the file of the same name.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_ISO_TIME_CALL_PATTERN = re.compile(r"\biso_time\(([\w.]+)\)")
_ISO_TIME_TEMPLATE = r"""(CASE
    WHEN regexp_full_match($text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(regexp_extract($text, '^.{19}(\.\d{1,3})?') AS timestamp) - coalesce(
        try_cast(replace(nullif(regexp_extract($text, '[+-]\d\d:\d\d$'), ''), '+', '') || ':00' AS interval),
        INTERVAL 0 MINUTE)
    END)"""


class SqlLibrary:
    """SQL queries from the package and any ``extra_folders``, indexed by file name."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            path.stem: path.read_text("utf-8").strip()
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _needed_by(self, name: str) -> list[str]:
        """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
        direct_refs = [
            ref
            for ref in _TABLE_REFERENCE_PATTERN.findall(self._texts[name])
            if ref in self
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        dependency
                        for ref in direct_refs
                        for dependency in self._needed_by(ref)
                    ),
                    name,
                ]
            )
        )

    def statement(self, name: str) -> str:
        """Build a self-contained statement for the query ``name``, with its dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]}\n)"
            for cte_name in self._needed_by(name)
        )
        expanded = _ISO_TIME_CALL_PATTERN.sub(
            lambda match: _ISO_TIME_TEMPLATE.replace("$text", match[1]), ctes
        )
        return f"WITH {expanded}\nSELECT * FROM {name}"
