"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file per query.

The SQL runs over the input tables registered as views under their table names; the
tests compare each query's rows with it.  A statement may build on another one: the
marker ``/* statement of <query> */`` stands for that query's statement in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"/\* statement of (\w+) \*/")


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(\n" + load(m.group(1)) + "\n)", text)


def all_sql() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql"))}
