"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<name>.sql`` file is one SELECT over the raw tables (as views of
the same names) and over other files' names. ``reference_sql(name)`` inlines
the files it depends on as common table expressions, giving one statement
that DuckDB (or any SQL engine with the same functions) runs directly.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _files(dirs) -> dict[str, str]:
    out = {}
    for d in (SQL_DIR, *dirs):
        for f in os.listdir(d):
            if f.endswith(".sql"):
                out[f[:-4]] = os.path.join(d, f)
    return out


@lru_cache(maxsize=None)
def _read(path: str) -> str:
    with open(path) as fh:
        return fh.read().strip().rstrip(";")


def names(dirs=()) -> list[str]:
    """All queries with reference SQL (in this package and in ``dirs``)."""
    return sorted(_files(dirs))


def reference_sql(name: str, dirs=()) -> str:
    """One self-contained statement for ``name``; ``dirs`` adds folders of .sql files."""
    files = _files(tuple(dirs))
    known = sorted(files)

    def _text(n: str) -> str:
        return _read(files[n])

    def _deps(n: str, known: list[str]) -> list[str]:
        body = re.sub(r"--[^\n]*", "", _text(n))
        return [k for k in known if k != n and re.search(rf"\b{k}\b", body)]

    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n, known):
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_text(n)}\n)" for n in order[:-1]]
    body = re.sub(r"^(\s*--[^\n]*\n)*\s*", "", _text(name))
    if not ctes:
        return body
    if re.match(r"(?i)with\s", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
