"""Reference SQL for the jobs, runnable on DuckDB over the landing tables.

Each ``sql/<name>.sql`` file computes the table of the same name. A first
comment line ``-- needs: a, b`` names the tables it reads besides the
landing tables; :func:`reference_sql` inlines those as common table
expressions so the result is one self-contained statement. Tests run these
statements on DuckDB and compare the rows with what Spark returns.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files("emporium.jobs").joinpath("sql", f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    m = re.search(r"^-- needs: (.+)$", _text(name), re.M)
    return [n.strip() for n in m.group(1).split(",")] if m else []


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("emporium.jobs").joinpath("sql").iterdir() if p.name.endswith(".sql"))


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """One statement computing ``name``, with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _needs(n):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
