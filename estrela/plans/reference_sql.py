"""Reference SQL for the queries, written for DuckDB over the raw tables.

Each query's SQL sits beside the plan modules as ``<query>.sql``.  Building
blocks shared by several queries (clean fines, dimensions, both facts) are
``cte_<name>.sql`` files holding ``<name> AS (...)``.  A query names the blocks
it reads in a first line ``-- needs: a, b``; ``load`` prepends them, with their
own needs, as one ``WITH`` list.  The raw tables are expected as views named
``municipalities``, ``covid_cases`` and ``fine_documents``.

The SQL states each result independently of the Spark plans (plain global
windows, row-number de-duplication), which is what makes it a useful check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
NEEDS = "-- needs:"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(NEEDS):
        return []
    return [n.strip() for n in first[len(NEEDS):].split(",") if n.strip()]


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith(NEEDS):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _collect(names: list[str], seen: list[str]) -> None:
    for name in names:
        if name in seen:
            continue
        _collect(_needs(_read(f"cte_{name}")), seen)
        seen.append(name)


def load(query: str) -> str:
    """The runnable SQL of ``query`` with every shared block it needs."""
    text = _read(query)
    blocks: list[str] = []
    _collect(_needs(text), blocks)
    body = _body(text)
    if not blocks:
        return body
    ctes = ",\n".join(_body(_read(f"cte_{b}")) for b in blocks)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all reference SQL files that are not shared blocks."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("cte_"))


def all_queries() -> dict[str, str]:
    """Reference SQL of the queries whose result it states exactly.

    Files ending in ``_exact`` give the exact answer of an approximate query;
    they are compared within the query's tolerance instead.
    """
    return {name: load(name) for name in available() if not name.endswith("_exact")}
