"""DuckDB statements that state, independently of Spark, what each query returns.

Each ``.sql`` file beside an operator module is one SELECT over the ledger tables (named
``raw_txn``, ``fx_rates``, ``raw_budgets``, ``sheet_txn``, ``upload_files``,
``loaded_files``, ``budget_tab``). A first line ``-- uses: a, b`` names other statements
the file reads as common table expressions; ``statement`` puts them in front. Money is
computed in integer units where DuckDB would otherwise fall back to floating point.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).parent


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    """Names of all statements."""
    return sorted(_files())


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return []


def _body(name: str) -> str:
    return _files()[name].read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_body(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The full statement for ``name``, with the statements it uses as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
