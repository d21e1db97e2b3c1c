"""DuckDB statements that state what a query returns, for checking the Spark plans.

Each ``sql/<query>.sql`` file is one statement over the raw-zone tables
registered as views under their own names. A first line ``-- uses: a, b``
names shared building blocks (``sql/a.sql``); they are put in front as
common table expressions, after the blocks they use themselves.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line.removeprefix("-- uses:").split(",") if u.strip()]
    return []


def _resolve(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _resolve(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``, shared blocks included."""
    return compose(_text(name))


def compose(body: str) -> str:
    """A statement with the shared blocks its ``-- uses:`` line names put in front."""
    blocks: list[str] = []
    for dep in _uses(body):
        if dep not in blocks:
            _resolve(dep, blocks)
            blocks.append(dep)
    if not blocks:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_text(b)}\n)" for b in blocks)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    shared = {"typed_rows", "current_rows", "cleansed_rows", "doc_versions", "doc_elements", "category_rows", "unique_categories", "notice_records", "video_tags", "repairable_rows"}
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem not in shared)
