"""SQL statements (DuckDB dialect) that state what the table jobs return.

Each ``NAME.sql`` beside this module computes, over the stored tables
registered as views under their names, the same rows as one job in
:mod:`tableprep.plans.tables`; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load(name: str) -> str:
    """The statement in ``NAME.sql``.

    ``{part}`` stands for the common table expressions in ``_part.sql`` (or
    the statement ``part.sql``), so the CSV reading rules are written once.
    """
    text = (_HERE / f"{name}.sql").read_text()
    for part in sorted(p.stem for p in _HERE.glob("*.sql")):
        marker = "{" + part.lstrip("_") + "}"
        if marker in text:
            text = text.replace(marker, load(part).strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
