"""Reference SQL for the jobs, written independently of the Spark code.

Each ``<job>.sql`` states, in plain DuckDB-compatible SQL over the raw
tables (registered as views under their table names), what the job of the
same name returns. The tests run both and compare the results. Files may
use three shared fragments: ``{cleaned}`` (the six feeds cleaned),
``{points}`` (the scorecard's point columns, row by row) and ``{states}``
(the payment states of each loan by day).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = {"cleaned": "cleaned_feeds.sql", "points": "scorecard_points.sql", "states": "loan_day_states.sql"}


def _fragment(name: str) -> str:
    text = (_HERE / _FRAGMENTS[name]).read_text()
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def query_sql(name: str) -> str:
    """The complete SQL text of the job ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    for key in _FRAGMENTS:
        marker = "{" + key + "}"
        if marker in text:
            text = text.replace(marker, _fragment(key))
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name not in _FRAGMENTS.values())
