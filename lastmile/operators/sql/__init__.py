"""Expected-result SQL, in DuckDB's dialect, stating what each report returns.

Each file is named for the result it computes and reads the fleet tables under
their own names. The test suite runs these statements over the same Parquet
tables and compares them with the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {name: load(name) for name in names()}
