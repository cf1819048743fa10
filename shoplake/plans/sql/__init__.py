"""DuckDB statements that state what some jobs return, over the source tables as named views.

They serve as independent checks of the Spark jobs of the same name.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def read_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
