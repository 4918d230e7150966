"""SQL stating the expected rows of queries that plain window SQL can express.

Each ``NAME.sql`` computes the same rows as the query of that name, over the
landed tables registered as views under their own names. The tests run them
on DuckDB and compare with the Spark results. NaN prices are recognised by
their text form, which no engine can fold away using parquet column
statistics that do not record NaN.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
