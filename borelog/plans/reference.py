"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file is one DuckDB/ANSI query over the tables
registered as views under their names (``well_logs``, ``las_lines``, ...). It
states what the job of the same name returns, independently of how the Spark
job computes it; the tests compare the two.
"""

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def reference_names():
    return sorted(p.stem for p in _DIR.glob("*.sql"))
