"""Reference SQL queries that the tests run in DuckDB to verify job output.

Each query lives in a ``.sql`` file next to its job and implements the default settings as directly as possible,
with no regard for scale. In a file, ``{run_date}`` expands to the run date, ``{name}`` to another query as a
subquery, and ``{name:-7}`` to that query with a run date seven days earlier.
"""

import re
from datetime import date
from pathlib import Path

from rollcall.periods import DAY
from rollcall.settings import DEFAULT_SETTINGS

SPEC_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def spec_sql(name: str, run_date: date = DEFAULT_SETTINGS.run_date) -> str:
    """Return the query with all placeholders expanded. It expects views named after the source tables."""

    def expand_placeholder(match: re.Match) -> str:
        day = run_date + DAY * int(match["days"] or 0)
        return (
            f"DATE '{day}'"
            if match["name"] == "run_date"
            else f"(\n{spec_sql(match['name'], day)})"
        )

    return re.sub(
        r"\{(?P<name>[a-z_]+)(:(?P<days>-\d+))?\}",
        expand_placeholder,
        SPEC_FILES[name].read_text(encoding="utf-8"),
    )
