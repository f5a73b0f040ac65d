"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each statement reads the working tables registered as views under their own
names and is an independent formulation (joins over exploded calls instead of
per-site arrays) used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` with include lines expanded.

    ``-- include: <other>`` inserts another file. ``-- continue: <other>
    ratios=<cte>`` inserts the common table expressions of another file after
    those already open (its leading WITH dropped, a comma added), reading the
    per-individual ratios from ``<cte>`` instead of its own library-size ratios.
    """
    lines = []
    for line in (SQL_DIR / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include: "):
            lines.append(load_sql(line.removeprefix("-- include: ").strip()))
        elif line.startswith("-- continue: "):
            other, _, option = line.removeprefix("-- continue: ").strip().partition(" ")
            body = load_sql(other)
            body = body[body.index("WITH") + len("WITH"):]
            if option.startswith("ratios="):
                body = body.replace("LEFT JOIN ratios r", f"LEFT JOIN {option.removeprefix('ratios=')} r")
            lines.append("," + body)
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL, for every query with a statement in ``sql/``."""
    return {p.stem: load_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
