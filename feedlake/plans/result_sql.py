"""Plain SQL statements of what some jobs return, kept beside the jobs as ``sql/NAME.sql``.

They read the stored tables as views named after the tables and serve as an
independent statement of each job's result, for tests on another SQL engine.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("feedlake.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("feedlake.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
