"""DuckDB SQL stating the expected result of queries whose output SQL can
express, kept as ``<query>.sql`` files beside the plan modules.  The
tables are registered as views under their table names."""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    folder = resources.files("moodtide.plans") / "sql"
    if not folder.is_dir():
        return {}
    return {f.name[: -len(".sql")]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
