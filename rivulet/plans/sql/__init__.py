"""DuckDB SQL stating what the exact queries return, over views named like the tables.

Each file is named for the result it computes; the tests run it and compare it with the
query's result."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
