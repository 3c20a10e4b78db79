"""DuckDB statements that state independently what some jobs return.

Each ``*.sql`` file beside the jobs computes one result over the raw tables
registered as views under their own names.  They serve as test oracles.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` from this package, without comment lines."""
    text = resources.files("tiercast.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("tiercast.plans").iterdir() if p.name.endswith(".sql"))
