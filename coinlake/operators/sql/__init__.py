"""Reference SQL, one file per job, stating each job's result in plain SQL over the input tables
registered as views under their own names (``raw_quotes``, ``price_facts``, ``coin_dim``,
``market_pages``). The dialect is DuckDB's; the tests run these files and compare the results
with the Spark jobs of the same name."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
