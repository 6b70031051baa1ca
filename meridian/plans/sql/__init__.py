"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<query>.sql`` file in this folder reads the tables as views named
after them (``purchases``, ``pickups``, ...) and returns what the job of
the same name returns, with the job's default parameters. The tests run
them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
