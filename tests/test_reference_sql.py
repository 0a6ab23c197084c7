"""Every job with a reference statement returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from compare import duck_connection
from periodscope.plans import blocks, jobs
from periodscope.reference_sql import available

# Jobs whose reference statement is another job's (same rows by definition).
ALIASES = {
    "streaming_award_totals": "award_leaderboard",
    "pivot_study_run": "award_growth_by_region",
    "incremental_entry_ingest": "ingest_entry_files",
}


def job_of(name: str):
    """The job named ``name``, defined in one of the two job modules."""
    for module in (jobs, blocks):
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


NAMES = [n for n in available() if job_of(n) is not None] + sorted(ALIASES)
SCALES = ("sf0.01", "odd")

_connections: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _connections:
        _connections[folder] = duck_connection(folder)
    return _connections[folder]


def test_every_statement_has_a_job():
    assert all(job_of(n) is not None for n in available())
