"""Independent SQL statements of what the jobs compute, for differential tests.

Each job with a fixed answer has a ``<job>.sql`` file beside its code,
written for DuckDB over the raw tables registered as views under their
table names.  Shared chains live in fragment files and are spliced in
where a statement names them: ``{facts}`` and ``{panel}``.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("periodscope.operators", "periodscope.sources", "periodscope.streaming", "periodscope.plans")
FRAGMENTS = {"facts": "study_facts", "panel": "study_panel"}


def _read(name: str) -> str | None:
    for pkg in PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


def reference_sql(name: str) -> str:
    """The reference statement of job ``name`` with its fragments spliced in."""
    text = _read(name)
    if text is None:
        raise KeyError(name)
    for key, fragment in FRAGMENTS.items():
        marker = "{" + key + "}"
        if marker in text:
            text = text.replace(marker, _read(fragment).strip())
    return text.strip().rstrip(";")


def available() -> list[str]:
    """Names of all jobs that have a reference statement."""
    names = []
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            stem = entry.name[:-4]
            if entry.name.endswith(".sql") and stem not in FRAGMENTS.values():
                names.append(stem)
    return sorted(names)
