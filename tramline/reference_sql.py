"""Reference SQL, in DuckDB's dialect, stating what several jobs return.

Each ``<name>.sql`` file sits beside the code of the job it describes and
reads the stored tables as views named after them.  The test suite runs
each one against the same tables and compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tramline.operators", "tramline.sources", "tramline.plans", "tramline.streaming")


def reference_sql() -> dict[str, str]:
    """SQL text by file stem, from every ``.sql`` file of the library."""
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
