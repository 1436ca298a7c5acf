"""Every module imports without a running Spark session (no Columns built at import)."""

from __future__ import annotations

import subprocess
import sys

MODULES = [
    "telemart", "telemart.presets", "telemart.session", "telemart.functions", "telemart.sources.lines",
    "telemart.sources.manifest", "telemart.sources.feed", "telemart.sources.archives",
    "telemart.operators.joins", "telemart.operators.rows", "telemart.operators.partitioning",
    "telemart.plans.staging", "telemart.plans.warehouse", "telemart.plans.loads", "telemart.plans.reports",
    "telemart.plans.diagnostics", "telemart.plans.refresh", "telemart.plans.reference_sql",
    "telemart.streaming.member_stream", "telemart.entrypoints",
]


def test_modules_import_without_spark():
    code = "import importlib\n" + "\n".join(f"importlib.import_module({m!r})" for m in MODULES)
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
