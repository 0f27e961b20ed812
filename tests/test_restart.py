"""Restarts in a new process: the catalog starts empty, the storage root stays.

The rows below are made up for the test.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

HEADER = "id,name,timestamp,nonsense_column\n"
FIRST = "1,a,2025-01-01T00:00:00+00:00,1\n2,b,2025-01-01T00:00:00+00:00,2\n"
SECOND = "1,c,2025-01-02T00:00:00+00:00,3\n3,d,2025-01-02T00:00:00+00:00,4\n"

RUN = textwrap.dedent(
    """
    import json, sys
    from pyspark.sql import SparkSession
    from tierline.plans.layout import Layout
    from tierline.plans.layered import FeedSpec, refresh_all
    root, landing = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2")
             .config("spark.sql.warehouse.dir", root + "/warehouse").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    layout = Layout(root=root + "/store")
    spec = FeedSpec(feed="items", source_path=landing)
    refresh_all(spark, layout, [spec])
    out = {
        "bronze": spark.read.table(layout.table(layout.bronze_schema, spec.bronze)).count(),
        "silver": spark.read.table(layout.table(layout.silver_schema, spec.silver)).count(),
        "gold": sorted([r["id"], r["name"]] for r in spark.read.table(layout.table(layout.gold_schema, spec.gold)).collect()),
        "load_times": spark.read.table(layout.table(layout.bronze_schema, spec.bronze)).select("load_timestamp").distinct().count(),
    }
    print("RESULT " + json.dumps(out))
    """
)


def run_process(root: Path, landing: Path) -> dict:
    proc = subprocess.run(
        [sys.executable, "-c", RUN, str(root), str(landing)],
        cwd=REPO, capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYTHONPATH": str(REPO)},
    )
    lines = [ln for ln in proc.stdout.splitlines() if ln.startswith("RESULT ")]
    assert proc.returncode == 0 and lines, proc.stderr[-3000:]
    return json.loads(lines[-1][len("RESULT "):])


def test_new_process_resumes_without_rereading(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "first.csv").write_text(HEADER + FIRST)
    first = run_process(tmp_path, landing)
    assert (first["bronze"], first["silver"]) == (2, 2)
    assert first["gold"] == [[1, "a"], [2, "b"]]

    again = run_process(tmp_path, landing)
    assert again == first

    (landing / "second.csv").write_text(HEADER + SECOND)
    last = run_process(tmp_path, landing)
    assert (last["bronze"], last["silver"]) == (4, 4)
    assert last["gold"] == [[1, "c"], [2, "b"], [3, "d"]]
    assert last["load_times"] == 2
