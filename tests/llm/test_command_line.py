from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import data_folder

# Add the package to the driver's path only, simulating a cluster whose executors do not have it.
LAUNCHER = """
import runpy, sys
sys.path.insert(0, sys.argv.pop(1))
runpy.run_module("shopgauge.llm", run_name="__main__")
"""


def test_plan_runs_without_package_installed_on_executors(tmp_path):
    repo_root = Path(__file__).parents[2]
    output_path = tmp_path / "result"
    arguments = [
        "bpe_round_trip",
        data_folder("sf0.001"),
        "--master",
        "local[2]",
        "--save",
        output_path,
    ]
    command = [sys.executable, "-c", LAUNCHER, repo_root, *arguments]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    assert pq.read_table(output_path).num_rows == 200
