"""The command-line runner lists every job and runs one into a new folder."""

from __future__ import annotations

import pyarrow.parquet as pq

from compare import data_dir
from skirmish.__main__ import main


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = f"{scratch}/top"
    assert main(["run", "top_members", "--tables", data_dir("sf0.01"), "--out", out]) == 0
    assert pq.read_table(out).num_rows > 0
    assert main(["run", "no_such_job", "--tables", data_dir("sf0.01"), "--out", out]) == 2
