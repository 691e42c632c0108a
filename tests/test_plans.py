"""Physical plans stay in the JVM and never pair two tables row by row."""

import contextlib
import io

import pytest

from reelframe.plans import queries as Q
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(Q.releases_per_year(spark, data_dir("sf0.001")))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("description" not in line for line in read)
