"""Helpers for inspecting a DataFrame's physical plan."""

from __future__ import annotations

import io
import re
import threading
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# Loads write from multiple threads that share stdout, so redirecting it requires a lock.
_explain_lock = threading.Lock()


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `explain`. After an action on `df`, it includes the final adaptive (AQE) plan."""
    with _explain_lock, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> float:
    """Execute `df` and sum the row counts of all shuffle stages whose output includes `column`."""
    df.collect()
    plan = get_physical_plan(df)
    row_counts = dict(
        re.findall(r"ShuffleQueryStage \((\d+)\).*rowCount=([\d.E+]+)", plan)
    )
    stage_ids = re.findall(rf"\((\d+)\) ShuffleQueryStage\nOutput.*\b{column}#", plan)
    return sum(float(row_counts[stage_id]) for stage_id in stage_ids)
