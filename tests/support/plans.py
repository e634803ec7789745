"""Helpers for inspecting Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as printed by `DataFrame.explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df):
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]
