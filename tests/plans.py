"""Reading physical plans in tests."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def steps(df: DataFrame) -> list[str]:
    """The names of the plan's steps, from the result down to the tables."""
    with redirect_stdout(StringIO()) as text:
        df.explain()
    return [line.lstrip(" :+-*()0123456789").split(" ")[0].split("(")[0] for line in text.getvalue().splitlines()]
