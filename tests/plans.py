"""Helpers for counting shuffles of a column in the physical plans of DataFrames and writes."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def count_shuffles(column: str, *dfs: DataFrame) -> int:
    plan_nodes = [node for df in dfs for node in get_plan_text(df).split("\n\n")]
    return sum(
        bool(re.match(rf"\s*\(\d+\) Exchange\nInput.*\b{column}\b", node))
        for node in plan_nodes
    )


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_spy)
        yield written_dfs
