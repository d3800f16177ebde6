"""The migration library evaluates rows only with built-in Spark expressions; the text-corpus package works on Arrow batches."""

from __future__ import annotations

import pathlib
import re

import ferry

PYTHON_ROW_APIS = re.compile(r"pandas_udf|\budf\(|@udf|mapInPandas|applyInPandas|mapInArrow|\.rdd\.map|\.foreach\(")


def test_no_python_row_evaluation_in_library():
    root = pathlib.Path(ferry.__file__).parent
    modules = [p for p in root.rglob("*.py") if root / "llm" not in p.parents]
    offenders = [str(p) for p in modules if PYTHON_ROW_APIS.search(p.read_text())]
    assert offenders == []
