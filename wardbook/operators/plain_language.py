"""Text-to-SQL: answer natural-language questions with a caller-supplied language model.

The model receives the marts' column names and types, but no row data. Generated SQL goes through
the same validation as ad hoc queries.
"""

from __future__ import annotations

import logging
import re
import subprocess
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.frames import TableReader
from wardbook.operators import adhoc
from wardbook.operators.reports import validate_limit
from wardbook.schema import MARTS

log = logging.getLogger(__name__)

# Takes a prompt and returns the model's response.
Model = Callable[[str], str]

_CODE_FENCE_PATTERN = re.compile(r"```(?:sql)?(.*?)```", re.IGNORECASE | re.DOTALL)


@dataclass(frozen=True)
class Answer:
    """A question, its generated SQL and the query result."""

    question: str
    sql: str
    rows: DataFrame


def make_subprocess_model(command: Sequence[str], timeout: float = 300) -> Model:
    """Create a model from a local command that reads a prompt from stdin and responds on stdout."""

    def run_model(prompt: str) -> str:
        return subprocess.check_output(
            command, input=prompt, text=True, timeout=timeout
        )

    return run_model


def answer_question(
    spark: SparkSession,
    read_table: TableReader,
    question: str,
    model: Model,
    max_rows: int = adhoc.DEFAULT_ROWS,
) -> Answer:
    """Generate a mart query with ``model`` and run it. May raise ``adhoc.QueryRejectedError``."""
    validate_limit(max_rows, adhoc.MAX_ROWS)
    if not question.strip():
        raise ValueError("the question is empty")
    prompt_lines = [
        "These Spark SQL tables describe hospitals, their costs and their patients:",
        *(
            f"{name}({', '.join(map(' '.join, read_table(name).dtypes))})"
            for name in MARTS
        ),
        f"Reply with one query, and nothing else, that answers this: {question}",
    ]
    response = model("\n".join(prompt_lines))
    fence_match = _CODE_FENCE_PATTERN.search(response)
    sql = (fence_match[1] if fence_match else response).strip()
    log.info("the model wrote: %s", sql)
    return Answer(question, sql, adhoc.run_mart_query(spark, read_table, sql, max_rows))
