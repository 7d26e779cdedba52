"""Intermediate tables in the cluster's shared folder.

A step whose result is read more than once, or whose lineage should end, is written as
Parquet under ``spark.checkpoint.dir`` and read back. A lost executor then costs a re-read
of files, not a rerun of the steps before them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from panelcast.runs import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table."""
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
