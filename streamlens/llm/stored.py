"""Results that several later steps read, written once to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from streamlens.llm.rows import small_batches
from streamlens.session import checkpoint_path


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under ``spark.checkpoint.dir``.

    Later steps neither repeat its work nor depend on the executors that did it.
    The folder stays until the checkpoint folder is cleared.
    """
    small_batches(df.sparkSession)
    path = checkpoint_path(df.sparkSession, what, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
