"""Landing a table as a sequence of files, the way a watched folder receives it."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import DataFrame


def land_in_order(df: DataFrame, stage: str, order: list[str], parts: int, after: int = 0) -> list[str]:
    """Write ``df`` as ``parts`` files whose order follows ``order``; returns the files in order.

    File modification times are set one second apart so a file source takes
    them oldest first.
    """
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(stage)
    files = sorted(glob.glob(f"{stage}/part-*.parquet"))
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + after + i, 1_700_000_000 + after + i))
    return files


def deliver(files: list[str], folder: str) -> None:
    """Move landed files into the watched folder, keeping their times."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        target = os.path.join(folder, os.path.basename(f))
        shutil.copy2(f, target)
