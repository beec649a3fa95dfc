"""The order of rows within a split of a text file.

Spark reads a file split by one task, from its start to its end.  Counting rows
on the way gives each its place without moving the text, where a window over the
file would shuffle and sort all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_place(rows: DataFrame, flag: str | None = None) -> DataFrame:
    """Add ``number``, each row's place in its split from 1, and ``block``, where the split starts in its file.

    ``rows`` must come straight from a file reader.  With ``flag``, a boolean
    column, ``before`` holds its last value that isn't null among the earlier rows
    of the split.
    """
    rows = rows.select("*", F.col("_metadata.file_block_start").alias("block"), F.xxhash64("_metadata.file_path").alias("_file"))
    schema = rows.drop("_file").schema.add("number", "long").add("before", "boolean")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen, latest = None, 0, -1  # of the row before; latest is -1 as long as no flag is set
        for batch in batches:
            if not batch.num_rows:
                continue
            file, block = (batch.column(name).to_numpy() for name in ("_file", "block"))
            at = np.arange(len(file))
            begins = np.ones(len(file), bool)
            begins[0] = (file[0], block[0]) != split
            begins[1:] = (file[1:] != file[:-1]) | (block[1:] != block[:-1])
            first = np.maximum.accumulate(np.where(begins, at, -1))
            number = np.where(first < 0, at + seen, at - first) + 1
            flags = (np.full(len(file), -1) if flag is None else
                     batch.column(flag).cast(pa.int8()).fill_null(-1).to_numpy(zero_copy_only=False))
            last = np.maximum.accumulate(np.where(flags >= 0, at, -1))
            before = np.concatenate([[-1], last[:-1]])
            value = np.where(before >= np.maximum(first, 0), flags[before], np.where(first < 0, latest, -1))
            split, seen = (file[-1], block[-1]), int(number[-1])
            latest = int(flags[-1] if flags[-1] >= 0 else value[-1])
            kept = [column for name, column in zip(batch.schema.names, batch.columns) if name != "_file"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(number, pa.int64()), pa.array(value == 1, mask=value < 0)],
                                             schema.names)

    placed = rows.mapInArrow(count, schema)
    return placed if flag else placed.drop("before")
