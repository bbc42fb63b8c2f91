"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows per Arrow batch: texts can be long, so fewer than Spark's default.
ROWS_PER_BATCH = 1000
#: Bytes of text that one vectorised step works on.
BYTES_PER_STEP = 1 << 20
#: Unicode's white space characters, which tokenizer patterns call \\s; Python's own set has four more.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, in Spark's own readers, so that any store works."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_json(file: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``), read once by the
    driver; a vocabulary is a few megabytes whatever the corpus, so it may be broadcast."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def free_memory() -> None:
    """Give memory that finished tasks left back to the system.

    Python workers live on from stage to stage, and the memory of an executor is what all of them hold.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # only some C libraries have it
        trim(0)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``; it returns the output columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            if batch.num_rows:
                out = work(batch)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := out[f.name], pa.Array) and x.type == f.type
                     else x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type) for f in target],
                    schema=target)

    return df.mapInArrow(run, schema)


_model: dict[str, object] = {}


def only_model(content: str, make: Callable[[str], object]) -> object:
    """What ``make`` builds from ``content``, kept for later batches of this Python worker.

    A worker keeps one such model at a time, so the memory of earlier steps of a job is free for later ones.
    """
    which = f"{make.__module__}.{make.__qualname__} {hashlib.sha256(content.encode()).hexdigest()}"
    if which not in _model:
        _model.clear()
        free_memory()
        _model[which] = make(content)
    return _model[which]


def lists(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    """An Arrow list column from its concatenated values and the length of each list."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def steps(texts: list[str | None], most: int = BYTES_PER_STEP) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts as UTF-8 in runs of about ``most`` bytes, with the index of each run's first text."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode() if text else b""
        if held and total + len(data) > most:
            yield first, held
            first, held, total = i, [], 0
        held.append(data)
        total += len(data)
    if held:
        yield first, held


def broadcast_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df``, written before and of a few numbers a row, marked for broadcast if it has at most ``rows``.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
