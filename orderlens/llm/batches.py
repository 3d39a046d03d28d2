"""Running a Python function over columns of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Entries a per-word memo may hold before it starts afresh; about 100 MB in a task.
MEMO_ENTRIES = 400_000


class WordMemo(dict):
    """Remembers ``compute(word)`` for the words of a task, in bounded memory."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[word] = value
        return value


def release_memory() -> None:
    """Return the memory of batches that are done with; Python workers live on and would keep it beside later stages."""
    pa.default_memory_pool().release_unused()


def map_rows(df: DataFrame, start: Callable[[], Callable], schema: T.StructType) -> DataFrame:
    """Turn each row of ``df`` into any number of rows of ``schema``.

    ``start()`` is called once in each task and returns a function that gets a row's
    values and yields tuples; what it sets up (models, memos) is shared by the task's rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        rows_of = start()
        for batch in batches:
            found: list[tuple] = []
            for row in zip(*(batch.column(i) for i in range(batch.num_columns)), strict=True):
                found.extend(rows_of(*(value.as_py() for value in row)))
                if len(found) >= 50_000:
                    yield as_batch(found, arrow)
                    found = []
            yield as_batch(found, arrow)
        batch = None
        release_memory()

    return df.mapInArrow(run, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )
