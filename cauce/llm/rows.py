"""Add columns to a DataFrame with a Python function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows handed to the function at once; keeps a task's memory at a few hundred
# texts, however many rows an Arrow batch holds.
SLICE_ROWS = 512


def add_columns(df: DataFrame, inputs: Sequence[str], outputs: Sequence[T.StructField],
                make: Callable[[], Callable[..., Sequence[Sequence]]], keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the ``outputs`` computed from the ``inputs``.

    ``make`` runs once per task and returns the function, so that caches and
    models live as long as the task. The function takes one list per input
    column and returns one sequence per output column. ``keep`` names the
    columns to keep (default: all). A kept column whose name equals an
    output's (in any case) is replaced by the output.
    """
    taken = {f.name.lower() for f in outputs}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    place = {c: i for i, c in enumerate(kept)}
    columns = [df[f"`{c}`"] for c in kept]
    positions = []
    for i, name in enumerate(inputs):
        if name not in place:
            place[name] = len(columns)
            columns.append(df[f"`{name}`"].alias(f"__input_{i}"))
        positions.append(place[name])
    schema = T.StructType([df.schema[c] for c in kept] + list(outputs))
    names = schema.names
    kinds = [to_arrow_type(f.dataType) for f in outputs]
    n_kept = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                new = apply(*[part.column(p).to_pylist() for p in positions])
                made = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(new, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[:n_kept] + made, names=names)

    return df.select(*columns).mapInArrow(run, schema)
