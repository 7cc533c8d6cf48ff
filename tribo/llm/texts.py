"""Helpers for columns of texts: Python functions over them, batch by batch, and positions within them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def map_texts(
    docs: DataFrame, columns: dict[str, str], apply: Callable[..., tuple], keep: Iterable[str] = ("doc_id",), using: Iterable[str] = ()
) -> DataFrame:
    """One row per document: the columns in ``keep`` as they are, then those that ``apply`` makes of its text.

    ``apply`` gets the text, an empty one for null, and the values of the columns
    in ``using``. No other columns are read.
    """
    keep, using = list(keep), list(using)

    def run(batches):
        for batch in batches:
            values = zip(*(batch.column(c).to_pylist() for c in ["text", *using]))
            rows = [apply(text or "", *more) for text, *more in values]
            made = zip(*rows) if rows else [[] for _ in columns]
            arrays = [pa.array(values, ARROW[kind]) for values, kind in zip(made, columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + arrays, [*keep, *columns])

    kept = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    made = [f"{name} {kind}" for name, kind in columns.items()]
    return docs.select(*dict.fromkeys([*keep, "text", *using])).mapInArrow(run, ", ".join(kept + made))


def map_rows(rows: DataFrame, columns: dict[str, str], apply: Callable[[Iterator[tuple]], Iterable[tuple]], batch: int = 1000) -> DataFrame:
    """What ``apply`` makes of each partition: it gets the rows in their order, one at a time, and yields rows of ``columns``."""

    def run(batches):
        made = iter(apply(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))))
        while chunk := list(islice(made, batch)):
            arrays = [pa.array(values, ARROW[kind]) for values, kind in zip(zip(*chunk), columns.values())]
            yield pa.RecordBatch.from_arrays(arrays, list(columns))

    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def running_total(lengths: Column) -> Column:
    """Running sums of an array, in as many passes as its size has binary digits."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(lengths), F.lit(1)))).cast("int"))
    earlier = lambda sums, i, k: F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0))
    return F.aggregate(passes, lengths, lambda sums, k: F.transform(sums, lambda x, i: x + earlier(sums, i, k)))
