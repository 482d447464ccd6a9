"""Running numpy code over the texts of a DataFrame, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.llm.words import CHUNK_BYTES, chunks, text_bytes

Work = Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list]


def map_texts(docs: DataFrame, setup: Callable[[], Work], fields: str,
              keep: list[str] | None = None, needs: tuple[str, ...] = (),
              chunk: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` with the new columns ``fields`` (a DDL string), made from column ``text``.

    ``setup`` runs once in a task and returns a function. That gets the UTF-8
    bytes of some documents, their offsets and their rows, and returns a list or
    array for each new column. It is called for about ``chunk`` bytes of text at
    a time, or one longer document. ``keep`` names the columns to return, all by
    default; new columns replace old ones of the same name. ``needs`` names
    columns besides ``text`` that the function reads from the rows.
    """
    new = T.StructType.fromDDL(fields)
    names = [c for c in dict.fromkeys(docs.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([docs.schema[c] for c in names] + new.fields)
    needed = docs.select(*(f"`{c}`" for c in docs.columns if c in {*names, "text", *needs}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work = setup()
        kinds = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in chunks(offsets, chunk):
                rows = batch.slice(a, b - a)
                made = work(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], rows)
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                        for x, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), *made],
                                                 names=[*names, *new.names])
    return needed.mapInArrow(run, schema)
