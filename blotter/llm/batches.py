"""Run a function over the texts of a DataFrame in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.config import ship_package

SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces small enough to hold as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, keep: list[str], text: str, make: Callable[[], Callable],
              fields: list[T.StructField], as_bytes: bool = False) -> DataFrame:
    """One output row per input row: the columns to keep and what a function finds in the text.

    ``make`` is called once per task and returns the function, which takes a
    list of texts and returns one list per field.  A null text is passed on as
    an empty one.  With ``as_bytes`` the texts arrive as UTF-8 bytes.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([*(T.StructField(name, df.schema[name].dataType) for name in keep), *fields])
    arrow = list(to_arrow_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part in slices(batches):
            *columns, texts = part.columns
            found = function(texts.to_pylist())
            columns += [pa.array(values, field.type) for values, field in zip(found, arrow[len(keep):])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [F.col(f"`{name}`") for name in keep]
    return df.select(*kept, content.cast("binary" if as_bytes else "string")).mapInArrow(run, schema)
