"""Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns called ``names`` in any letter case, as Spark resolves names."""
    gone = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def add_columns(df: DataFrame, schema: str,
                function: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns of ``schema`` computed batch by batch in Python.

    Columns of the same names are replaced. Rows keep their partition, so there is no
    shuffle, and a lost task only repeats its own rows.
    """
    added = _parse_datatype_string(schema)
    clashing = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in clashing]
    names = kept + [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(old + function(batch), names=names)

    fields = [df.schema[c] for c in kept] + [StructField(f.name, f.dataType) for f in added]
    return df.mapInArrow(run, StructType(fields))
