"""Column functions that compute on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from keyfeed.workspace import ship_package


def arrow_function(schema: str | StructType) -> Callable:
    """Makes a column function of one that takes and returns Arrow arrays, with this package sent along."""
    ship_package(SparkSession.active())
    return F.arrow_udf(schema)


def text_function(rows: Callable[[Sequence[str]], Iterable[tuple]], schema: str) -> Callable[[Column | str], Column]:
    """A column function from text to a struct of ``schema``.

    ``rows`` takes the texts of one Arrow batch, NULL given as the empty text,
    and yields one tuple per text, in order.
    """
    fields = StructType.fromDDL(schema)

    @arrow_function(fields)
    def apply(texts: pa.Array) -> pa.Array:
        found: Any = list(zip(*rows([t or "" for t in texts.to_pylist()]), strict=True)) or [[]] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(values, to_arrow_type(f.dataType)) for values, f in zip(found, fields, strict=True)],
            names=fields.names,
        )

    return apply
