"""Running Python over the texts of a DataFrame in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Characters handed to a function at a time, unless one text alone is longer.
CHUNK_CHARS = 1_000_000


def chunks(texts: Sequence[str], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``chars`` characters each."""
    start = held = 0
    for at, text in enumerate(texts):
        held += len(text)
        if held >= chars:
            yield start, at + 1
            start, held = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def with_text_results(
    docs: DataFrame,
    results: str,
    compute: Callable[[list[str]], dict[str, Sequence]],
    text_column: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns that ``compute`` derives from each text; a null text is passed as an empty one.

    ``results`` is the schema of the new columns. ``carry`` names the input
    columns to return, all by default; one named like a result is replaced.
    """
    added = StructType.fromDDL(results)
    carried = [name for name in (docs.columns if carry is None else carry) if name not in added.names]
    schema = StructType([docs.schema[name] for name in carried] + added.fields)
    given = docs.select(*carried, F.coalesce(F.col(text_column), F.lit("")).alias("_text_to_read"))
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(carried))
            rows = batch.select(range(len(carried)))
            values = texts.to_pylist()
            for start, stop in chunks(values):
                found = compute(values[start:stop])
                part = rows.slice(start, stop - start)
                columns = [pa.array(found[field.name], field.type) for field in arrow]
                yield pa.RecordBatch.from_arrays(part.columns + columns, names=carried + added.names)

    return given.mapInArrow(run, schema)
