"""Run a function over a text column in bounded slices, keeping whole rows beside its results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shingles import text_buffers

SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text each, or one longer text."""
    _, offsets = text_buffers(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, min(to, len(texts))
        at = to


def annotate(
    docs: DataFrame, text_col: str, make: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """(doc, result) for every row: ``doc`` is a struct of the kept columns, so no name can clash.

    ``make`` runs once in each task and gives a function from a slice of texts to one result a
    text. Texts are whole; null stays null.
    """
    keep = docs.columns if keep is None else keep
    doc = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")
    # A kept text travels once, inside its row.
    at = keep.index(text_col) if text_col in keep and dict(docs.dtypes)[text_col] == "string" else None
    held = docs.select(doc) if at is not None else docs.select(doc, F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column(1) if at is None else pc.struct_field(batch.column(0), at)
            for a, b in text_slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), function(texts.slice(a, b - a))],
                                                 names=["doc", "result"])
            del batch, texts
            pa.default_memory_pool().release_unused()

    return held.mapInArrow(run, f"doc {held.schema['doc'].dataType.simpleString()}, result {result_type}")
