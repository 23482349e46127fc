"""Product codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

A search first looks up the grid cell that holds the part. For each cell it keeps the
entries that can be nearest to some point of the cell's box: those whose least distance to
the box is no more than the smallest of all greatest distances. Only they are
measured, in whole numbers, so codes and codebooks are the same at every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lastmile.llm.frames import map_batches

# Components are kept as whole multiples of 1/1024.
SCALE = 1024
# Cells are 2**5 steps wide; the grid has 64 of them in each direction, which covers components from -1 to 1.
CELL_BITS = 5
CELLS = 64
# Cells that one search remembers before it starts anew.
MEMO_CELLS = 1 << 16
# Vectors measured at once.
CHUNK = 1024


class CellSearch:
    """Exact nearest entries of one codebook; equal distances go to the lower index."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        self.memo: dict[bytes, np.ndarray] = {}
        low = (np.arange(CELLS) - CELLS // 2 << CELL_BITS)[:, None]
        high = low + (1 << CELL_BITS) - 1
        # Squared distances from each interval to each entry, one table per component.
        self.near = [np.maximum(np.maximum(low - column, column - high), 0) ** 2 for column in codebook.T]
        self.far = [np.maximum(abs(column - low), abs(column - high)) ** 2 for column in codebook.T]

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """The entries to measure for each cell, in ascending order; outside the grid, all."""
        keys = [cell.tobytes() for cell in cells]
        if len(self.memo) > MEMO_CELLS:
            self.memo.clear()
        unknown = {key: at for at, key in enumerate(keys) if key not in self.memo}
        if unknown:
            new = cells[list(unknown.values())]
            inside = ((new >= 0) & (new < CELLS)).all(axis=1)
            near = np.zeros((len(new), len(self.codebook)), np.int64)
            far = np.zeros_like(near)
            for at, column in enumerate(np.clip(new, 0, CELLS - 1).T):
                near += self.near[at][column]
                far += self.far[at][column]
            possible = (near <= far.min(axis=1, keepdims=True)) | ~inside[:, None]
            self.memo.update((key, np.flatnonzero(row)) for key, row in zip(unknown, possible))
        return [self.memo[key] for key in keys]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry to each point."""
        lists = self._candidates(np.clip((points >> CELL_BITS) + CELLS // 2, -1, CELLS).astype(np.int8))
        sizes = np.array([len(found) for found in lists])
        entries, owner = np.concatenate(lists), np.repeat(np.arange(len(points)), sizes)
        distances = ((points[owner] - self.codebook[entries]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distances, np.cumsum(sizes) - sizes)
        hits = np.flatnonzero(distances == least[owner])
        first = hits[np.unique(owner[hits], return_index=True)[1]]
        return entries[first], least


def whole_steps(values: np.ndarray, dims: int) -> np.ndarray:
    """Components as whole steps, rounded down; beyond a bound at which a distance still fits 64 bits, the bound."""
    limit = isqrt(2**62 // max(dims, 1)) // 2
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -limit, limit).astype(np.int64)


def _points(column: pa.Array, dims: int, parts: int) -> np.ndarray:
    """The batch's vectors by part; a length that the parts cannot share equally is filled up with zeros."""
    flat = whole_steps(column.flatten().to_numpy(zero_copy_only=False), dims).reshape(-1, dims)
    padded = np.pad(flat, ((0, 0), (0, -dims % parts)))
    return padded.reshape(len(flat), parts, padded.shape[1] // parts)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a vector of one or more components, all finite, as ``id``, ``vector`` and the columns to keep."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    return kept.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *(F.col(name).alias(f"kept_{name}") for name in keep))


def _usual_length(vectors: DataFrame) -> int:
    """The length that most vectors have."""
    found = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return found["dims"] if found else 0


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> np.ndarray:
    """Codebooks of whole numbers, shaped part, entry, component.

    They start as the vectors with the smallest ids. Each round moves every entry to the mean,
    rounded down, of the parts nearest to it; entries without parts stay. All vectors take part;
    tasks send sums per entry, so the driver holds only the codebooks. Vectors of an unusual length
    are left out; a table with fewer vectors than entries gives fewer entries.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    dims = _usual_length(rows)
    fitting = rows.where(F.size("vector") == dims)
    first = [row["vector"] for row in fitting.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    start = pa.array(first, pa.list_(pa.float64()))
    codebooks = np.ascontiguousarray(_points(start, dims, parts).transpose(1, 0, 2)) if first else np.zeros((parts, 0, 0), np.int64)
    schema = T.StructType.fromDDL("slot int, total long")
    for _ in range(rounds if codebooks.size else 0):

        def sums(batches: Iterator[pa.RecordBatch], codebooks=codebooks) -> Iterator[pa.RecordBatch]:
            searches = [CellSearch(codebook) for codebook in codebooks]
            totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for batch in batches:
                points = _points(batch.column(0), dims, parts)
                for at in range(0, len(points), CHUNK):
                    for part, search in enumerate(searches):
                        chunk = points[at : at + CHUNK, part]
                        nearest, _ = search.nearest(chunk)
                        np.add.at(totals[part], nearest, np.pad(chunk, ((0, 0), (0, 1)), constant_values=1))
            slots = np.flatnonzero(totals)
            columns = [pa.array(slots, pa.int32()), pa.array(totals.ravel()[slots], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(schema))

        summed = fitting.select("vector").mapInArrow(sums, schema).groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")))
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), object)
        for slot, total in summed.collect():
            totals.flat[slot] = int(total)
        used = totals[:, :, -1] > 0
        codebooks = codebooks.copy()
        codebooks[used] = (totals[used][:, :-1] // totals[used][:, -1:]).astype(np.int64)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each vector's entry numbers and the squared distance to the vector they stand for.

    Returns ``id``, ``codes`` (one number per part), ``error`` and the columns named in ``keep``. Rows
    without a vector, with an empty one, or with a missing or infinite component, are left out. A vector whose length is
    not that of the codebooks has NULL ``codes`` and ``error``.
    """
    rows = usable_vectors(vectors, id_col, vector_col, keep)
    dims = _usual_length(rows)
    fitted = rows.withColumn("vector", F.when(F.size("vector") == dims, F.col("vector")))
    fields = [rows.schema["id"], *(rows.schema[f"kept_{name}"] for name in keep), *T.StructType.fromDDL("codes array<int>, error long")]

    def start():
        searches = [CellSearch(codebook) for codebook in codebooks]

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            column = batch.column("vector")
            points = _points(column, dims, len(codebooks))
            codes, errors = np.zeros(points.shape[:2], np.int32), np.zeros(len(points), np.int64)
            for at in range(0, len(points), CHUNK):
                for part, search in enumerate(searches):
                    codes[at : at + CHUNK, part], distances = search.nearest(points[at : at + CHUNK, part])
                    errors[at : at + CHUNK] += distances
            present = column.is_valid().to_numpy(zero_copy_only=False)
            place = pa.array(np.cumsum(present) - 1, mask=~present)
            coded = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, len(codebooks), dtype=np.int32), codes.ravel())
            return {
                **{field.name: batch.column(field.name) for field in fields[:-2]},
                "codes": coded.take(place),
                "error": pa.array(errors).take(place),
            }

        return step

    coded = map_batches(fitted, start, T.StructType(fields))
    return coded.select("id", "codes", "error", *(F.col(f"kept_{name}").alias(name) for name in keep))
