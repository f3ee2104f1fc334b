"""Near-duplicate embeddings by lattice hashing.

Each table projects the vectors to eight dimensions at random and files them
under the nearest point of the E8 lattice and under a few neighbouring points.
Vectors that share a point are compared by cosine. With the default settings a
pair at cosine 0.98 shares a point of some table with probability 0.999.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.cells import by_cell, cells
from sessionlens.llm.components import connected_components
from sessionlens.llm.tables import load, stored, whole_groups

THRESHOLD = 0.98
TABLES = 3
PROBES = 3
SCALE = 1.0
SEED = 7
BLOCK_ROWS = 1024


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(signs) for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(whole + halves)


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole vectors with an even sum."""
    rounded = np.round(points)
    error = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(error).argmax(axis=1)[odd]
    rounded[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_points(points: np.ndarray, probes: int) -> np.ndarray:
    """Twice the nearest E8 point of each row, and the next ``probes`` nearest of its neighbours."""
    whole, halves = nearest_even(points), nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - halves) ** 2).sum(axis=1)
    centre = np.where(nearer[:, None], whole, halves)
    steps = shortest_vectors()
    closest = np.argsort((centre - points) @ steps.T, axis=1, kind="stable")[:, :probes]
    return np.rint(2 * np.concatenate([centre[:, None], centre[:, None] + steps[closest]], axis=1)).astype(np.int64)


def lattice_codes(vectors: np.ndarray, labels: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Codes of the lattice points that each unit vector is filed under; labels have codes of their own."""
    factors = np.random.default_rng(SEED).integers(1, 1 << 62, 10) | 1
    out = []
    for table in range(tables):
        directions = np.random.default_rng([SEED, table]).normal(size=(vectors.shape[1], 8)) * scale
        points = nearest_points(vectors @ directions, probes)
        code = (points * factors[:8]).sum(axis=2) + labels[:, None] * factors[8] + table * factors[9]
        out.append((code ^ (code >> 29)) * factors[0])
    return np.concatenate(out, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def met_before(codes: np.ndarray, here: int) -> np.ndarray:
    """Which pairs of rows also share a smaller code than ``here``, and so are counted there."""
    kinds, kind = np.unique(np.where(codes < here, codes, here), axis=0, return_inverse=True)
    shared = np.zeros((len(kinds), len(kinds)), bool)
    for one in kinds.T:
        for other in kinds.T:
            shared |= (one[:, None] == other[None, :]) & (one[:, None] != here)
    kind = kind.ravel()
    return shared[kind[:, None], kind[None, :]]


def first_linked(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is linked to, directly or not."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (lower == root).all():
            return root
        root = lower


def code_columns(vectors: DataFrame) -> DataFrame:
    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in {len(v) for v in batch.column("embedding")}:
                part = batch.filter(pa.array([len(v) == size for v in batch.column("embedding")]))
                codes = lattice_codes(unit(matrix(part.column("embedding"), float)), part.column("label").to_numpy())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "codes"])

    return vectors.select("id", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(coded, "id long, codes array<long>")


def compare(rows: DataFrame, threshold: float) -> DataFrame:
    """``(id, links, root)`` per row and cell: vectors newly found to be linked, and one that it is connected to."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 4096):
            cell = table.column("cell").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            ids, copies, bucket = (table.column(name).to_numpy() for name in ("id", "copies", "bucket"))
            labels = table.column("label").to_numpy()
            side = table.column("side").fill_null(-1).to_numpy()
            embeddings, codes = table.column("embedding").combine_chunks(), matrix(table.column("codes"), np.int64)
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for start, end in zip(bounds, bounds[1:]):
                here = slice(start, end)
                vectors = unit(matrix(embeddings[here], float))
                linked = (vectors @ vectors.T >= threshold) & (labels[here, None] == labels[None, here])
                np.fill_diagonal(linked, False)
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                linked, at = linked[np.ix_(some, some)], some + start
                new = linked & ~met_before(codes[at], bucket[start]) & ((side[at, None] != side[None, at]) | (side[at, None] < 0))
                found.append((ids[at], new @ copies[at], ids[at[first_linked(linked)]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["id", "links", "root"])

    return rows.mapInArrow(compared, "id long, links long, root long")


def linked_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors of one label are linked at a cosine of ``threshold`` or more.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest
    id reachable, and ``kept`` marks it. Equal vectors are compared once and
    counted in full. A row without a label, or whose vector is null, empty, zero or
    holds a null or non-finite component, is linked with nothing. Repeated rows
    count as vectors of their own; those of different lengths are never linked; an empty table gives no rows; other columns are
    not read.
    """
    usable = F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = embeddings.select("vec_id", "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    keyed = rows.withColumn("content", F.when(F.col("usable"), F.struct("label", "embedding")))
    distinct = stored(keyed.where("usable").groupBy("content").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    vectors = distinct.select("id", "copies", F.col("content.label").cast("long").alias("label"), "content.embedding", F.size("content.embedding").alias("dimensions"))
    coded = stored(code_columns(vectors), "lattice-codes")
    filed = coded.select("id", F.explode(F.array_distinct("codes")).alias("bucket"))
    candidates = cells(filed, "bucket", "id", BLOCK_ROWS).join(coded, "id").join(vectors, "id")
    # Vectors of different lengths are never alike.
    candidates = candidates.withColumn("cell", F.xxhash64("cell", "dimensions"))
    found = stored(compare(by_cell(candidates), threshold), "linked-vectors")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    named = distinct.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    classes = named.join(smallest, "root").join(links, "id", "left")
    classes = classes.select("content", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = keyed.join(classes, "content", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return linked_vectors(load(spark, data_dir, "embeddings"))
