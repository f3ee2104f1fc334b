"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints that differ in at most ``radius`` of 64 bits agree on some of the
bit groups they are cut into, so candidates are those that agree on two of them.
Within a task the candidates' bits are stored as vertical planes, eight rows to
a byte; all distances at one offset are then counted at once by carry-save
counters, and rows whose count has passed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sessionlens.llm.cells import by_cell, cells
from sessionlens.llm.components import connected_components
from sessionlens.llm.tables import bounded, load, result_schema, stored, whole_groups

BITS = 64
SEED = 42
RADIUS = 3
SHINGLE_WORDS = 3
PLANES_AT_ONCE = 8
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in more than half of the word shingles' hashes.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle is one shingle; without any word it is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start : start + HASHES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(shingle_words)])) if len(part) >= shingle_words else [b" ".join(part)]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of each row's whole text, the 64 bits as a signed long."""

    def printed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else None, shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(printed, result_schema(rows, "fingerprint long")).withColumnRenamed("id", id_column)


def within_radius(planes: np.ndarray, shifted: np.ndarray, at: np.ndarray, lanes: np.ndarray, step: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``lanes`` (bits of the bytes ``at``) hold rows at most ``radius`` bits from their partners.

    Partners lie ``step`` bytes further in the shifted planes. Counters are kept
    as bit slices too, and bytes all of whose lanes have passed the radius are dropped.
    """
    slices = radius.bit_length()
    counts = np.zeros((slices, len(at)), np.uint8)
    for plane in range(BITS):
        carry = planes[plane][at] ^ shifted[plane][at + step]
        for i in range(slices):
            counts[i], carry = counts[i] ^ carry, counts[i] & carry
        lanes = lanes & ~carry
        if plane % PLANES_AT_ONCE == PLANES_AT_ONCE - 1:
            alive = lanes != 0
            if not alive.any():
                return at[:0], lanes[:0]
            if not alive.all():
                at, lanes, counts = at[alive], lanes[alive], counts[:, alive]
    return at, lanes


def clusters(cell: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each row the first row that it is linked to, directly or not, within its cell.

    ``cell`` is sorted. Rows that are already known to be linked are not compared
    again, so a dense group costs little more than its size.
    """
    rows = len(cell)
    root = np.arange(rows)
    bits = np.unpackbits(prints.view(np.uint8).reshape(rows, 8), axis=1, bitorder="little").T
    padded = np.zeros((BITS, rows + 16), np.uint8)
    padded[:, :rows] = bits
    planes = np.packbits(padded, axis=1, bitorder="little")
    shifts = [np.packbits(padded[:, i:], axis=1, bitorder="little") for i in range(8)]
    near = np.arange(rows)
    for offset in range(1, rows):
        near = near[near + offset < rows]
        near = near[cell[near] == cell[near + offset]]
        if not len(near):
            break
        apart = near[root[near] != root[near + offset]]
        if not len(apart):
            continue
        lanes = np.zeros(planes.shape[1], np.uint8)
        np.bitwise_or.at(lanes, apart >> 3, (1 << (apart & 7)).astype(np.uint8))
        at = np.flatnonzero(lanes)
        at, found = within_radius(planes, shifts[offset & 7], at, lanes[at], offset >> 3, radius)
        row, bit = np.nonzero(np.unpackbits(found[:, None], axis=1, bitorder="little"))
        linked = at[row] * 8 + bit
        linked = linked[np.bitwise_count(prints[linked] ^ prints[linked + offset]) <= radius]
        for a, b in zip(linked.tolist(), (linked + offset).tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while len(linked) and (root[root] != root).any():
            root = root[root]
    return root


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct ``fingerprint`` values as all pairs within the radius would."""
    groups = radius + 2
    bounds = [BITS * i // groups for i in range(groups + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))])
    rows = by_cell(cells(prints.select("fingerprint", F.explode(keys).alias("bucket")), "bucket", "fingerprint").select("cell", "fingerprint"))

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            values = table.column("fingerprint").to_numpy()
            root = clusters(table.column("cell").to_numpy(), values.view(np.uint64), radius)
            at = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(values[at]), pa.array(values[root[at]])], ["a", "b"])

    return rows.mapInArrow(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``(id, fingerprint, component_id)``: the smallest id reachable over links of at most ``radius`` bits.

    A null or blank text has fingerprint 0 and is linked like any other. Repeated
    rows stay repeated and share a component; an empty table gives no rows; other
    columns are not read.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("smallest"))
    roots = connected_components(links(distinct, radius))
    named = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_column, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id among its near copies."""
    found = near_duplicates(load(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
