"""Documents that hold benchmark items, found by shared character q-grams and banded alignment.

A text within ``e`` edits of an item of ``m`` characters shares at least
``m + 1 - q (e + 1)`` of its q-grams, all within ``e`` diagonals of each other.
Shared q-grams are therefore counted in overlapping bands of diagonals; only
regions whose count meets the bound are aligned, within their band.

Texts are compared in lower case with all ASCII punctuation and white space as
single spaces. Lengths, edits and positions count UTF-8 bytes of that form.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sessionlens.llm.tables import bounded, load, result_schema

GRAM = 8
EDIT_SHARE = 0.1
BLOCK_BYTES = 8 << 20
PIECE = 1 << 20
FILTER_BITS = 22
GAP = 0  # in no normalised text
FOLDED = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def normalised(text: str | None) -> np.ndarray:
    data = FOLDED[np.frombuffer((text or "").lower().encode(), np.uint8)]
    blank = data == 32
    return data[~(blank & np.concatenate([[True], blank[:-1]]))] if len(data) else data


def grams(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """Each ``size`` bytes of ``data``, at most eight, as one number."""
    if len(data) < size:
        return np.empty(0, "<u8")
    padded = np.ascontiguousarray(data) if size == 8 else np.concatenate([data, np.zeros(8 - size, np.uint8)])
    codes = np.ndarray(len(data) - size + 1, "<u8", padded, strides=(1,))
    return codes if size == 8 else codes & np.uint64((1 << 8 * size) - 1)


def gram_size(length: int, edit_share: float) -> int:
    """The longest q-gram of which an item with all its edits still shares one."""
    return max(1, min(GRAM, length // (math.floor(length * edit_share) + 1)))


def filter_slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


@dataclass
class Items:
    """A block of benchmark items with an index of their q-grams."""

    ids: list
    texts: list[np.ndarray]
    edit_share: float
    gram: int = GRAM

    def __post_init__(self) -> None:
        self.sizes = np.array([len(text) for text in self.texts])
        self.edits = np.floor(self.sizes * self.edit_share).astype(np.int64)
        self.least = np.maximum(1, self.sizes + 1 - self.gram * (self.edits + 1))
        codes = [grams(text, self.gram) for text in self.texts]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        self.codes, self.starts = np.unique(every[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(every))
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.at = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[filter_slot(self.codes)] = True

    def shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place in the item and place in ``data`` of every q-gram that they share."""
        codes = grams(data, self.gram)
        maybe = np.flatnonzero(self.filter[filter_slot(codes)])
        slot = np.minimum(np.searchsorted(self.codes, codes[maybe]), len(self.codes) - 1)
        same = self.codes[slot] == codes[maybe]
        maybe, slot = maybe[same], slot[same]
        counts = self.ends[slot] - self.starts[slot]
        ends = np.cumsum(counts)
        entry = np.repeat(self.starts[slot] - (ends - counts), counts) + np.arange(counts.sum())
        return self.item[entry], self.at[entry], np.repeat(maybe, counts)

    def regions(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item, lowest, highest)`` diagonal of the bands that share enough different q-grams."""
        item, at, place = self.shared(data)
        longest = int(self.sizes.max()) + 1
        width = len(data) + 2 * longest + 2
        strip = item * width + (place - at + longest) // (self.edits[item] + 1)
        bands = np.concatenate([strip, strip - 1])  # each band is two neighbouring strips of diagonals
        order = np.argsort(bands, kind="stable")
        starts = np.flatnonzero(np.diff(bands[order], prepend=-2))
        ends = np.append(starts[1:], len(bands))
        least = self.least[item[order[starts] % len(item)]] if len(item) else starts
        for start, end in zip(starts[ends - starts >= least].tolist(), ends[ends - starts >= least].tolist()):
            members = order[start:end] % len(item)
            found = int(item[members[0]])
            if min(len(np.unique(at[members])), len(np.unique(place[members]))) >= self.least[found]:
                low = (int(bands[order[start]]) - found * width) * (int(self.edits[found]) + 1) - longest
                yield found, low, low + 2 * int(self.edits[found]) + 1

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, edits, start, end)`` of regions of ``data`` within an item's edit budget."""
        for item, low, high in self.regions(data):
            limit, size = int(self.edits[item]), int(self.sizes[item])
            start = max(0, low)
            exact = data[start : high + size + limit].tobytes().find(self.texts[item].tobytes())
            if exact >= 0:
                yield item, 0, start + exact, start + exact + size
                continue
            edits, begin, end = aligned(self.texts[item], data, low - limit, high + limit)
            if edits <= limit:
                yield item, edits, begin, end


def aligned(item: np.ndarray, data: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a region of ``data`` between two diagonals, and that region.

    Row by row over the item; entry ``d`` of a row is the cell on diagonal
    ``low + d``. The region's start travels with the costs. Putting a gap between
    texts in place of a character costs more than leaving the character out, so
    that a region never reaches out of its text.
    """
    width, never = high - low + 1, 1 << 20
    diagonals = np.arange(width)
    column = low + diagonals
    valid = (column >= 0) & (column <= len(data))
    scale = 1 << 32
    cost = np.where(valid, column, never * scale)  # edits * scale + start
    padded = np.concatenate([data, [GAP]])
    change = np.where(padded == GAP, 2 * scale, scale)
    for row in range(1, len(item) + 1):
        column = low + row + diagonals
        valid = (column >= 0) & (column <= len(data))
        inside = valid & (column >= 1)
        before = np.clip(column - 1, 0, len(data))
        step = np.where(inside, cost + (padded[before] != item[row - 1]) * change[before], never * scale)
        step[:-1] = np.minimum(step[:-1], cost[1:] + scale)
        step = np.minimum.accumulate(step - diagonals * scale) + diagonals * scale
        cost = np.where(valid, step, never * scale)
    best = int(np.argmin(cost))
    return int(cost[best] // scale), int(cost[best] % scale), int(low + len(item) + best)


def search(texts: Iterable[str | None], items: Items) -> dict[tuple[int, int], tuple[int, int, int]]:
    """The closest region ``(edits, start, end)`` for each text's place and item found in it.

    Texts are searched together, with gaps that no item can bridge. Long ones are
    cut into pieces that overlap by more than any item's region.
    """
    gap = np.full(int(items.sizes.max() + items.edits.max()) + GRAM, GAP, np.uint8)
    overlap = 2 * len(gap)
    out: dict[tuple[int, int], tuple[int, int, int]] = {}
    held: list[tuple[int, int, np.ndarray]] = []

    def flush() -> None:
        offsets = np.cumsum([0] + [len(piece) + len(gap) for _, _, piece in held])
        for item, edits, begin, end in items.matches(np.concatenate([part for _, _, piece in held for part in (piece, gap)])):
            one = int(np.searchsorted(offsets, begin, side="right")) - 1
            row, start, _ = held[one]
            match = (edits, begin - int(offsets[one]) + start, end - int(offsets[one]) + start)
            out[row, item] = min(out.get((row, item), match), match)
        held.clear()

    for row, text in enumerate(texts):
        data = normalised(text)
        for start in range(0, max(1, len(data) - overlap), PIECE):
            held.append((row, start, data[start : start + PIECE + overlap]))
            if len(held[-1][2]) >= PIECE:
                flush()
    if held:
        flush()
    return out


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, edit_share: float, block_bytes: int) -> Iterator[Items]:
    """The benchmark in blocks of about ``block_bytes``, so that one at a time can be broadcast.

    Items too short to share a whole q-gram after all their edits get shorter ones, in blocks of their own.
    """
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text")).alias("size")).first().size or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        texts = [(row.id, normalised(row.text)) for row in rows]
        kept = [(key, text) for key, text in texts if len(text) >= GRAM]
        sizes = [gram_size(len(text), edit_share) for _, text in kept]
        for part in ([at for at, size in enumerate(sizes) if size == GRAM], [at for at, size in enumerate(sizes) if size < GRAM]):
            if part:
                yield Items([kept[at][0] for at in part], [kept[at][1] for at in part], edit_share, min(sizes[at] for at in part))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(id, item, edits, similarity, start, end)`` for each text and benchmark item that it holds.

    An item counts as held if some region of the text is within ``edit_share`` of
    its length in edits; the closest region is reported, the first of equals. Null
    texts hold nothing, and items that are null or shorter than a q-gram are in no
    text. Repeated rows are searched one by one; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item_kind = benchmark.schema[item_column].dataType
    schema = result_schema(rows, f"item {item_kind.simpleString()}, edits long, similarity double, start long, end long")
    arrow_kind = to_arrow_type(item_kind)
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark, item_column, item_text_column, edit_share, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast((block.ids, block.texts, block.edit_share, block.gram))

        def searched(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(*shared.value)
            for batch in bounded(batches, "text", PIECE):
                found = search(batch.column("text").to_pylist(), items)
                row = [at for at, _ in found]
                columns = list(zip(*[(items.ids[i], edits, 1 - edits / int(items.sizes[i]), start, end) for (_, i), (edits, start, end) in found.items()])) or [[]] * 5
                kinds = [arrow_kind, pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row, pa.int64())), *arrays], ["id", "item", "edits", "similarity", "start", "end"])

        out = out.unionByName(rows.mapInArrow(searched, schema))
    return out.withColumnRenamed("id", id_column).withColumnRenamed("item", item_column)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, exactly or with up to a tenth of it edited."""
    return contaminated(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
