"""Removal of long passages that repeat anywhere in a corpus, by column-wise suffix sorting.

Every string of ``length`` bytes has an anchor: the position of its smallest
short-string hash. Equal strings have equal anchors at equal offsets, so only
the surroundings of anchors with the same hash need to be compared. These
contexts form the documents of a collection that is sorted column by column:
from the last column to the first, each round puts one more symbol in front of
every context's suffix, and updates the suffixes' order (the column of the
collection's Burrows-Wheeler transform) and the common prefixes of neighbours.
A string repeats where its suffix shares ``length`` bytes with a neighbour.
Columns are read once, in sequence, and only the order and the common prefixes
are carried on, so that the work is linear in the contexts' size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sessionlens.llm.cells import by_cell, cells
from sessionlens.llm.tables import bounded, load, result_schema, stored, whole_groups

LENGTH = 400
GRAM = 32
PIECE = 1 << 19
POSITION_BITS = 20
ABSENT = 0xFF  # never occurs in UTF-8
CONTEXTS_AT_ONCE = 8192
CONTEXTS_SENT = 65_536


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``GRAM`` bytes of ``data``."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - GRAM + 1
    mixed = np.zeros(count, np.uint64)
    for i, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        mixed += words[8 * i : 8 * i + count] * np.uint64(factor)
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(32))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def anchored_contexts(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """``(start, size, offset, anchor)`` of each context: the strings of ``length`` bytes that share an anchor.

    Its strings start at ``start`` up to ``start + size - length``; the anchor with
    that hash lies ``offset`` bytes after ``start``. Long texts are read in pieces.
    """
    for begin in range(0, max(0, len(data) - length + 1), PIECE):
        piece = np.frombuffer(data, np.uint8, min(PIECE + length - 1, len(data) - begin), begin)
        hashes = gram_hashes(piece)
        position = np.uint64((1 << POSITION_BITS) - 1)
        ranked = (hashes & ~position) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (window_minimum(ranked, length - GRAM + 1) & position).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        ends = np.concatenate([starts[1:], [len(anchors)]])
        at = anchors[starts]
        yield from zip((starts + begin).tolist(), (ends - starts + length - 1).tolist(), (at - starts).tolist(), hashes[at].view(np.int64).tolist())


def repeated_columns(contexts: list[bytes], offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For contexts aligned at their anchors: which column each context begins in, and at which columns it has a repeat.

    The second result has a row per column and an entry per context: whether the
    string of ``length`` bytes from there on also occurs in another context at the
    same column.
    """
    reach = length - GRAM
    columns, count = reach + length, len(contexts)
    begin = reach - offsets
    text = np.full((count, columns), ABSENT, np.uint8)
    for i, (context, at) in enumerate(zip(contexts, begin.tolist())):
        text[i, at : at + len(context)] = np.frombuffer(context, np.uint8)
    text = np.ascontiguousarray(text.T)
    order = np.arange(count)
    differ = np.full(count, columns)  # column where each suffix first differs from the one before it in the order
    repeated = np.zeros((reach + 1, count), bool)
    for column in range(columns - 1, -1, -1):
        symbols = text[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        alike = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != ABSENT)) + 1
        before, here = moved[alike - 1] + 1, moved[alike]
        kept = np.full(count, column)
        kept[alike] = differ[here]
        apart = np.flatnonzero(before != here)
        if len(apart):
            spans = np.stack([before[apart], here[apart]], axis=1).ravel()
            kept[alike[apart]] = np.minimum(np.minimum.reduceat(differ, spans)[::2], differ[here[apart]])
        order, differ = order[moved], kept
        if column <= reach:
            long = np.flatnonzero(differ - column >= length)
            repeated[column, order[long]] = True
            repeated[column, order[long - 1]] = True
    return begin, repeated


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and ends of the runs of true values in each row."""
    edges = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, start = np.nonzero(edges == 1)
    return row, start, np.nonzero(edges == -1)[1]


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans ``(start, end)`` in order, with those that touch or overlap joined."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(spans) - 1]])]], axis=1)


def listed_contexts(key: int, data: bytes, length: int) -> Iterator[list[int]]:
    """``[key, start, last, copies, size, offset, anchor, context]`` of a text's contexts, ``context`` being their hash.

    In periodic text, contexts equal those right before them. Such a run is one
    entry that says where its ``last`` one starts and how many ``copies`` it has.
    """
    view, run = memoryview(data), None
    for start, size, offset, anchor in anchored_contexts(data, length):
        about = [size, offset, anchor, xxh3_64_intdigest(view[start : start + size]) >> 1]
        if run and run[4:] == about and start - run[2] <= length:
            run[2:4] = start, run[3] + 1
            continue
        if run:
            yield run
        run = [key, start, start, 1, *about]
    if run:
        yield run


def find_contexts(rows: DataFrame, length: int) -> DataFrame:
    kinds = {"key": pa.int64(), "start": pa.int64(), "last": pa.int64(), "copies": pa.int64(), "size": pa.int32(), "offset": pa.int32(), "anchor": pa.int64(), "context": pa.int64()}

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "data", 1 << 20):
            texts = zip(batch.column("key").to_pylist(), batch.column("data"))
            every = (context for key, value in texts for context in listed_contexts(key, value.as_buffer().to_pybytes(), length))
            while part := list(islice(every, CONTEXTS_SENT)):
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), kinds.values())], list(kinds))

    schema = "key long, start long, last long, copies long, size int, offset int, anchor long, context long"
    return rows.where(F.length("data") >= length).mapInArrow(found, schema)


def cut_contexts(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """The bytes of the sampled contexts, from the texts that hold them."""
    wanted = samples.groupBy("key").agg(F.collect_list(F.struct("start", "size", "offset", "anchor", "context")).alias("wanted"))
    cut = F.substring(F.col("data"), F.col("one.start").cast("int") + 1, F.col("one.size"))
    pairs = rows.join(wanted, "key").select("data", F.explode("wanted").alias("one"))
    return pairs.select("one.offset", "one.anchor", "one.context", cut.alias("bytes"))


def compare_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """``(anchor, context, start, end)``: the parts of each context that another context of its anchor repeats."""
    rows = by_cell(cells(contexts, "anchor", "context").select("cell", "anchor", "context", "offset", "bytes"))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", CONTEXTS_AT_ONCE):
            # A context can be in several cells; here it must not meet itself.
            names = np.stack([table.column("anchor").to_numpy(), table.column("context").to_numpy()], axis=1)
            table = table.take(np.unique(names, axis=0, return_index=True)[1])
            begin, repeated = repeated_columns(table.column("bytes").to_pylist(), table.column("offset").to_numpy(), length)
            row, start, end = runs(repeated.T)
            found = [table.column("anchor").to_numpy()[row], table.column("context").to_numpy()[row], start - begin[row], end - 1 + length - begin[row]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["anchor", "context", "from", "to"])

    return rows.mapInArrow(compared, "anchor long, context long, from long, to long")


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``(key, spans)`` of the texts ``(key, data)`` that hold a string of ``length`` bytes found elsewhere."""
    contexts = stored(find_contexts(rows, length), "contexts")
    shared = contexts.groupBy("anchor").agg(F.sum("copies").alias("times"), F.min("context").alias("low"), F.max("context").alias("high"))
    # Written first, so that the join can split an anchor that many contexts share.
    shared = stored(shared.where("times > 1").select("anchor", (F.col("low") == F.col("high")).alias("uniform")), "shared-anchors")
    met = stored(contexts.join(shared, "anchor"), "shared-contexts")
    whole = met.where("uniform").select("key", "start", (F.col("last") + F.col("size")).alias("end"))
    mixed = met.where("not uniform")
    sample = F.min(F.struct("key", "start", "size", "offset")).alias("sample")
    variants = stored(mixed.groupBy("anchor", "context").agg(F.sum("copies").alias("times"), sample), "context-variants")
    texts = cut_contexts(rows, variants.select("anchor", "context", "sample.*"))
    partial = compare_contexts(texts, length)
    copied = variants.where("times > 1").select("anchor", "context", F.lit(0).cast("long").alias("from"), F.col("sample.size").cast("long").alias("to"))
    # Every one of a run of copies repeats whole, so its parts may be stretched over the run.
    parts = stored(partial.unionByName(copied), "repeated-parts")
    placed = mixed.join(parts, ["anchor", "context"]).select("key", (F.col("start") + F.col("from")).alias("start"), (F.col("last") + F.col("to")).alias("end"))
    # Spans have at least ``length`` bytes, so those that start within as many overlap and are one.
    near = whole.unionByName(placed).groupBy("key", F.floor(F.col("start") / length)).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return near.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, spans, kept)``: each text's size, the byte ranges removed from it, and the bytes that remain.

    A byte goes if any string of ``length`` bytes that covers it also starts
    somewhere else, in the same text or another; strings are judged on the input.
    Matches never cross texts. A null text counts as empty. Repeated rows are
    repeats of each other, an empty table gives no rows, and other columns are not
    read. ``kept`` is binary, as a cut may part a character.
    """
    data = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_column).alias("id"), data.alias("data")).withColumn("key", F.xxhash64("id", "data"))
    spans = repeated_spans(rows.select("key", "data"), length)

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "data"):
            sizes, cuts, kept = [], [], []
            for value, spans in zip(batch.column("data"), batch.column("spans").to_pylist()):
                text = value.as_buffer().to_pybytes()
                gone = merged(np.array([(s["start"], s["end"]) for s in spans or []], np.int64)).tolist()
                bounds = [0, *(at for span in gone for at in span), len(text)]
                sizes.append(len(text))
                cuts.append([{"start": start, "end": end} for start, end in gone])
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(cuts, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    joined = rows.join(spans, "key", "left").select("id", "data", "spans")
    out = joined.mapInArrow(removed, result_schema(rows, "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))
    return out.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats strings of 400 bytes found elsewhere, and what remains, with its digest."""
    found = remove_repeats(load(spark, data_dir, "documents"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
