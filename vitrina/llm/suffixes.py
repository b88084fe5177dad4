"""Removal of passages that repeat anywhere in the corpus, by a depth-limited radix sort of suffixes.

A window is a suffix cut off at ``depth`` bytes; a repeated window is one whose bytes
also start elsewhere.  Suffixes are told apart digit by digit, the most significant
first, and a group that a digit leaves with one member is dropped, so only repeated text
is ever sorted to the full depth:

1. The first digit is the least 32-byte string (by hash) within the window.  It is the
   same for neighbouring windows, which therefore travel as one run.
2. The second digit is the text of the whole run.  Equal runs are repeated as they are.
3. Runs that share the first digit only are taken apart into blocks of 16 windows, and
   told apart by the text that a block's windows have in common, then by all their text.
4. Blocks that are still undecided are taken apart into windows of full depth.

Equal groups that remain are exactly the repeated windows.  Digits are 64-bit
hashes and are always compared together with the digits before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import release_shuffles, saved, slices
from vitrina.session import shared_folder
from vitrina.sources.snapshot import delete_path

FIRST_DIGIT = 32
BLOCK = 16
SEGMENT = 1 << 18  # window starts handled at a time; their positions fit the low bits of a hash
RUNS_AT_ONCE = 2000  # runs taken apart at a time
_POSITION = np.uint64(SEGMENT * 2 - 1)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(31)


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    found = left * _FACTOR
    found += right
    found ^= found >> _SHIFT
    found *= _FACTOR
    return found


def string_hashes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of FIRST_DIGIT and of ``depth`` bytes that start at each position."""
    size, found, first = 1, _BYTES[data], None
    while size * 2 <= depth:
        found = joined_hash(found[:-size], found[size:])
        size *= 2
        if size == FIRST_DIGIT:
            first = found
    rest = depth - size
    return first, joined_hash(found[:len(found) - rest], found[rest:]) if rest else found


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, ends: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one first digit, in texts that lie in a row and end at ``ends``.

    Yields start, windows, first digit, second digit and whether the run holds a text twice.
    """
    for begin in range(0, len(data) - depth + 1, SEGMENT):
        part = data[begin:begin + SEGMENT + depth - 1]
        first, whole = string_hashes(part, depth)
        at = np.arange(len(first), dtype=np.uint64)
        least = least_within((first & ~_POSITION) | at, depth - FIRST_DIGIT + 1) & _POSITION
        starts = np.arange(begin, begin + len(least))
        text = np.searchsorted(ends, starts, "right")
        valid = starts + depth <= ends[text]
        starts, text, least, whole = starts[valid], text[valid], least[valid].astype(np.int64), whole[valid]
        if not len(starts):
            continue
        new = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        last = np.append(new[1:], len(starts)) - 1
        digit = first[least[new]]
        shape = ((last - new) << 20 | (least[new] - (starts[new] - begin))).astype(np.uint64)
        second = joined_hash(joined_hash(whole[new], whole[last]), shape)
        # Text of a short period gives the same run again and again; such runs become one.
        other = np.flatnonzero((np.diff(second, prepend=~second[:1]) != 0) | (np.diff(digit, prepend=~digit[:1]) != 0)
                               | (np.diff(text[new], prepend=-1) != 0))
        count = np.diff(np.append(new[other], len(starts)))
        yield starts[new[other]], count, digit[other], second[other], np.diff(np.append(other, len(new))) > 1


def joined_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a batch's texts in a row, and where each text ends."""
    texts = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts), np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def runs_of(texts: DataFrame, depth: int) -> DataFrame:
    """All runs: the text's id and check sum, start, windows, the two digits, copies (2 if known to repeat)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, ends = joined_texts(part)
                for start, count, first, second, twice in window_runs(data, ends, depth):
                    text = np.searchsorted(ends, start, "right")
                    at = pa.array(text)
                    start = start - np.append(0, ends)[text]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(at), part.column("sum").take(at), pa.array(start), pa.array(count, pa.int64()),
                         pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(1 + twice.astype(np.int32))],
                        ["id", "sum", "start", "count", "first", "second", "copies"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(each, f"id {kind}, sum long, start long, count long, first long, second long, copies int")


def packed_texts(texts: DataFrame) -> DataFrame:
    """``texts`` with the column text compressed to packed, for joins that move it."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            packed = [press.compress(x.as_buffer()) for x in batch.column(at).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()) if i == at else c for i, c in enumerate(batch.columns)],
                ["packed" if i == at else n for i, n in enumerate(batch.schema.names)])

    return texts.mapInArrow(each, T.StructType([
        T.StructField("packed", T.BinaryType()) if f.name == "text" else f for f in texts.schema]))


def taken_apart(runs: DataFrame, texts: DataFrame, depth: int, size: int) -> DataFrame:
    """``runs`` (id, sum, start, count, first) in blocks of ``size`` windows, with two more digits.

    core is the text that all windows of a block have in common, second the text of the
    whole block.  Blocks are counted from the place of the first digit, so equal texts are
    cut alike.
    """
    def in_blocks(part: pa.RecordBatch, data: list[np.ndarray], rows: np.ndarray, start: np.ndarray,
                  count: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        count = np.minimum(count, depth - FIRST_DIGIT + 1)  # longer runs go on with the same windows
        text = np.concatenate([data[r][a:a + n + depth - 1] for r, a, n in zip(rows.tolist(), start.tolist(), count.tolist())])
        begin = np.cumsum(count + depth - 1) - (count + depth - 1)
        digit, whole = string_hashes(text, depth)
        core = string_hashes(text, depth - size + 1)[1]
        reach = count + depth - FIRST_DIGIT
        run = np.repeat(np.arange(len(count)), reach)
        at = np.arange(len(run)) - np.repeat(np.cumsum(reach) - reach, reach) + begin[run]
        same = np.flatnonzero(digit[at] == first.view(np.uint64)[run])
        anchor = at[same[np.unique(run[same], return_index=True)[1]]]
        run = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + begin[run]
        block = (anchor[run] - at) // size
        new = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        many = np.diff(np.append(new, len(run)))
        run, at, block = run[new], at[new], block[new]
        shape = ((anchor[run] - at) << 20 | many).astype(np.uint64)
        second = joined_hash(joined_hash(whole[at], whole[at + many - 1]), shape)
        core = joined_hash(core[anchor[run] - block * size], block.astype(np.uint64))
        row = pa.array(rows[run])
        return pa.RecordBatch.from_arrays(
            [part.column("id").take(row), part.column("sum").take(row), pa.array(start[run] + at - begin[run]), pa.array(many),
             pa.array(first[run]), pa.array(core.view(np.int64)), pa.array(second.view(np.int64))],
            ["id", "sum", "start", "count", "first", "core", "second"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_text = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                data = [np.frombuffer(open_text.decompress(x.as_py()), np.uint8) for x in part.column("packed")]
                every = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("runs")).to_numpy())
                fields = [part.column("runs").flatten().field(i).to_numpy() for i in range(3)]
                for least in range(0, len(every), RUNS_AT_ONCE):
                    rows, start, count, first = (x[least:least + RUNS_AT_ONCE] for x in (every, *fields))
                    yield in_blocks(part, data, rows, start, count, first)

    by_text = runs.groupBy("id", "sum").agg(F.collect_list(F.struct("start", "count", "first")).alias("runs"))
    kind = runs.schema["id"].dataType.simpleString()
    return texts.join(by_text, ["id", "sum"]).select("id", "sum", "packed", "runs").mapInArrow(
        each, f"id {kind}, sum long, start long, count long, first long, core long, second long")


def equal_runs(runs: DataFrame, digits: list[str]) -> DataFrame:
    """Runs equal to another in ``digits`` and second."""
    groups = runs.groupBy(*digits, "second").agg(F.sum("copies").alias("n")).filter("n > 1")
    return runs.join(groups.drop("n"), [*digits, "second"]).select("id", "sum", "start", "count")


def undecided_runs(runs: DataFrame, digits: list[str]) -> DataFrame:
    """One run of each text that shares ``digits``, but not second, with others."""
    groups = runs.groupBy(*digits, "second").agg(F.min(F.struct("id", "sum", "start", "count")).alias("one"))
    several = groups.groupBy(*digits).agg(F.count("*").alias("kinds")).filter("kinds > 1").select(*digits)
    return groups.join(several, digits).select("one.*", "first").distinct()


def repeated_windows(docs: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """id, sum, start and count of all runs of windows that also start elsewhere.

    ``docs`` has id, sum and text, ``texts`` the same with the text packed.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/passages-{uuid.uuid4().hex}"

    def step(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` by way of a file that goes when the steps are done; nothing refers to their shuffles any more."""
        rows.write.parquet(f"{folder}/{name}")
        del rows
        release_shuffles(spark)
        return spark.read.parquet(f"{folder}/{name}")

    runs = runs_of(docs, depth)
    shared = runs.groupBy("first").agg(F.sum("copies").alias("n")).filter("n > 1").select("first")
    runs = step(runs.join(shared, "first"), "runs")
    found, digits, last = saved(equal_runs(runs, ["first"])), ["first"], "runs"
    for size in (BLOCK, 1):
        undecided = step(undecided_runs(runs, digits), f"undecided-{size}")
        delete_path(spark, f"{folder}/{last}")
        last = f"blocks-{size}"
        runs = step(taken_apart(undecided, texts, depth, size).withColumn("copies", F.lit(1)), last)
        digits = ["first", "core"]
        found = found.unionByName(saved(equal_runs(runs, digits)))
        release_shuffles(spark)
    delete_path(spark, folder)
    return found


def without_repeats(docs: DataFrame, depth: int = 200, key: str = "doc_id", text: str = "text",
                    carried: list[str] | None = None) -> DataFrame:
    """Each document without the bytes of strings of ``depth`` bytes that also start elsewhere.

    Returns the columns ``carried`` (by default the key), kept (the remaining bytes),
    n_bytes, n_removed and n_spans (removed runs).  Every occurrence goes, also within one
    document.  A null text counts as empty; a row that occurs twice repeats itself, and so
    all its windows go.  Null keys are kept.
    """
    raw = F.coalesce(docs[text].cast("string"), F.lit("")).cast("binary")
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.coalesce(docs[key], F.lit(-1).cast(kind)).alias("id"), F.crc32(raw).alias("sum"),
                        F.struct(*(carried or [key])).alias("doc"), raw.alias("text"))
    release_shuffles(docs.sparkSession)
    packed = saved(packed_texts(texts))
    spans = repeated_windows(texts.drop("doc"), packed, depth).groupBy("id", "sum").agg(
        F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_text = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for packed, spans in zip(part.column("packed"), part.column("spans")):
                    data = np.frombuffer(open_text.decompress(packed.as_py()), np.uint8)
                    gone = np.zeros(len(data) + 2, np.int32)
                    if spans.is_valid:
                        start, count = (spans.values.field(i).to_numpy() for i in range(2))
                        np.add.at(gone, start + 1, 1)
                        np.add.at(gone, start + count + depth, -1)
                    gone = np.cumsum(gone)[:-1] > 0  # after a leading False
                    rows.append((data[~gone[1:]].tobytes(), len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())))
                kept, *counts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                    ["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = packed.join(spans, ["id", "sum"], "left").select("doc", "packed", "spans")
    numbers = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    found = joined.mapInArrow(cut, T.StructType([joined.schema["doc"], T.StructField("kept", T.BinaryType()), *numbers]))
    return found.select("doc.*", "kept", "n_bytes", "n_removed", "n_spans")


def documents_without_repeats(docs: DataFrame, depth: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text.  Of a character cut in two nothing stays."""
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.struct(*docs.columns).alias("row"))
    found = without_repeats(rows, depth, "key", "text", ["row"])
    left = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return found.select(F.when(F.col("n_removed") == 0, F.col("row")).otherwise(
        F.col("row").withField(text, left)).alias("row")).select("row.*")
