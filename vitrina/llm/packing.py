"""Best-fit packing of token pieces into sequences of a fixed length.

Pieces are dealt over partitions by a hash.  Each partition packs its own by best-fit
decreasing and works out how few sequences any packing of them needs, from dual
feasible functions.  A partition that is above that bound, or that has room left,
gives its emptiest sequences back.  What partitions give back is dealt anew over fewer
partitions and packed again, so gaps of one partition are filled by pieces of another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import saved


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the sequences needed, the best over a family of dual feasible functions.

    For a threshold k, pieces over capacity - k fill a sequence each, pieces of half the
    capacity or more need one each, and pieces under k count nothing.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half = capacity // 2
    k = np.arange(half + 1)
    alone = number[-1] - number[half]
    huge_free = number[capacity - k] - number[half]
    room = huge_free * capacity - (total[capacity - k] - total[half])
    small = total[half] - np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    more = np.maximum(0, -(-(small - room) // capacity))
    return int((alone + more).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest first into the fullest sequence that has room.

    Sequences are kept by the room they have left; the bits of one integer say which rooms occur.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurs, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = occurs >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            one = by_room[room].pop()
            if not by_room[room]:
                occurs ^= 1 << room
        else:
            one, room, made = made, capacity, made + 1
        sequence[i], offset[i] = one, capacity - room
        if room > size:
            by_room[room - size].append(one)
            occurs |= 1 << (room - size)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length",
         per_partition: int = 100_000, rounds: int = 4) -> DataFrame:
    """``pieces`` with sequence_id and offset, in few sequences of at most ``capacity`` tokens.

    Lengths must lie between 1 and ``capacity``.  Offsets within a sequence have no
    gaps.  Equal rows are separate pieces.  An empty table gives an empty result.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_closed", "_order", "_part")]
    open_rows = pieces.select(*names)
    schema = T.StructType([*open_rows.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("_closed", T.BooleanType())])
    open_rows = saved(open_rows)
    done, many = None, open_rows.count()
    for turn in range(rounds):
        groups = max(1, -(-many // per_partition))
        last = turn == rounds - 1 or (turn > 0 and groups == 1)

        def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values([length, "_order"], ascending=[False, True], kind="stable")
            sizes = rows[length].to_numpy().astype(np.int64)
            sequence, offset = best_fit(sizes, capacity)
            fill = np.bincount(sequence, weights=sizes)
            gap = len(fill) - fewest_sequences(sizes, capacity)
            given = np.zeros(len(fill), bool)
            if not last:
                emptiest = np.argsort(fill, kind="stable")[:64 * (1 + gap)]
                given[emptiest[fill[emptiest] < capacity]] = True
            first = (turn * (1 << 24) + int(key[0])) << 32
            return rows[names].assign(sequence_id=sequence + first, offset=offset, _closed=~given[sequence])

        mixed = F.xxhash64(*names, F.lit(turn))
        packed = saved(open_rows.withColumn("_order", mixed).withColumn("_part", F.pmod(mixed, F.lit(groups)))
                       .groupBy("_part").applyInPandas(pack_group, schema))
        kept = packed.filter("_closed")
        done = kept if done is None else done.unionByName(kept)
        open_rows = packed.filter("not _closed").select(*names)
        many = 0 if last else open_rows.count()
        if not many:
            break
    return done.drop("_closed")
