"""Packing documents into training sequences of several permitted lengths, by best fit."""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tagweave.llm.byte_tokens import ByteTokens, read_ranks
from tagweave.llm.rows import ROW, row_key
from tagweave.llm.wordscan import slices
from tagweave.session import ship_package, staged

#: Permitted sequence lengths in tokens.
LENGTHS = (1024, 2048, 4096, 8192)

#: Pieces that are packed together, about; more pieces make more groups.
GROUP_PIECES = 50_000


def count_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) of every row under a byte-level BPE rank file; null counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(read_ranks(ranks_path))
        for batch in batches:
            n = [len(tokens.encode(text.as_py() or "")) for text in batch[text_col]]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(n, pa.int32())], [id_col, "n_tokens"])

    ship_package(docs.sparkSession)
    schema = StructType([docs.schema[id_col], StructField("n_tokens", IntegerType())])
    return docs.select(id_col, text_col).mapInArrow(count, schema)


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, int, int]]:
    """Bin number, start in the bin, and final length of the bin, for each piece.

    The largest pieces go first.  A piece goes to the open bin that it leaves the
    least room in.  If it fits none, it opens a bin of the length with the least
    cost: the share of the bin that stays empty even if all smaller pieces still
    to come go there; of equal costs, the longest.  At the end every bin
    shrinks to the smallest length that holds its contents.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    falling = [-sizes[i] for i in order]
    to_come = [0] * (len(sizes) + 1)  # tokens of the pieces from here on
    for k in range(len(sizes) - 1, -1, -1):
        to_come[k] = to_come[k + 1] - falling[k]
    room: list[tuple[int, int]] = []  # free tokens and bin, sorted
    used: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for k, i in enumerate(order):
        size = sizes[i]
        at = bisect.bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            def cost(length: int) -> tuple[float, int]:
                left = length - size
                fill = to_come[max(k + 1, bisect.bisect_left(falling, -left))]
                return max(left - fill, 0) / length, -length

            free, b = min((n for n in lengths if n >= size), key=cost), len(used)
            used.append(0)
        placed[i] = b, used[b]
        used[b] += size
        bisect.insort(room, (free - size, b))
    final = [lengths[bisect.bisect_left(lengths, n)] for n in used]
    return [(b, start, final[b]) for b, start in placed]


def pack(items: DataFrame, lengths: Sequence[int] = LENGTHS, id_col: str = "doc_id",
         size_col: str = "n_tokens") -> DataFrame:
    """(id, piece, doc_start, n_tokens, sequence, sequence_start, sequence_length) of every piece.

    An item longer than the largest length is cut into pieces of that length
    and a rest.  An item without tokens, or with a null size, has one empty
    piece.  Pieces are dealt repeatably at random to groups of bounded size,
    each packed by ``best_fit``; ``sequence`` is unique over all groups.
    Repeated rows are packed as often as they occur.
    """
    ship_package(items.sparkSession)
    longest = max(lengths)
    pieces = (
        items.select(F.col(id_col).alias("id"), F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"))
        .withColumn("piece", F.explode(F.expr(f"sequence(0L, greatest(ceil(size / {longest}), 1L) - 1)")))
        .withColumn("doc_start", F.col("piece") * longest)
        .withColumn("n_tokens", F.least(F.col("size") - F.col("doc_start"), F.lit(longest)))
        .drop("size")
    )
    groups = pieces.count() // GROUP_PIECES + 1
    schema = StructType([items.schema[id_col]] + [StructField(name, LongType()) for name in (
        "piece", "doc_start", "n_tokens", "sequence", "sequence_start", "sequence_length")])

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_tokens", "id", "piece"], ascending=[False, True, True])
        bins = pd.DataFrame(best_fit(group["n_tokens"].tolist(), lengths),
                            columns=["sequence", "sequence_start", "sequence_length"], index=group.index)
        bins["sequence"] += int(key[0]) << 32
        return group.drop(columns="group").join(bins).set_axis(schema.names, axis=1)

    return (pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(place, schema))


def pack_documents(docs: DataFrame, ranks_path: str, lengths: Sequence[int] = LENGTHS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack whole texts, measured in tokens of a byte-level BPE; see ``pack`` for the result.

    The token counts are staged, as packing reads them twice.
    """
    sizes = staged(count_tokens(docs, ranks_path, id_col, text_col), "packing-sizes")
    return pack(sizes, lengths, id_col)


def pack_tokens(docs: DataFrame, ranks_path: str, lengths: Sequence[int] = LENGTHS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Pack whole texts and return the token ids of every piece in ``tokens``, after the columns of ``pack``.

    The pieces of a sequence in the order of sequence_start are its contents.
    Ids may repeat or be null: pieces find their tokens by row key.
    """
    longest = max(lengths)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokens(read_ranks(ranks_path))
        for part in slices(batches, text_col):
            of_row, pieces, sizes, tokens = [], [], [], [np.zeros(0, np.int32)]
            for i, text in enumerate(part[text_col]):
                ids = np.array(encoder.encode(text.as_py() or ""), np.int32)
                for piece, start in enumerate(range(0, max(len(ids), 1), longest)):
                    of_row.append(i)
                    pieces.append(piece)
                    sizes.append(len(ids))
                    tokens.append(ids[start: start + longest])
            ends = pa.array(np.cumsum([len(t) for t in tokens]), pa.int32())
            at = pa.array(of_row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part[ROW].take(at), part[id_col].take(at), pa.array(pieces, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(tokens))], schema.names)

    ship_package(docs.sparkSession)
    schema = StructType([StructField(ROW, BinaryType()), docs.schema[id_col], StructField("piece", LongType()),
                         StructField("size", LongType()), StructField("tokens", ArrayType(IntegerType()))])
    keyed = docs.select(row_key(id_col, text_col).alias(ROW), id_col, text_col)
    cuts = staged(keyed.mapInArrow(cut, schema), "packing-tokens")
    placed = pack(cuts.where("piece = 0").select(ROW, "size"), lengths, ROW, "size")
    contents = cuts.select(ROW, "piece", id_col, "tokens").dropDuplicates([ROW, "piece"])
    return placed.join(contents, [ROW, "piece"]).select(id_col, *placed.columns[1:], "tokens")
