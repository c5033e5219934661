"""Pack tokenised documents into fixed windows with best-fit decreasing.

Overlong documents are first cut into full windows. The remainders are dealt to groups of
bounded size; each group places its pieces, longest first, into the open window with the
least sufficient room. A segment tree indexed by remaining room finds that window.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern above has it, in runs that would exhaust its search for the last sign.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
PIECES_PER_GROUP = 50_000


def vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a byte-level BPE file, and the ids of its added tokens by their strings.

    Such files write the printable Latin-1 bytes as themselves and the others as the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    code = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    with open(tokenizer_json, encoding="utf-8") as file:
        spec = json.load(file)
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return {bytes(code[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}, added


def token_ids(encoding, text: str) -> list[int]:
    """Ids of a text of any length, added tokens included.

    A run of white space is one piece, but for its last sign, which goes with a word after it.
    Long runs are cut out by this rule before the pattern splits the rest.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1
        ids += encoding.encode(text[at:run.start()], allowed_special="all") + encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_json: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise every whole text, add `end_id`, and cut it into windows and one remainder.

    Returns `id_col`, start, length, ids_crc32, doc_tokens and, with `with_ids`, ids. A null
    text counts as empty and gives the end id alone. The
    string of an added token, such as an end mark, becomes its one id.
    """
    import tiktoken  # the same ids as the file's own library, several times faster

    name = f"bpe-{window}"
    tokens = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_json))

    def make(batches):
        ranks, added = tokens.value
        encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        for batch in batches:
            rows, starts, lengths, sums, totals, cut = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
                    if with_ids:
                        cut.append(piece.view(np.int32))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(cut, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{id_col}` long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(make, schema)


class OpenWindows:
    """Open windows by remaining room; finds the one with the least room that is enough."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether any window below a tree node is open
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, window), or None if no open window has `least` room."""
        filled, node = self.filled, least + self.leaves
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not filled[2 * node])
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            while node and not (node < self.leaves and (filled[2 * node] or filled[2 * node + 1])):
                filled[node] = 0
                node >>= 1
        return room, window


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces in falling order of length: each one's window number and offset there."""
    open_windows, windows, offsets, count = OpenWindows(window), [], [], 0
    for length in lengths.tolist():
        found = open_windows.take(length)
        if found is None:
            found = window, count
            count += 1
        room, at = found
        windows.append(at)
        offsets.append(window - room)
        if room > length:
            open_windows.add(room - length, at)
    return np.array(windows, np.int64), np.array(offsets, np.int64)


def packed(pieces: DataFrame, window: int = 2048, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """`pieces` (with a column length of 1 to `window`) plus sequence_id and offset.

    Offsets in a sequence are gapless from 0. Ids of sequences are unique, not consecutive.
    Rows are dealt by position, so that repeated ids don't crowd one group.
    """
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    short = pieces.where(F.col("length") < window)
    groups = max(1, -(-short.count() // pieces_per_group))

    def place(key, table):
        table = table.sort_by([("length", "descending"), ("row", "ascending")])
        windows, offsets = best_fit(table.column("length").to_numpy(), window)
        return pa.table({"row": table.column("row"), "sequence_id": 2 * (windows * groups + key[0].as_py()), "offset": offsets})

    dealt = short.select(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"), "length", "row")
    placed = dealt.groupBy("group").applyInArrow(place, "row long, sequence_id long, offset long")
    alone = pieces.where(F.col("length") == window).withColumns({"sequence_id": 2 * F.col("row") + 1, "offset": F.lit(0).cast("long")})
    return short.join(placed, "row").unionByName(alone).drop("row")
