"""Repair of conversations with lost, repeated, emptied, cut or wrongly attributed turns.

A conversation is well formed if it is empty, or one optional system turn is followed by one or
more pairs of a user and an assistant turn. Each turn is kept (K), given another role (R) or
deleted (D), and empty turns may be inserted (I), at the least total cost. Of several cheapest
repairs, the one whose edits come first in ASCII order is taken.

Only four states matter between two turns: nothing yet, after a system, a user or an assistant
turn. The repair is found by divide and conquer: the costs of reaching each state from the
front and of finishing from there meet in the middle, the best crossing is fixed, and both
halves are solved alone, so no table over all turns is kept. The same step runs twice: over the
blocks into which Spark cuts a conversation, each summed up by its costs between the states,
and then inside every block, all blocks at once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored
from parcelstat.llm.text import SPACES

BLOCK = 2048  # turns solved at once
FAULTS = ("", "truncated", "blank", "duplicate")
FAR = 1 << 60

# States 0 to 3: nothing yet, after a system, a user, an assistant turn.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = "uuau"  # the role that an inserted or re-attributed turn gets in each state
_TAIL = ("", "II", "I", "")  # insertions that complete the conversation from each state
_EDITS = sorted(inserted + edit for inserted in ("", "I", "II") for edit in "DKR")


def _moves(initial: str, fault: str) -> list[list[tuple[int, int]]]:
    """moves[p][q]: cost and number in _EDITS of the best way from state p to q over one turn."""
    moves = [[(FAR, 0)] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in ("", "I", "II"):
            ways = [("D", 3, state)]
            if fault in ("", "truncated"):
                cut = int(fault == "truncated")
                ways.append(("R", 2 + cut, _AFTER[state, _WANTED[state]]))
                if (state, initial) in _AFTER:
                    ways.append(("K", cut, _AFTER[state, initial]))
            for edit, cost, end in ways:
                moves[start][end] = min(moves[start][end], (cost + 2 * len(inserted), _EDITS.index(inserted + edit)))
            state = _AFTER[state, _WANTED[state]]
    return moves


_BY_CODE = [_moves(initial, fault) for initial in "sua-" for fault in FAULTS]


def _forward(steps: list, start: int) -> tuple[list[int], list[int]]:
    """Least cost of reaching each state, and the states' order by their best edits.

    The edits of one turn never begin with those of another choice, so comparing turn by turn
    is comparing whole strings.
    """
    costs, ranks = [FAR] * 4, [0] * 4
    costs[start] = 0
    for moves in steps:
        best = [min((costs[p] + moves[p][q][0], ranks[p], moves[p][q][1]) for p in range(4)) for q in range(4)]
        order = sorted(b[1:] for b in best)
        costs, ranks = [min(b[0], FAR) for b in best], [order.index(b[1:]) for b in best]
    return costs, ranks


def _backward(steps: list, end: int) -> list[int]:
    """Least cost from each state to `end`."""
    costs = [FAR] * 4
    costs[end] = 0
    for moves in reversed(steps):
        costs = [min(FAR, *(moves[p][q][0] + costs[q] for q in range(4))) for p in range(4)]
    return costs


def _crossed(steps: list, start: int, end: int) -> list[int]:
    """The states after each step of the best way from `start` to `end`."""
    if len(steps) == 1:
        return [end]
    half = len(steps) // 2
    costs, ranks = _forward(steps[:half], start)
    rest = _backward(steps[half:], end)
    middle = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return _crossed(steps[:half], start, middle) + _crossed(steps[half:], middle, end)


def _summary(codes: bytes) -> list[int]:
    """Costs and ranks between all states over a block of turns: 4 x 4 pairs in a row."""
    steps = [_BY_CODE[c] for c in codes]
    return [x for start in range(4) for pair in zip(*_forward(steps, start)) for x in pair]


def _checked_turns(turns: DataFrame) -> DataFrame:
    """Each turn without its text: its sort key and a code for the role's initial and first fault."""
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv", "role", "key").orderBy("turn")) > 1
    fault = (F.when(F.col("last") == "", 2).when(again, 3)
             .when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0))
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    return turns.withColumn("last", last).select("conv", "turn", "role", "key", (place + fault).alias("code"))


def _blocks(checked: DataFrame) -> DataFrame:
    """Runs of at most BLOCK neighbouring turns, each with its first sort key, codes and summary.

    Turns are dealt by ranges of (conversation, turn), so a long conversation is spread over tasks.
    """
    types = {name: kind for name, kind in checked.dtypes}

    def cut(batches):
        part, made, first, codes = TaskContext.get().partitionId(), 0, None, bytearray()

        def block():
            return pa.RecordBatch.from_pylist(
                [dict(first, part=part, block=made, codes=bytes(codes), summary=_summary(codes))], schema=out)

        for batch in batches:
            out = pa.schema([*(batch.schema.field(n) for n in ("conv", "turn", "role", "key")), ("part", pa.int32()),
                             ("block", pa.int64()), ("codes", pa.binary()), ("summary", pa.list_(pa.int64()))])
            for row in batch.to_pylist():
                if codes and (row["conv"] != first["conv"] or len(codes) == BLOCK):
                    yield block()
                    made, codes = made + 1, bytearray()
                if not codes:
                    first = {n: row[n] for n in ("conv", "turn", "role", "key")}
                codes.append(row["code"])
        if codes:
            yield block()

    order = ["conv", "turn", "role", "key"]
    return stored(checked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, f"conv {types['conv']}, turn {types['turn']}, role string, key binary, part int, block long, "
             "codes binary, summary array<long>"), "blocks")


def _block_ends(blocks: DataFrame) -> DataFrame:
    """(part, block, start, end, last): the states between which each block is to be repaired."""

    def solve(held):
        steps = [[[tuple(x["summary"][8 * p + 2 * q:8 * p + 2 * q + 2]) for q in range(4)] for p in range(4)] for x in held]
        costs, ranks = _forward(steps, 0)
        end = min(range(4), key=lambda s: (costs[s] + 2 * len(_TAIL[s]), ranks[s]))
        ends = _crossed(steps, 0, end)
        for i, x in enumerate(held):
            yield {"part": x["part"], "block": x["block"], "start": ends[i - 1] if i else 0, "end": ends[i], "last": i == len(held) - 1}

    out = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])

    def run(batches):
        held = []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if held and row["conv"] != held[0]["conv"]:
                    found += solve(held)
                    held = []
                held.append(row)
            yield pa.RecordBatch.from_pylist(found, schema=out)
        if held:
            yield pa.RecordBatch.from_pylist(list(solve(held)), schema=out)

    return (blocks.select("conv", "part", "block", "summary").repartition("conv").sortWithinPartitions("conv", "part", "block")
            .mapInArrow(run, "part int, block long, start int, end int, last boolean"))


def _block_edits(blocks: DataFrame) -> DataFrame:
    """The blocks with their edits, such as 'KIKD', instead of the summaries."""

    @F.udf("string")
    def edits(codes, start, end, last):
        steps = [_BY_CODE[c] for c in codes]
        states = [start, *_crossed(steps, start, end)]
        found = "".join(_EDITS[moves[p][q][1]] for moves, p, q in zip(steps, states, states[1:]))
        return found + _TAIL[end] * last

    return (blocks.drop("summary").join(_block_ends(blocks), ["part", "block"])
            .withColumn("edits", edits("codes", "start", "end", "last")).drop("start", "end", "last"))


def repaired_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                           text_col: str = "text") -> DataFrame:
    """Every edit of the cheapest repair of each conversation, with the repaired turns.

    Turns are taken by number, nulls first, equal numbers by role and by a digest of the text. A
    turn's fault is the first that holds: blank (no character but white space), duplicate (role
    and text were seen earlier in the conversation) or truncated (it doesn't end in '.', '!' or
    '?', white space aside). Blank and duplicate turns are deleted. Costs: re-attributing and
    inserting 2, deleting 3, leaving a truncated turn 1. Roles count by their first letter.

    Returns conv_id, position (from 0), edit (K, R, D or I), turn, found_role, role, text, fault;
    inserted turns have an empty text and no turn number or found role. The repaired conversation
    is what remains without edit D. A conversation's edits come together and in order. Null roles
    and texts count as empty, null ids are one conversation, other columns are ignored; an empty
    table gives an empty one.
    """
    named = turns.select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).withColumn("key", F.unhex(F.md5("text")))
    pieces = _block_edits(_blocks(_checked_turns(named)))
    # A block's edits sort right before its first turn, so a task holds those of a block or two.
    both = pieces.withColumn("kind", F.lit(0)).unionByName(named.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    order = ["conv", "turn", "role", "key", "kind", "part", "block"]
    kinds = dict(named.dtypes)

    def edit_turns(batches):
        conv, edits, codes, at, code_at, position, before = None, "", b"", 0, 0, 0, ""

        def row(edit, turn=None, found=None, text="", fault=""):
            nonlocal position, before
            wanted = "assistant" if before == "u" else "user"
            role = found if edit in "KD" else wanted
            if edit != "D":
                before = role[:1]
            position += 1
            return {"conv_id": conv, "position": position - 1, "edit": edit, "turn": turn, "found_role": found,
                    "role": role, "text": text, "fault": fault}

        for batch in batches:
            out = pa.schema([("conv_id", batch.schema.field("conv").type), ("position", pa.int64()), ("edit", pa.string()),
                             ("turn", batch.schema.field("turn").type), ("found_role", pa.string()), ("role", pa.string()),
                             ("text", pa.string()), ("fault", pa.string())])
            found = []
            for x in batch.to_pylist():
                if x["kind"] == 0:
                    if x["conv"] != conv or not codes:
                        found += [row("I") for _ in edits[at:]]
                        conv, edits, codes, at, code_at, position, before = x["conv"], "", b"", 0, 0, 0, ""
                    edits, codes, at, code_at = edits[at:] + x["edits"], codes[code_at:] + x["codes"], 0, 0
                    continue
                while edits[at] == "I":
                    found.append(row("I"))
                    at += 1
                found.append(row(edits[at], x["turn"], x["role"], x["text"], FAULTS[codes[code_at] % 4]))
                at, code_at = at + 1, code_at + 1
            yield pa.RecordBatch.from_pylist(found, schema=out)
        if edits[at:]:
            yield pa.RecordBatch.from_pylist([row("I") for _ in edits[at:]], schema=out)

    return (both.select(*order, "text", "edits", "codes").repartition("conv").sortWithinPartitions(*order)
            .mapInArrow(edit_turns, f"conv_id {kinds['conv']}, position long, edit string, turn {kinds['turn']}, "
                                    "found_role string, role string, text string, fault string"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation in the result of `repaired_conversations`.

    gaps: turn numbers missing between the smallest and the largest. blank, duplicate, truncated:
    turns with that fault. illegal: neighbouring turns whose roles can't follow each other. cost
    and audit: price and letters of the edits. repaired_sha256: digest of the repaired turns as
    'role:text', joined by line ends, built up turn by turn.
    """
    price = {"K": 0, "R": 2, "D": 3, "I": 2}
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def summed(batches):
        now, out = None, None

        def ended():
            return {"conv_id": now["conv_id"], **{c: now[c] for c in counts}, "audit": "".join(now["edits"]),
                    "repaired_sha256": now["digest"].hexdigest()}

        for batch in batches:
            out = pa.schema([batch.schema.field("conv_id"), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for x in batch.to_pylist():
                if x["position"] == 0:
                    if now:
                        done.append(ended())
                    now = dict.fromkeys(counts, 0) | {"conv_id": x["conv_id"], "edits": [], "digest": hashlib.sha256(), "role": None, "turn": None, "begun": False}
                now["edits"].append(x["edit"])
                now["cost"] += price[x["edit"]] + (x["fault"] == "truncated" and x["edit"] != "D")
                if x["edit"] != "I":
                    if x["fault"]:
                        now[x["fault"]] += 1
                    if now["role"] is not None and now["role"][:1] + x["found_role"][:1] not in ("su", "ua", "au"):
                        now["illegal"] += 1
                    now["role"] = x["found_role"]
                    if x["turn"] is not None:
                        if now["turn"] is not None:
                            now["gaps"] += max(0, x["turn"] - now["turn"] - 1)
                        now["turn"] = x["turn"]
                if x["edit"] != "D":
                    now["digest"].update(("\n" * now["begun"] + x["role"] + ":" + x["text"]).encode())
                    now["begun"] = True
            yield pa.RecordBatch.from_pylist(done, schema=out)
        if now:
            yield pa.RecordBatch.from_pylist([ended()], schema=out)

    return repaired.mapInArrow(summed, f"conv_id {dict(repaired.dtypes)['conv_id']}, " + ", ".join(f"{c} long" for c in counts)
                               + ", audit string, repaired_sha256 string")
