"""Repair of chat conversations at the least cost.

A sound conversation is empty, or a system turn (which may be missing) and
then turns of user and assistant in alternation, the assistant's last.  Turns
are kept (K), given the role user or assistant (R) or deleted (D), and empty
turns of user and assistant are inserted (I).

The ways to repair a conversation are the paths of a lattice: a node says how
many turns are dealt with and whose turn came last.  The auction algorithm
finds the cheapest ones.  It extends a path from its last node along the arc
that looks cheapest by the prices of the nodes ahead; where that arc costs more
than the node's own price says, the price is raised and the path contracts.
Nodes are settled from the last turn to the first, each auction ending at a
node settled before, so its work doesn't depend on the conversation's length.
Arcs whose cost equals the difference of their prices are those of the
cheapest repairs; following the least letters along them gives the edits.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP_COST, REROLE_COST, INSERT_COST, DELETE_COST = 0, 3, 3, 4
#: Added for every truncated turn that stays.
TRUNCATED_COST = 3

#: Faults of a turn, by the letter that stands for them.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
WHITE_SPACE = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: For each last role, the roles that may follow, by their initials.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LAWFUL = {"su", "ua", "au"}

#: Turns (of two letters each) of the longest conversations whose edits a task remembers.
REMEMBERED_LENGTH = 128


def _arcs(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, node ahead) of each edit at ``node``, which is 4 * turns dealt with + last role."""
    at, last = divmod(node, 4)
    initial, fault = turns[2 * at:2 * at + 2] or "  "
    for role, then in FOLLOWS[last].items():
        if role != "s":
            yield "I", INSERT_COST, node - last + then
        if 2 * at < len(turns) and fault in (SOUND, TRUNCATED):
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            if role == initial:
                yield "K", KEEP_COST + more, node - last + 4 + then
            if role != "s":
                yield "R", REROLE_COST + more, node - last + 4 + then
    if 2 * at < len(turns):
        yield "D", DELETE_COST, node + 4


def _prices(turns: str) -> array:
    """Least cost from each node to the end of a sound conversation."""
    nodes = 2 * len(turns) + 4
    price, settled = array("q", bytes(8 * nodes)), bytearray(nodes)
    settled[nodes - 4 + START] = settled[nodes - 4 + ASSISTANT] = 1
    for first in reversed(range(nodes)):
        path = [first]
        while not settled[path[-1]]:
            node = path[-1]
            cost, ahead = min((cost + price[to], to) for _, cost, to in _arcs(turns, node))
            if price[node] < cost:
                price[node] = cost
                del path[max(1, len(path) - 1):]
            else:
                path.append(ahead)
        for node in path:
            settled[node] = 1
    return price


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equally cheap ones, the first in ASCII order.

    ``turns`` has two letters for each turn: the initial of its role and its fault.
    """
    price = _prices(turns)
    ends = {len(turns) * 2 + START, len(turns) * 2 + ASSISTANT}
    here, edits = {START}, []
    while not here & ends:
        tight = [(letter, to) for node in here for letter, cost, to in _arcs(turns, node)
                 if price[node] == cost + price[to]]
        edits.append(min(tight)[0])
        here = {to for letter, to in tight if letter == edits[-1]}
    return price[START], "".join(edits)


_remembered_edits = lru_cache(maxsize=50_000)(cheapest_edits)


def apply_edits(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of the repaired conversation."""
    place = -((len(edits) - edits.count("D")) % 2)  # an odd number of turns begins with the system's
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            yield role if edit == "K" else ("user", "assistant")[place % 2], text
            place += 1


def _outlined(conversations: DataFrame) -> DataFrame:
    """The rows of each conversation in one partition: first its outline, then its texts, each in order.

    So a task can decide on all turns of a conversation before it passes over
    their texts, and never holds more than a few bytes of each turn.
    """
    exists = F.col("role").isNotNull() | F.col("text").isNotNull()
    rows = conversations.select(
        "conv_id", F.when(exists, F.col("turn")).alias("turn"), exists.alias("exists"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "exists", "role", "text").orderBy(F.asc_nulls_first("turn"))
    core = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(core == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(F.substring(core, -1, 1).isin(*".!?"), SOUND).otherwise(TRUNCATED))
    initial = F.substring("role", 1, 1)
    turns = (rows.repartition("conv_id").withColumn("copy", F.row_number().over(alike))
             .withColumn("number", F.row_number().over(in_order))
             .withColumn("gap", F.greatest(F.lit(0), F.col("turn") - F.lag("turn").over(in_order) - 1))
             .withColumn("outline", F.when(F.col("exists"), F.concat(
                 F.when(initial.isin(*"sua"), initial).otherwise("?"), fault))))
    outline = F.struct(F.lit(False).alias("with_text"), "outline", "gap",
                       F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    full = F.struct(F.lit(True).alias("with_text"), "outline", F.lit(None).cast("long").alias("gap"), "role", "text")
    return (turns.select("conv_id", "number", F.inline(F.when(F.col("exists"), F.array(outline, full))
                                                       .otherwise(F.array(outline))))
            .sortWithinPartitions("conv_id", "with_text", "number")
            .select("conv_id", "with_text", "outline", "gap", "role", "text"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, outline, gaps, cost, edits, repaired turns) of each conversation; take the turns before the next."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        parts = groupby(own, key=itemgetter(1))
        outline, gaps = [], 0
        for _, _, letters, gap, _, _ in next(parts)[1]:
            outline.append(letters or "")
            gaps += gap or 0
        turns = "".join(outline)
        cost, edits = (_remembered_edits if len(turns) <= REMEMBERED_LENGTH else cheapest_edits)(turns)
        texts = (row[4:] for _, part in parts for row in part)
        yield conv_id, turns, gaps, cost, edits, apply_edits(edits, texts)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired ``conversations``: conv_id, place (from 0), role and text of each turn.

    ``conversations`` holds conv_id, turn, role and text; other columns are left
    out.  Turns stand in order of ``turn`` (null first), ties by role and text.
    Turns without a visible character and those whose role and text came before
    are always deleted.  A missing role or text counts as empty.
    """
    key = conversations.schema["conv_id"].dataType
    schema = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()})

    def repair(batches):
        return _in_batches(((conv_id, place, *turn) for conv_id, *_, turns in _repaired(batches)
                            for place, turn in enumerate(turns)), schema)

    return (_outlined(conversations).withColumn("conv_id", F.col("conv_id").cast("long"))
            .mapInArrow(repair, "conv_id long, place long, role string, text string")
            .withColumn("conv_id", F.col("conv_id").cast(key)))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations``.

    Takes what ``repair_conversations`` takes.  A row with neither role nor text
    is no turn; it only says that the conversation exists.  Returns one row for
    each conv_id: gaps (turn numbers missing between its turns); blank,
    duplicate and truncated (turns by their first fault); illegal (turns whose
    role may not follow the one before); the repair's cost and edits (audit);
    and repaired_sha256, over the repaired turns as role:text, joined by line
    ends.  Without turns all counts are 0.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema({"conv_id": pa.int64(), **{c: pa.int64() for c in counts},
                        "audit": pa.string(), "repaired_sha256": pa.string()})

    def rows(batches):
        for conv_id, outline, gaps, cost, edits, turns in _repaired(batches):
            initials, faults = outline[::2], outline[1::2]
            digest, between = hashlib.sha256(), ""
            for role, text in turns:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield (conv_id, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)),
                   sum(a + b not in LAWFUL for a, b in zip(initials, initials[1:])), cost, edits, digest.hexdigest())

    return _outlined(conversations).mapInArrow(
        lambda batches: _in_batches(rows(batches), schema),
        f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
