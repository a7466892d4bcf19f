"""Repairing conversations whose turns were lost, emptied, cut off or repeated.

A repaired conversation has an optional system turn, then user and assistant turns by
turns. Iterative-deepening A* finds the cheapest edits: a depth-first search tries edits
in alphabetical order under a cost bound, remembers the states from which the bound was
not enough, and raises the bound until a path is accepted, which is then the answer.

The search sees a letter a turn. Spark finds repeated turns, sorts conversations over
many tasks and turns them into such letters, so a conversation of any length is spread
over tasks until only its letters are left. Long ones are searched piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from costpulse.llm.storage import stored

SPACES = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Turns searched at once; longer conversations are joined at every state their pieces can meet in.
PIECE = 8
#: The last role's initial, or "" at the start, with the role that an edit may give next.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@lru_cache(maxsize=200_000)
def cheapest_edits(letters: str, before: str, after: str) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from role ``before`` to role ``after``.

    Letters are role initials, upper case for truncated turns and ``x`` for turns that must go.
    """
    ahead = [0]
    for letter in reversed(letters):
        ahead.append(ahead[-1] + (DELETE_COST if letter == "x" else TRUNCATED_COST * letter.isupper()))
    ahead.reverse()
    size, bound = len(letters), ahead[0]
    path: list[str] = []

    def walk(at: int, last: str, spent: int) -> bool:
        nonlocal beyond
        if spent + ahead[at] > bound:
            beyond = min(beyond, spent + ahead[at])
            return False
        if at == size and last == after:
            return True
        if failed.get((at, last), -1) >= bound - spent:
            return False
        role = NEXT_ROLE[last]
        edits = [(INSERT, INSERT_COST, at, role)]
        if at < size:
            edits.insert(0, (DELETE, DELETE_COST, at + 1, last))
            letter, extra = letters[at].lower(), TRUNCATED_COST * letters[at].isupper()
            if (last, letter) in LEGAL:
                edits.append((KEEP, extra, at + 1, letter))
            if letter != "x":
                edits.append((REROLE, REROLE_COST + extra, at + 1, role))
        for edit, cost, then, now in edits:
            path.append(edit)
            if walk(then, now, spent + cost):
                return True
            path.pop()
        failed[at, last] = bound - spent
        return False

    # Deleting all turns and inserting two reaches every role that can be reached.
    while bound <= DELETE_COST * size + 2 * INSERT_COST:
        beyond, failed = bound + DELETE_COST, {}
        if walk(0, before, 0):
            return bound, "".join(path)
        bound = beyond
    return None


def repair_plan(letters: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation, the first in ASCII order of equal ones."""
    settled, total = [], 0
    ways = {"": (0, "")}
    for first in range(0, max(1, len(letters)), PIECE):
        roles = ("", "s", "u", "a") if first + PIECE < len(letters) else ("", "a")
        reached: dict[str, tuple[int, str]] = {}
        for before, (cost, edits) in ways.items():
            for after in roles:
                more = cheapest_edits(letters[first : first + PIECE], before, after)
                if more:
                    way = (cost + more[0], edits + more[1])
                    reached[after] = min(reached.get(after, way), way)
        shared = commonprefix([edits for _, edits in reached.values()])
        settled.append(shared)
        ways = {role: (cost, edits[len(shared) :]) for role, (cost, edits) in reached.items()}
    total, last = min(ways.values())
    return total, "".join([*settled, last])


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under fixed names, with a digest of role and text."""
    chosen = rows.select(
        rows[conversation].alias("conv"),
        rows[turn].cast("bigint").alias("turn"),
        F.coalesce(rows[role].cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(rows[text].cast("string"), F.lit(" ")).alias("text"),
    )
    return chosen.withColumn("digest", F.unhex(F.md5(F.concat_ws("\0", "role", "text"))))


def _fault(text: Column) -> Column:
    said = F.rtrim(text, F.lit(SPACES))
    return F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")


def _mapped(rows: DataFrame, function: Callable, schema: StructType) -> DataFrame:
    """``function`` over the batches of ``rows``, told the schema so that a batch may hold nulls alone."""
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: function(batches, arrow), schema)


def _runs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """For each conversation in a sorted partition, its turns' role initials and faults as text."""
    part = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for conv, own in groupby(rows, key=lambda r: r[0]):
        initials, faults = [], []
        first = last = None
        distinct = 0
        for _, turn, role, fault, seen, copies in own:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
            initials.append(initial * copies)
            again = fault if fault == "b" else "d"
            faults.append((again if seen else fault) + again * (copies - 1))
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
        yield pa.RecordBatch.from_pylist(
            [{"conv": conv, "part": part, "initials": "".join(initials), "faults": "".join(faults),
              "first": first, "last": last, "distinct": distinct}], schema)


def _planned(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            initials = "".join(r["initials"] for r in row["runs"])
            faults = "".join(r["faults"] for r in row["runs"])
            letters = "".join(
                "x" if f in "bd" else i.upper() if f == "t" and i != "-" else "O" if f == "t" else i.replace("-", "o")
                for i, f in zip(initials, faults)
            )
            cost, audit = repair_plan(letters)
            dated = [r for r in row["runs"] if r["first"] is not None]
            distinct = sum(r["distinct"] for r in dated) - sum(a["last"] == b["first"] for a, b in zip(dated, dated[1:]))
            legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
            out.append({
                "conv": row["conv"],
                "gaps": dated[-1]["last"] - dated[0]["first"] + 1 - distinct if dated else 0,
                "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                "illegal": len(initials) - 1 - legal, "cost": cost, "audit": audit,
            })
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)


def plan_repairs(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation with the faults found, the ``cost`` of the edits and their initials, ``audit``.

    Turns are taken by number, unnumbered ones first, then by role. A turn's first fault counts:
    ``blank``, ``duplicate`` (role and text were there before) or ``truncated`` (no final stop).
    ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles do not follow each other.
    A null role or text is one space; a null conversation is one of its own; an empty table gives
    no rows. Other columns are ignored, whatever their names. The result is stored.
    """
    turns = _turns(rows, conversation, turn, role, text)
    by_place = ["conv", "turn", "role", "digest"]
    shapes = turns.groupBy(*by_place, _fault(F.col("text")).alias("fault")).agg(F.count(F.lit(1)).alias("copies"))
    shapes = stored(shapes.withColumn("place", F.struct(F.col("turn").isNotNull(), "turn")), "turn-shapes")
    firsts = shapes.groupBy(F.col("conv").alias("in_conv"), F.col("digest").alias("of_digest")).agg(F.min("place").alias("earliest"))
    same = F.col("conv").eqNullSafe(F.col("in_conv")) & (F.col("digest") == F.col("of_digest"))
    seen = shapes.join(firsts, same, "left").withColumn("seen", F.col("place") > F.col("earliest"))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = seen.repartitionByRange(partitions, *by_place).sortWithinPartitions(*by_place)
    kind = turns.schema["conv"]
    numbers = [StructField(c, LongType()) for c in ("first", "last", "distinct")]
    texts = [StructField(c, StringType()) for c in ("initials", "faults")]
    runs = _mapped(
        ordered.select("conv", "turn", "role", "fault", "seen", "copies"), _runs,
        StructType([kind, StructField("part", LongType()), *texts, *numbers]))
    # A set number of partitions, as the few bytes of a letter a turn would otherwise end in one task.
    gathered = runs.repartition(partitions, "conv").groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("part", "initials", "faults", "first", "last", "distinct"))).alias("runs"))
    planned = StructType([kind, *[StructField(c, LongType()) for c in COUNTS], StructField("audit", StringType())])
    return stored(_mapped(gathered, _planned, planned).withColumnRenamed("conv", conversation), "conversation-repairs")


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns, as the rows pass by."""

    def inserts(audit: str, at: int) -> Iterator[None]:
        while audit[at : at + 1] == INSERT:
            yield
            at += 1

    audit, at, last, place = "", 0, "", 0
    for batch in batches:
        out = []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal last, place
            out.append({"conv": conv, "position": place, "edit": edit, "role": role, "text": text})
            last, place = role[:1], place + 1

        for conv, plan, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text")]):
            if plan is not None:
                audit, at, last, place = plan, 0, "", 0
            else:
                edit, at = audit[at : at + 1], at + 1
                if edit == KEEP:
                    add(edit, role, text)
                elif edit == REROLE:
                    add(edit, ROLES[NEXT_ROLE[last]], text)
            for _ in inserts(audit, at):
                add(INSERT, ROLES[NEXT_ROLE[last]], "")
                at += 1
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)


def repaired_turns(
    rows: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: ``position`` from 0, ``edit``, ``role`` and ``text``.

    ``repairs`` is what ``plan_repairs`` found for the same rows. A conversation's turns come in order
    in one partition, which holds only a batch of them at a time.
    """
    turns = _turns(rows, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = repairs.select(F.col(conversation).alias("conv"), "audit")
    both = plans.unionByName(turns, allowMissingColumns=True)
    ordered = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "digest")
    schema = StructType(
        [turns.schema["conv"], StructField("position", LongType())] + [StructField(c, StringType()) for c in ("edit", "role", "text")])
    edited = _mapped(ordered.select("conv", "audit", "role", "text"), _edited, schema)
    return edited.withColumnRenamed("conv", conversation)


def transcript_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, read as ``repaired_turns`` returns them."""

    def digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for conv, own in groupby(rows, key=lambda r: r[0]):
            found = hashlib.sha256()
            for n, (_, role, text) in enumerate(own):
                found.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{conversation: conv, "sha256": found.hexdigest()}], schema)

    schema = StructType([turns.schema[conversation], StructField("sha256", StringType())])
    return _mapped(turns.select(conversation, "role", "text"), digests, schema)
