"""Build reply-ordered conversations from messages that quote each other.

Lines that start with ``>`` quote earlier messages, more marks deeper ones.
What a message wrote itself and what it quotes at each level is hashed without
marks, case, signs and line breaks, and joined.  A message replies to the one
that wrote the passage quoted at the first level, above the same second level if
there is one; else to the one that wrote most of the quoted lines; else, where
that message is unknown, to the nearest known one among those quoted deeper.

Chains of replies make conversations.  Their messages come without quotes and
with positions 1, 2, 3, ... in reply order: each message is followed by its
replies, the earliest first, each with all that answers it, so branches of a
conversation don't mix.

A line such as "On Monday A wrote:" goes with the quote that it introduces; where
no quote follows, it belongs to its author's text.

Where several messages wrote the same, the latest before the reply counts, so
repeated short messages and copied conversations keep apart.  A message never replies to a later one, so
there are no circles.  Messages without text (NULL or empty), and those that
quote nothing known, begin a conversation.  Message ids are unique and not NULL;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.ranking import positions_within
from orderhouse.sources.store import checkpoint_root

MARKS = re.compile(r"(?:\s*>)+\s?")
INTRODUCES = re.compile(r"On .* wrote:\s*$")
OTHERS = re.compile(r"[\W_]+")


def _own_text(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce quotes."""
    text = F.regexp_replace(text, r"(?m)^On [^\n]* wrote:\s*\n(?=[^\S\n]*>)", "")
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda x: ~x.rlike(r"^\s*>")), "\n"))


def _levels(text: str) -> dict[int, list[str]]:
    """The lines at each quote level, without marks and introductions of quotes."""
    levels: dict[int, list[str]] = {}
    below = 0
    for line in reversed(text.split("\n")):
        level = 0
        if line.lstrip().startswith(">"):
            marks = MARKS.match(line)
            level, line = marks[0].count(">"), line[marks.end() :]
        if not (below > level and INTRODUCES.match(line)):
            levels.setdefault(level, []).append(line)
        if level or line.strip():
            below = level
    return {level: lines[::-1] for level, lines in levels.items()}


def _normal(text: str) -> str:
    return OTHERS.sub(" ", text).strip().lower()


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"\0".join(parts), digest_size=8).digest()


def _passage_keys(text: str) -> Iterator[tuple[bytes, bool, int, int]]:
    """``key, own, kind, size`` of the passage at each level, once together with
    the next deeper one and once alone; a smaller kind is a closer answer."""
    passages = {level: _normal("\n".join(lines)) for level, lines in _levels(text).items()}
    digests = {level: _digest(passage.encode()) for level, passage in passages.items() if passage}
    for level, digest in digests.items():
        yield _digest(digest, digests.get(level + 1, b"")), level == 0, 2 * level, len(passages[level])
        yield digest, level == 0, 2 * level + 1, len(passages[level])


def _line_keys(text: str) -> Iterator[tuple[bytes, bool, int, int]]:
    """The same of single lines that a message wrote or quotes at the first level."""
    levels = _levels(text)
    for level in (0, 1):
        for line in {_normal(line) for line in levels.get(level, [])} - {""}:
            yield _digest(line.encode()), level == 0, 2 * level, len(line)


def message_keys(messages: DataFrame, keys: Callable[[str], Iterator[tuple[bytes, bool, int, int]]]) -> DataFrame:
    """``key, message_id, own, kind, size`` of all messages."""

    def find(batches):
        for batch in batches:
            rows = [(i, *key) for i, text in enumerate(batch.column(1).to_pylist()) if text for key in keys(text)]
            row, key, own, kind, size = zip(*rows) if rows else [[]] * 5
            columns = [
                pa.array(np.frombuffer(b"".join(key), np.int64)),
                batch.column(0).take(pa.array(row, pa.int64())),
                pa.array(own, pa.bool_()),
                pa.array(kind, pa.int32()),
                pa.array(size, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "message_id", "own", "kind", "size"])

    rows = messages.select(F.col("message_id").cast("long").alias("message_id"), "text")
    return rows.mapInArrow(find, "key long, message_id long, own boolean, kind int, size long")


def _latest_writers(batches):
    """For rows in order of key and message, the latest earlier message of the
    task that wrote what each one quotes.  The task's first key may have been
    written in tasks before, so its quotes stay without one; the last row, with
    no message, tells the last writer."""
    task, some, last = TaskContext.get().partitionId(), False, (None, None)
    names = ["task", "key", "message_id", "parent_id", "kind", "size"]
    for batch in batches:
        if not batch.num_rows:
            continue
        key, message, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        some = True
        known = last[0] is not None
        keys, writers = np.append(last[0] if known else 0, key), np.append(last[1] if known else 0, message)
        at = np.maximum.accumulate(np.where(own, np.arange(1, len(key) + 1), 0))
        found = (keys[at] == key) & (known | (at > 0))
        kept = ~own
        if at[-1]:
            last = (keys[at[-1]], writers[at[-1]])
        kind, size = (batch.column(i).filter(pa.array(kept)) for i in (3, 4))
        parents = pa.array(writers[at][kept], mask=~found[kept])
        columns = [pa.array(np.full(kept.sum(), task, np.int32)), pa.array(key[kept]), pa.array(message[kept]), parents, kind, size]
        yield pa.RecordBatch.from_arrays(columns, names=names)
    if some:
        row = zip((task, last[0], None, last[1], None, None), (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in row], names=names)


def _quoted_writers(keys: DataFrame) -> DataFrame:
    """``message_id, kind, size, parent_id``: who wrote what each message quotes;
    NULL if nobody did before.

    Keys are dealt out by ranges of key and message, so one that very many
    messages share is spread over tasks.
    """
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "message_id", "own"]  # what a message quotes comes before what it writes
    quotes = (
        keys.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_latest_writers, "task int, key long, message_id long, parent_id long, kind int, size long")
        .checkpoint()
    )
    writer = F.when(F.col("parent_id").isNotNull(), F.struct("key", "parent_id"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # over one row per task
    tasks = quotes.where("message_id is null").select("task", F.max(writer).over(before).alias("last"))
    earlier = F.when(F.col("last.key") == F.col("key"), F.col("last.parent_id"))
    return (
        quotes.where("message_id is not null")
        .join(F.broadcast(tasks), "task")
        .select("message_id", "kind", "size", F.coalesce("parent_id", earlier).alias("parent_id"))
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id``: which message each reply answers.

    Single lines are compared only if some first-level quote is no whole message.
    """
    closest = F.min(F.when(F.col("parent_id").isNotNull(), F.struct("kind", "parent_id")))
    found = (
        _quoted_writers(message_keys(messages, _passage_keys).checkpoint())  # finding the ranges reads all keys once more
        .groupBy("message_id")
        .agg(closest.alias("best"), F.min("kind").alias("first"))
        .checkpoint()
    )
    partly = found.where("first = 2 and coalesce(best.kind, 4) > 3").select("message_id")
    links = found.select("message_id", "best.parent_id")
    if not partly.isEmpty():
        lines = message_keys(messages, _line_keys).checkpoint()
        lines = lines.where("own").unionByName(lines.where("not own").join(partly, "message_id", "left_semi").select(lines.columns))
        votes = _quoted_writers(lines).where("parent_id is not null").groupBy("message_id", "parent_id").agg(F.sum("size").alias("votes"))
        most = votes.groupBy("message_id").agg(F.max(F.struct("votes", "parent_id")).alias("most"))
        links = links.join(most, "message_id", "left").select("message_id", F.coalesce("most.parent_id", "parent_id").alias("parent_id"))
    return links.where("parent_id is not null")


STEPS = "message_id long, after boolean, to_id long, to_after boolean, parent_id long, top long, messages long, levels long"


def _walk(ids: DataFrame, links: DataFrame) -> DataFrame:
    """A walk through every conversation, from its first message down into each reply
    and back, as columns ``STEPS``: each message has a step before its replies and
    one after them, and each step names the one before it.  ``messages`` and
    ``levels`` are what the walk gains from there on."""
    replies = positions_within(links, "parent_id", [F.col("message_id")])
    last = replies.where("_position = _size - 1").select(F.col("parent_id").alias("message_id"), F.col("message_id").alias("last"))
    several = replies.where("_size > 1")
    older = several.select("parent_id", (F.col("_position") + 1).alias("_position"), F.col("message_id").alias("older"))
    older = several.join(older, ["parent_id", "_position"]).select("message_id", "older")
    rows = ids.join(links, "message_id", "left").join(older, "message_id", "left").join(last, "message_id", "left")
    return rows.selectExpr(
        "message_id",
        "parent_id",
        """inline(array(
            named_struct('after', false, 'to_id', coalesce(older, parent_id), 'to_after', older is not null,
                'top', if(parent_id is null, message_id, null), 'messages', 1L, 'levels', 1L),
            named_struct('after', true, 'to_id', coalesce(last, message_id), 'to_after', last is not null,
                'top', null, 'messages', 0L, 'levels', -1L)))""",
    ).select("message_id", "after", "to_id", "to_after", "parent_id", "top", "messages", "levels")


def _shorten(batches):
    """Lead each step past all steps of its own batch, adding up what they gain."""
    for batch in batches:
        ids, to = (batch.column(i).fill_null(0).to_numpy() for i in (0, 2))
        after, to_after = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 3))
        known, place = np.unique(ids, return_inverse=True)
        row = np.full(2 * len(known) + 2, -1)
        row[2 * place + after] = np.arange(len(ids))
        at = np.searchsorted(known, to)
        inside = np.append(known, 0)[at] == to
        inside &= (at < len(known)) & batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        to_row = np.where(inside, row[2 * at + to_after], -1)
        end, gains = np.arange(len(ids)), [batch.column(i).to_numpy().copy() for i in (6, 7)]
        while len(moving := np.flatnonzero(to_row >= 0)):
            over = to_row[moving]
            for gain in gains:
                gain[moving] += gain[over]
            end[moving], to_row[moving] = end[over], to_row[over]
        end = pa.array(end)
        columns = [batch.column(0), batch.column(1), *(batch.column(i).take(end) for i in (2, 3)), batch.column(4)]
        yield pa.RecordBatch.from_arrays([*columns, batch.column(5).take(end), *map(pa.array, gains)], names=batch.schema.names)


def reply_order(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``message_id, parent_id, conversation_id, position, depth`` of all messages.

    Messages with ids close together are followed within a task; what leads
    out of it doubles in length each round, so long threads take few rounds.
    """
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = _walk(ids, links).repartitionByRange(parts, "message_id").sortWithinPartitions("message_id")
    steps = steps.mapInArrow(_shorten, STEPS).checkpoint()
    done, open_steps = steps.where("to_id is null"), steps.where("to_id is not null")
    while not open_steps.isEmpty():
        over = done.unionByName(open_steps).drop("parent_id").toDF("to_id", "to_after", "next", "next_after", "end", "more", "deeper")
        moved = open_steps.drop("top").join(over, ["to_id", "to_after"]).select(
            "message_id",
            "after",
            F.col("next").alias("to_id"),
            F.col("next_after").alias("to_after"),
            "parent_id",
            F.col("end").alias("top"),
            (F.col("messages") + F.col("more")).alias("messages"),
            (F.col("levels") + F.col("deeper")).alias("levels"),
        ).checkpoint()
        done, open_steps = done.unionByName(moved.where("to_id is null")), moved.where("to_id is not null")
    return done.where("not after").select(
        "message_id",
        "parent_id",
        F.col("top").alias("conversation_id"),
        F.col("messages").alias("position"),
        (F.col("levels") - 1).cast("int").alias("depth"),
    )


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, position, message_id, parent_id, depth, text`` for
    every message; a conversation is named by its first message."""
    checkpoint_root(messages.sparkSession)
    messages = messages.select(F.col("message_id").cast("long").alias("message_id"), "text")
    links = reply_links(messages).checkpoint()
    placed = reply_order(messages.select("message_id"), links)
    return placed.join(messages, "message_id").select(
        "conversation_id", "position", "message_id", "parent_id", "depth", _own_text(F.col("text")).alias("text")
    )
