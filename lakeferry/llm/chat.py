"""Chat formatting with one training example per assistant turn.

A conversation becomes one text in which markers enclose every turn.  Each
assistant turn is an example of its own: all turns before it are the context,
and only the reply is trainable.  Examples are written out whole, so together
they grow with the square of a conversation's length; they are made one after
another, and a task holds the text of one conversation and a few examples.

Marker strings inside texts are escaped: ``<|`` gets a backslash in between,
and one that already has backslashes there gets one more, so undoing it is
exact.

Turns are ordered by turn number, nulls first, then role and text.  Null texts
and roles are empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINABLE = "assistant"

# Examples leave a task after so many characters.
PIECE_CHARS = 1 << 22

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Roles end at a line break, so theirs are written as ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per assistant turn, in conversation order: ``conversation``,
    ``context`` (all turns before, and the head of this one) and ``reply``, the only
    trainable text; ``END`` closes it.  Turns after the last reply belong to no
    example: one more row then has the whole conversation as its context, and no
    reply.  A conversation's last row thus holds all of its turns.

    A conversation's turns are sorted into one task and pass through it one by one."""
    ship_package(turns.sparkSession)
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    schema = T.StructType([rows.schema["conversation"]]).add("context", "string").add("reply", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before, unanswered = object(), "", False
        done, size, kind = [], 0, pa.null()

        def examples() -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else [(), (), ()]
            kinds = (kind, pa.string(), pa.string())
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=schema.names)

        for b in batches:
            kind = b.schema.field("conversation").type
            ids = b.column("conversation").to_pylist()
            for conv, who, said in zip(ids, b.column("role").to_pylist(), b.column("text").to_pylist(), strict=True):
                if conv != now:
                    if unanswered:
                        done.append((now, before, None))
                        size += len(before)
                    now, before = conv, ""
                before += f"{START}{escape_role(who)}\n"
                body = escape(said)
                unanswered = who != TRAINABLE
                if not unanswered:
                    done.append((now, before, body))
                    size += len(before) + len(body)
                before += body + END
                if size >= PIECE_CHARS:
                    yield examples()
                    done, size = [], 0
        if unanswered:
            done.append((now, before, None))
        if done:
            yield examples()

    return ordered.mapInArrow(run, schema)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    at = 0
    while at < len(text):
        found = _TURN.match(text, at)
        if not found:
            raise ValueError(f"not a formatted turn: {text[at:at + 80]!r}")
        yield unescape_role(found[1]), unescape(found[2])
        at = found.end()


def chat_digests(examples: DataFrame) -> DataFrame:
    """Digests per conversation, read back from ``format_chats``'s rows in their
    order: all turns with their roles, and the replies."""
    schema = T.StructType([examples.schema["conversation"]]).add("n_turns", "long").add("turns_sha256", "string")
    schema = schema.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, last, chars, loss, kind = object(), None, 0, sha256(), None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) if done else [()] * len(names)
            types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        def closed() -> tuple:
            n, turns = 0, sha256()
            for who, said in read_turns(last):
                n += 1
                turns.update(f"{who}\n{said}\n".encode("utf-8", "surrogatepass"))
            return now, n, turns.hexdigest(), chars, loss.hexdigest(), len(last)

        for b in batches:
            kind = b.schema.field("conversation").type
            done = []
            ids, contexts, replies = b.column("conversation").to_pylist(), b.column("context"), b.column("reply").to_pylist()
            for i, (conv, reply) in enumerate(zip(ids, replies, strict=True)):
                if conv != now:
                    if last is not None:
                        done.append(closed())
                    now, last, chars, loss = conv, None, 0, sha256()
                if reply is not None:
                    under = unescape(reply)
                    chars += len(under)
                    loss.update(under.encode("utf-8", "surrogatepass"))
                if i + 1 == len(ids) or ids[i + 1] != conv:
                    last = contexts[i].as_py() + ("" if reply is None else reply + END)
            yield rows(done)
        if last is not None:
            yield rows([closed()])

    return examples.mapInArrow(run, schema)
