"""Chat transcripts rendered through a template, with every turn located in the output.

The template is a black box: any function from a list of turns to one string.
Rendering the first one, two, three ... turns and comparing consecutive outputs
shows where each turn begins and ends. A template whose output for more turns
does not begin with its output for fewer has rewritten history, and the turns it
touched cannot be located or trained on.

Rendering every prefix costs the square of a conversation's length. Long
conversations are therefore dealt to many tasks as runs of neighbouring turns, and a
run's prefixes are rendered after a short opening instead of all earlier turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

Turn = tuple[str, str]
Render = Callable[[Sequence[Turn]], str]

#: Strings that only the template may write: they open and close turns.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
_STUFFED = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROLS))
#: Stands for a turn's text when its place is looked up; private use, so no template trims it.
PROBE = "\ue000\ue001\ue000"
LEARNED_ROLE = "assistant"
#: Conversations with more turns or characters are rendered in runs of at most so many (a longer turn is a run).
RUN_TURNS, RUN_CHARS = 64, 2_000_000
#: Stands for all turns before a run; a run that an assistant begins has one more user turn before it.
OPENING: Sequence[Turn] = (("user", "-"), (LEARNED_ROLE, "-"))


def escape(text: str) -> str:
    """Put a backslash inside every control string, so that none is left; ``unescape`` undoes it."""
    return _STUFFED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def render_instructions(turns: Sequence[Turn]) -> str:
    """``<s>``, then each turn: its role between role marks, its text, an end mark.

    Texts of roles other than the assistant stand between instruction marks.
    """
    parts = ["<s>"]
    for role, text in turns:
        body = escape(text) if role == LEARNED_ROLE else f"[INST]{escape(text)}[/INST]"
        parts.append(f"[ROLE]{escape(role)}[/ROLE]{body}</s>")
    return "".join(parts)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a ``render_instructions`` output."""
    turns = []
    for part in formatted.removeprefix("<s>").split("</s>")[:-1]:
        role, _, body = part.removeprefix("[ROLE]").partition("[/ROLE]")
        turns.append((unescape(role), unescape(body.removeprefix("[INST]").removesuffix("[/INST]"))))
    return turns


@dataclass(frozen=True)
class Span:
    """A turn's place in the output: all it added, and its text within that."""

    start: int
    end: int
    text_start: int
    text_end: int


def locate_turns(render: Render, turns: Sequence[Turn], opening: Sequence[Turn] = ()) -> tuple[str, list[Span], int | None]:
    """The rendered conversation, each turn's span, and the first turn that rewrote history.

    ``None`` in third place means that every output continued the one before it.
    Otherwise the spans stop before the first turn whose output did not. With an
    ``opening``, the turns follow it, and its own output is part of the result.
    """
    opening = list(opening)
    before, spans = render(opening), []
    for i, (role, _) in enumerate(turns):
        output = render([*opening, *turns[: i + 1]])
        probed = render([*opening, *turns[:i], (role, PROBE)])
        if not (output.startswith(before) and probed.startswith(before)):
            return render([*opening, *turns]), spans, i
        at = probed.find(PROBE, len(before))
        if at < 0:  # the template leaves this role's text out
            spans.append(Span(len(before), len(output), len(output), len(output)))
        else:
            spans.append(Span(len(before), len(output), at, len(output) - (len(probed) - at - len(PROBE))))
        before = output
    return before, spans, None


def _formatted(render: Render, turns: Sequence[Turn], first: bool) -> tuple[str, list[dict[str, int]], int | None]:
    """The text that a run of turns adds, the spans to learn in it, and the turn that rewrote history."""
    opening = () if first else [*OPENING, *OPENING[:1]] if turns[0][0] == LEARNED_ROLE else OPENING
    output, spans, rewrites = locate_turns(render, turns, opening)
    skipped = 0 if first else len(render(list(opening)))
    learn = [(s.text_start, s.text_end) for s, (role, _) in zip(spans, turns, strict=False) if role == LEARNED_ROLE]
    return output[skipped:], [{"start": a - skipped, "end": b - skipped} for a, b in learn], rewrites


def _runs(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` and ``turns`` of the runs that conversations are cut into; parts grow with the turns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, conv, held, chars = TaskContext.get().partitionId() << 33, None, [], 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"conv_id": pd.array([conv], dtype="Int64"), "part": [part], "turns": [held]})

        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["conv_id"]]
            for own, role, text in zip(ids, batch["role"], batch["text"], strict=True):
                if held and (own != conv or len(held) == RUN_TURNS or chars + len(text) > RUN_CHARS):
                    yield closed()
                    part, held, chars = part + 1, [], 0
                conv, chars = own, chars + len(text)
                held.append({"role": role, "text": text})
        if held:
            yield closed()

    # Ranges are drawn from samples of these columns, so they are short; the last one deals out repeated rows, too.
    head = F.struct(F.left("role", F.lit(100)), F.left("text", F.lit(100)), F.xxhash64("role", "text"), F.monotonically_increasing_id())
    order = ["conv_id", "unplaced", "turn", "head"]
    ranged = turns.select("conv_id", "said.*").withColumn("head", head).repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("conv_id", "role", "text").mapInPandas(run, "conv_id long, part long, turns array<struct<role: string, text: string>>")


def format_conversations(messages: DataFrame, render: Render = render_instructions) -> DataFrame:
    """The conversations of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``), rendered.

    ``formatted`` is the rendered text, ``learn`` the (start, end) character spans
    of the assistant texts in it, ``rewrites_at`` the first turn that changed
    earlier output (null for a sound template). Turns are ordered by ``turn``,
    nulls last, ties by role and text (by their first 100 characters in a long
    conversation); null roles and texts are empty; repeated rows are repeated turns; rows without a conversation id form one conversation; an empty
    table gives an empty result.

    A conversation is one row, with a null ``part``. One of more than ``RUN_TURNS``
    turns or ``RUN_CHARS`` characters has a row for each run of turns instead: its text is
    theirs in the order of ``part``, and spans and ``rewrites_at`` count from the run's
    start. These rows follow one another in one partition. A template must write a turn alike after ``OPENING`` and after all earlier
    turns; one that changes earlier turns is found out within each run.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_formatted(render, [(t["role"], t["text"]) for t in turns], first) for turns, first in zip(batch["turns"], batch["first"], strict=True)]
            table = pd.DataFrame(rows, columns=["formatted", "learn", "rewrites_at"])
            table["rewrites_at"] = table["rewrites_at"].astype("Int32")
            yield pd.concat([batch[["conv_id", "part"]].astype("Int64").reset_index(drop=True), table], axis=1)

    def only_texts(turns: Column) -> Column:
        return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    said = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.select(F.col("conv_id").cast("long").alias("conv_id"), said.alias("said"))
    scratch = Scratch(messages.sparkSession, "conversations")
    sizes = messages.groupBy(F.col("conv_id").cast("long").alias("long_id")).agg(F.count("*").alias("turns"), F.sum(F.length("text")).alias("chars"))
    long = scratch.save(sizes.where((F.col("turns") > RUN_TURNS) | (F.col("chars") > RUN_CHARS)).select("long_id"))
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    grouped = turns.join(long, is_long, "left_anti").groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    whole = grouped.select("conv_id", F.lit(None).cast("long").alias("part"), only_texts(F.col("turns")).alias("turns"), F.lit(True).alias("first"))
    schema = "conv_id long, part long, formatted string, learn array<struct<start: int, end: int>>, rewrites_at int"
    if long.isEmpty():
        return whole.mapInPandas(run, schema)
    runs = scratch.save(_runs(turns.join(long, is_long, "left_semi")))
    starts = runs.groupBy(F.col("conv_id").alias("long_id")).agg(F.min("part").alias("start"))
    placed = runs.join(starts, is_long).select("conv_id", "part", "turns", (F.col("part") == F.col("start")).alias("first"))
    return whole.mapInPandas(run, schema).union(placed.mapInPandas(run, schema).repartition("conv_id").sortWithinPartitions("conv_id", "part"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what can be read back from ``format_conversations`` output, one row per conversation.

    The runs of a long conversation are read one after the other, never held together. They
    must follow one another in one partition, as ``format_conversations`` leaves them; a table
    that was stored in between is first repartitioned by ``conv_id`` and sorted by ``part``.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip([None if pd.isna(i) else int(i) for i in batch["conv_id"]], batch["formatted"], batch["learn"], strict=True)

    def digest(conv: int | None, runs: Iterator[tuple]) -> tuple:
        said, learned, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
        for _, text, spans in runs:
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            said.update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
            learned.update(loss.encode())
            n_turns, loss_chars, chars = n_turns + len(turns), loss_chars + len(loss), chars + len(text)
        return conv, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (digest(conv, runs) for conv, runs in groupby(parts(batches), key=lambda r: r[0]))
        while some := list(islice(rows, 1000)):
            yield pd.DataFrame(some, columns=names).astype({"conv_id": "Int64"})

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "learn").mapInPandas(run, schema)
