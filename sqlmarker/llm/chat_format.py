"""Chat conversations as marked-up text, with the parts that a model learns from.

The template is a black box: a function from turns to text.  Its output for each
prefix of a conversation is compared with the one before, which shows where every
turn lies and whether the template changes what it wrote for earlier turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import in_one_task

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn], bool], str]

START, END = "<|im_start|>", "<|im_end|>"
MARKED_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Keep texts from forming control strings: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role must also stay on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def marked_turns(turns: list[Turn], open_answer: bool = False) -> str:
    """The default template; ``open_answer`` adds the opening of the assistant's next turn."""
    text = "".join(f"{START}{escape_role(role)}\n{escape(said)}{END}\n" for role, said in turns)
    return text + f"{START}assistant\n" * open_answer


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    return [(unescape_role(role), unescape(said)) for role, said in MARKED_TURN.findall(formatted)]


def locate_answers(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and the (start, end) of each assistant text in it.

    None stands for the spans if the template rewrites history: the output for a
    longer prefix does not go on from the output for a shorter one.
    """
    so_far, spans = template([], False), []
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1], False)
        if not now.startswith(so_far):
            return template(turns, False), None
        if role == "assistant":
            opened = template(turns[:i], True)
            empty = template([*turns[:i], (role, "")], False)
            if not (opened.startswith(so_far) and empty.startswith(opened) and now.startswith(opened)):
                return template(turns, False), None
            spans.append((len(opened), len(now) - (len(empty) - len(opened))))
        so_far = now
    return so_far, spans


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Format each conversation: conv_id, formatted, answers, rewrites_history.

    ``answers`` holds the start and end (in characters) of every assistant text in
    ``formatted``; it is null if the template rewrites history.  Turns are ordered
    by turn, then role and text, nulls first, and repeated rows are turns of their
    own.  A null role or text counts as empty; rows with a null conv_id form one
    conversation.  Other columns are ignored.

    Conversations are dealt out by id and read one after another from sorted
    partitions, so a task holds one conversation at a time besides its input batch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["key"], batch["role"], batch["text"], strict=True))
        for key, group in groupby(rows, key=lambda row: row[0]):
            formatted, spans = locate_answers([(role, text) for _, role, text in group], template)
            spans = None if spans is None else [{"start": start, "end": end} for start, end in spans]
            yield pd.DataFrame({"key": [key], "formatted": [formatted], "answers": [spans], "rewrites_history": [spans is None]})

    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key")
    turns = conversations.select(key, "turn", empty("role"), empty("text"))
    turns = in_one_task(turns, "key", "turn", "role", "text")
    formatted = turns.mapInPandas(
        run, "key string, formatted string, answers array<struct<start: int, end: int>>, rewrites_history boolean"
    )
    conv_id = F.when(F.col("key") != "", F.col("key")).cast(conversations.schema["conv_id"].dataType)
    return formatted.select(conv_id.alias("conv_id"), "formatted", "answers", "rewrites_history")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check values of formatted conversations, all read back from the formatted text.

    Per conversation: its turns and their digest (role and text, a line end after
    each), characters and digest of the assistant texts, characters of the whole.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(texts: pd.Series, answers: pd.Series) -> pd.DataFrame:
        found = []
        for text, spans in zip(texts, answers, strict=True):
            turns = read_turns(text)
            learned = "".join(unescape(text[span["start"] : span["end"]]) for span in (spans if spans is not None else ()))
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
            found.append((len(turns), sha(told), len(learned), sha(learned)))
        return pd.DataFrame(found, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return formatted.withColumn("d", digests("formatted", "answers")).select(
        "conv_id", "d.*", F.char_length("formatted").cast("long").alias("formatted_chars")
    )
