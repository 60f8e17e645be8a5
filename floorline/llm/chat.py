"""Chat formatting with any template: renders growing prefixes to find where each turn went.

A template is a black box that turns a list of messages into a text. Rendering the first k turns
for k = 1, 2, ... and comparing each output with the last gives every turn's span. A marker in
place of the turn's text gives the span of the text itself, which is what a loss mask needs. Where a
longer prefix changes what was already written, the template rewrites history: such a
conversation is flagged, and its spans are found in the full output instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import cache
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

#: Stands in for a turn's text while its place is found.
MARKER = "\x02text\x03"
#: Strings with a meaning for templates or tokenizers. Each starts with a character that no other part of one has.
CONTROLS = ("<|turn|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")
CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
#: The role whose texts are learned from.
LEARNED = "assistant"


def escape(text: str) -> str:
    """Puts a backslash after the first character of every control string, one more where some are there."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return CONTROL.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


@cache
def tagged(role: str, text: str) -> str:
    """One turn between tags. It is asked for again with every longer prefix, so it is remembered."""
    line = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"<|turn|>{escape(line)}\n{escape(text)}<|end|>\n"


def turn_tags(messages: list[Message]) -> str:
    """The default template: each turn between tags, its role on a line of its own."""
    return "".join(starmap(tagged, messages))


def read_turn(turn: str) -> Message:
    """The role and text of one turn written by ``turn_tags``."""
    role, _, text = turn.removeprefix("<|turn|>").removesuffix("<|end|>\n").partition("\n")
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def text_span(template: Template, messages: list[Message], k: int, output: str) -> tuple[int, int]:
    """Where ``output``, the rendering of ``messages``, holds the text of turn ``k``; (-1, -1) if it doesn't."""
    marker = MARKER
    while marker in output:
        marker += MARKER
    marked = template([*messages[:k], (messages[k][0], marker), *messages[k + 1 :]])
    start = marked.find(marker)
    end = len(output) - (len(marked) - start - len(marker))
    around = start >= 0 and end >= start and output.startswith(marked[:start]) and output.endswith(marked[start + len(marker) :])
    return (start, end) if around else (-1, -1)


def locate(template: Template, messages: list[Message]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The full output, each turn's ``(start, end, text_start, text_end)``, and whether history was rewritten."""
    output, spans, rewritten = "", [], False
    for k in range(len(messages)):
        longer = template(messages[: k + 1])
        rewritten |= not longer.startswith(output)
        if not rewritten:
            spans.append((len(output), len(longer), *text_span(template, messages[: k + 1], k, longer)))
        output = longer
    if rewritten:  # earlier spans may have moved: look each text up in the final output
        texts = [text_span(template, messages, k, output) for k in range(len(messages))]
        spans = [(start, end, start, end) for start, end in texts]
    return output, spans, rewritten


SPANS = "array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>"


def format_conversations(conversations: DataFrame, template: Template = turn_tags) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, turns, rewrites_history``.

    Turns are in order of ``turn`` (NULL last), then role and text. NULL roles and texts are empty.
    Repeated rows are repeated turns. ``turns`` has each turn's role and spans in code points; the
    learned texts are those whose role is ``assistant``. Rows without conversation id form one
    conversation. A conversation must fit into a task's memory, and as the template sees prefixes
    only, the work grows with the square of its turns. Other columns are not read.
    """

    @F.arrow_udf(f"formatted string, turns {SPANS}, rewrites_history boolean")
    def render(rows: pa.Array) -> pa.Array:
        out = []
        for turns in rows.to_pylist():
            messages = [(t["role"], t["text"]) for t in turns]
            formatted, spans, rewritten = locate(template, messages)
            tagged.cache_clear()
            names = ("start", "end", "text_start", "text_end")
            places = [{"role": role} | dict(zip(names, span, strict=True)) for (role, _), span in zip(messages, spans, strict=True)]
            out.append({"formatted": formatted, "turns": places, "rewrites_history": rewritten})
        span = pa.struct([("role", pa.string()), *((n, pa.int64()) for n in ("start", "end", "text_start", "text_end"))])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("turns", pa.list_(span)), ("rewrites_history", pa.bool_())]))

    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    return grouped.select("conv_id", render("rows").alias("r")).select("conv_id", "r.*")


def reading_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted texts gets back, as digests: of all turns, and of the learned texts.

    ``turns_sha256`` is over each turn's role and text, each followed by a newline;
    ``loss_sha256`` over the texts under the loss mask, ``loss_chars`` their code points.
    """

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(texts: pa.Array, turns: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts.to_pylist(), turns.to_pylist(), strict=True):
            read = [read_turn(text[p["start"] : p["end"]]) for p in places]
            learned = "".join(unescape(text[p["text_start"] : p["text_end"]]) for p, (role, _) in zip(places, read, strict=True) if role == LEARNED)
            out.append({
                "n_turns": len(read),
                "turns_sha256": hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in read).encode()).hexdigest(),
                "loss_chars": len(learned),
                "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
            })
        return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    return formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), digests("formatted", "turns").alias("d")).select(
        "conv_id", "d.*", "formatted_chars"
    )
