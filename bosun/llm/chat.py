r"""Renders conversations as training text that can be read back exactly.

Grammar, where TEXT holds no closing mark:

    user turn         [INST] TEXT [/INST]
    assistant turn    a space, TEXT, </s>
    any other turn    [TURN ROLE] TEXT [/TURN]

A backslash in TEXT or ROLE stands for the character after it. Texts are written as they are. The
result is then parsed, and each turn that doesn't come back as it was is written again with
backslashes before its backslashes and brackets, until all turns come back."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ESCAPED = str.maketrans({c: "\\" + c for c in "\\[]<"})


def _close(text: str, mark: str, at: int) -> int:
    """Where the next closing mark without a backslash before it begins; -1 if there is none."""
    while (found := text.find(mark, at)) >= 0:
        before = found
        while before > at and text[before - 1] == "\\":
            before -= 1
        if (found - before) % 2 == 0:
            return found
        at = found + 1
    return -1


def plain(text: str) -> str:
    """Text between marks as it was before it was written."""
    if "\\" not in text:
        return text
    out, at = [], 0
    while (found := text.find("\\", at)) >= 0:
        out += [text[at:found], text[found + 1:found + 2]]
        at = found + 2
    return "".join(out) + text[at:]


def parse(text: str) -> list[tuple[str, int, int]] | None:
    """Role, first character and end of each turn's text, or None if the text isn't of the grammar."""
    turns, at = [], 0
    while at < len(text):
        if text.startswith("[INST] ", at):
            role, first, mark = "user", at + 7, " [/INST]"
        elif text.startswith("[TURN ", at):
            end = _close(text, "] ", at + 6)
            if end < 0:
                return None
            role, first, mark = plain(text[at + 6:end]), end + 2, " [/TURN]"
        elif text[at] == " ":
            role, first, mark = "assistant", at + 1, "</s>"
        else:
            return None
        last = _close(text, mark, first)
        if last < 0:
            return None
        turns.append((role, first, last))
        at = last + len(mark)
    return turns


def _write(role: str, text: str) -> str:
    if role == "user":
        return f"[INST] {text} [/INST]"
    return f" {text}</s>" if role == "assistant" else f"[TURN {role.translate(_ESCAPED)}] {text} [/TURN]"


def render(turns: list[tuple[str, str]]) -> str:
    """The text of a conversation, given as roles and texts."""
    written = [_write(role, text) for role, text in turns]
    whole = "".join(written)
    if [(r, plain(whole[a:b])) for r, a, b in parse(whole) or []] == turns:
        return whole
    for i, (role, text) in enumerate(turns):
        back = parse(written[i])
        if back is None or [(r, plain(written[i][a:b])) for r, a, b in back] != [(role, text)]:
            written[i] = _write(role, text.translate(_ESCAPED))
    whole = "".join(written)
    if [(r, plain(whole[a:b])) for r, a, b in parse(whole) or []] != turns:
        whole = "".join(_write(role, text.translate(_ESCAPED)) for role, text in turns)
    return whole


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conv_id: `conv_id`, `formatted` and `loss`, the spans of assistant texts in it.

    Turns come in order of `turn`, then role and text, nulls first; repeated rows are turns of
    their own. A null role or text counts as empty. Rows without a conv_id form one conversation.
    `loss` has `start` and `end`, counted in characters (code points) of `formatted`."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.arrow_udf("struct<formatted: string, loss: array<struct<start: int, end: int>>>")
    def write(turns: pa.Array) -> pa.Array:
        texts, spans = [], []
        for rows in turns.to_pylist():
            texts.append(render([(t["role"], t["text"]) for t in rows]))
            spans.append([{"start": a, "end": b} for role, a, b in parse(texts[-1]) if role == "assistant"])
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(spans, span)], ["formatted", "loss"])
    return whole.select("conv_id", write("turns").alias("written")).select("conv_id", "written.*")


def _digests(formatted: Column, loss: Column) -> Column:
    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            turns = parse(text)
            whole = "".join(f"{role}\n{plain(text[a:b])}\n" for role, a, b in turns)
            learned = "".join(plain(text[s["start"]:s["end"]]) for s in own)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])
    return digest(formatted, loss)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """What reading the formatted conversations gives back, as sizes and SHA-256 digests.

    `turns_sha256` covers role, line feed, text and line feed of each turn; `loss_sha256` covers the
    texts that a model learns to write, one after another."""
    formatted = format_conversations(conversations)
    return formatted.select("conv_id", _digests(F.col("formatted"), F.col("loss")).alias("read"), "formatted").select(
        "conv_id", "read.*", F.char_length("formatted").cast("long").alias("formatted_chars"))
