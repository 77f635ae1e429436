"""Formatted conversations read back as they were."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from bosun.llm import chat

_PARTS = st.sampled_from(["[INST] ", " [/INST]", "</s>", "[TURN ", "] ", " [/TURN]", "\\", "[", "<", " ", "\n", "é", "ok", "🎉", "</", "s>"])
_TEXT = st.lists(_PARTS, max_size=8).map("".join)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a] b", "\\"]), _TEXT), max_size=5))
def test_turns_come_back(turns):
    text = chat.render(turns)
    assert [(role, chat.plain(text[a:b])) for role, a, b in chat.parse(text)] == turns


def test_usual_text_has_no_backslashes():
    assert chat.render([("user", "Hi [1]"), ("assistant", "a < b")]) == "[INST] Hi [1] [/INST] a < b</s>"


def test_digests(spark):
    # Made-up turns, out of order and with nulls and a repeated row.
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", None), (1, 2, None, "x"), (1, 2, None, "x"), (None, 0, "user", "z"), (2, 0, "assistant", "é")]
    given_rows = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    got = {r["conv_id"]: r for r in chat.digest_conversations(given_rows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert got[1]["n_turns"] == 4 and got[1]["turns_sha256"] == sha("user\n\nassistant\nb</s>\n\nx\n\nx\n")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (5, sha("b</s>"))
    assert (got[2]["loss_chars"], got[2]["formatted_chars"]) == (1, 6) and got[None]["loss_sha256"] == sha("")
    assert chat.digest_conversations(given_rows.where("false")).collect() == []
