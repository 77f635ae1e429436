"""Alignment by words compared with encoding whole texts and comparing byte offsets."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from bosun.llm import alignment

FILES = alignment.vocabulary_files()
BYTE_LEVEL = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
BYTE_LEVEL.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _groups(text):
    """The groups of a text as (ids, ids), from both encodings of the whole text."""
    if not text:
        return []
    a, b = BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids, PIECES.encode(text)
    content_a, content_b = alignment.byte_level(FILES[0]).content, alignment.pieces(FILES[1]).content
    if not b"".join(content_a[i] for i in a) == b"".join(content_b[i] for i in b) == (" " + text).encode():
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if at_a <= at_b:
            left.append(a.pop())
            at_a += len(content_a[left[-1]])
        else:
            right.append(b.pop())
            at_b += len(content_b[right[-1]])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def _expected(texts):
    groups = [_groups(t) for t in texts]
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    count = Counter(pair for pairs in links for pair in set(pairs))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    for g, pairs in zip(groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(pairs), sum(count[p] == best[p[0]] for p in pairs),
               sum(count[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if g else "")


def _check(spark, texts):
    rows = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, a int, block string")
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in alignment.align_documents(rows, FILES).collect()}
    assert got == dict(enumerate(_expected(texts)))


def test_against_whole_texts(spark):
    # Made-up texts with special tokens as text, odd white space, other scripts and a mark that one vocabulary can't give back.
    _check(spark, ["the cat's hat", "the cat's hat", None, "", " ", "  two  spaces\n\n here \n  x ", "déjà vu  é   　 x", "<|endoftext|> <s> </s>",
                   "日本語のテキスト 🎉🎉 text", "a ▁ b", "not\x00printable \x1f", "unbelievable worthlessness of 1234567 numbers," * 3, "a" * 5000, "\t\tif (x):\r\n"])


def test_documents(spark, data_dir):
    _check(spark, [r["text"] for r in spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).limit(300).collect()])


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), FILES).collect() == []


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(max_codepoint=0x2100, exclude_categories=["Cs", "Cn"]), st.sampled_from(" \n'sab")), max_size=30))
def test_words_are_encoded_like_the_text(text):
    groups = [g for w in alignment._WORD.findall(" " + text) for g in [alignment.align([w], FILES, with_text=True)]] if text else []
    whole = all(g.exact.all() for g in groups)
    written = "".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) + ";" for a, b in _groups(text))
    assert (b"".join(g.text[0] for g in groups) if whole else b"").decode() == written
