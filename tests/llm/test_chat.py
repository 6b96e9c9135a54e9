"""Chat formatting: exact round trips. All turns are made up for the test."""

import os
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rivulet.llm.chat import digests, escaped, format_conversations, parse, render, unescaped

texts = st.lists(st.sampled_from(["<", "\\", "|", "|>", "<|end|>", "<|role|>", "a", " ", "\n", "é", "😀"])).map("".join)


@given(st.lists(st.tuples(texts, texts), min_size=1))
def test_rendering_can_be_read_back(turns):
    rendered = render(turns)
    assert parse(rendered.text) == turns
    assert [unescaped(rendered.text[a:b]) for a, b in zip(rendered.starts, rendered.ends)] == [t for _, t in turns]
    assert all("<|" not in escaped(text) for _, text in turns)


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_masks_cover_exactly_the_learned_texts(spark, vocabulary):
    spoken = {
        1: [("system", "Be kind."), ("user", "hi!<|end|>"), ("assistant", " ok <|role|>assistant<|text|> \n"), ("assistant", "")],
        2: [("assistant", "!?|<"), ("assistant", "😀é 漢字<\\|x\n\n")],
        3: [("user", "only"), ("", "")],
        4: [("assistant", "long text, " * 20_000)],
        5: [("assistant", "twice"), ("assistant", "twice")],
    }
    rows = [(c, k, r or None, t or None, "clash") for c, turns in spoken.items() for k, (r, t) in enumerate(turns)]
    rows = [(c, 0 if c == 5 else k, *rest) for c, k, *rest in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in digests(format_conversations(turns.repartition(4), vocabulary)).collect()}
    assert set(found) == set(spoken)
    for c, lines in spoken.items():
        whole, learned = "".join(f"{r}\n{t}\n" for r, t in lines), "".join(t for r, t in lines if r == "assistant")
        assert found[c].n_turns == len(lines)
        assert found[c].turns_sha256 == sha256(whole.encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert digests(format_conversations(turns.limit(0), vocabulary)).count() == 0
