"""Formatted conversations against plain versions, on small turns made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat

MARKS = ["[INST]", "[/INST]", "<s>", "</s>", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE][TURN]", "[/TURN]",
         "[\\INST]", "<\\\\/s>", "\\", "[", "<", "/s>", "a", " ", "\n", "é", "😀"]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, start int, lead int, tie int"


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations whose texts are full of template marks, with odd rows."""
    rnd = random.Random(1)
    text = lambda: "".join(rnd.choices(MARKS, k=rnd.randint(0, 12)))
    rows = [(c, t, rnd.choice(["user", "assistant", "assistant", "system", "tool", "</s>", None]),
             rnd.choice([text(), text(), text(), None])) for c in [*range(40), None] for t in range(rnd.randint(1, 9))]
    rows += [(50, 1, "assistant", "same")] * 3 + [(50, None, "user", "first"), (51, 0, "user", "no reply")]
    rows += [(52, t, ["user", "assistant"][t % 2], f"turn {t}") for t in range(300)]
    return rows


def _plain(turns):
    """Each conversation's turns in order, nulls as empty strings."""
    found = {}
    for c, t, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        found.setdefault(c, []).append((role or "", text or ""))
    return found


@pytest.fixture(scope="module")
def formatted(spark, turns):
    rows = spark.createDataFrame([(*r, 1, 2, 3) for r in turns], SCHEMA).repartition(5)
    return chat.format_turns(rows).cache()


def test_conversations_come_back_from_the_formatted_text(turns, formatted):
    found = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    want = _plain(turns)
    assert found.keys() == want.keys()
    for conv_id, parts in want.items():
        row, replies = found[conv_id], "".join(t for r, t in parts if r == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert row.n_turns == len(parts)
        assert row.turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in parts))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), digest(replies))


def test_every_reply_is_an_example_with_all_turns_before_it(turns, formatted):
    found = {}
    for r in chat.example_texts(formatted).collect():
        found.setdefault(r.conv_id, []).append(r)
    for conv_id, parts in _plain(turns).items():
        examples = sorted(found.get(conv_id, []), key=lambda r: r.loss_start)
        ends = [i for i, (role, _) in enumerate(parts) if role == "assistant"]
        assert len(examples) == len(ends)
        for end, example in zip(ends, examples):
            read = [(m.lastgroup if m.lastgroup != "other" else chat.unescaped(m["role"]),
                     chat.unescaped(m[m.lastgroup])) for m in chat._TURN.finditer(example.text)]
            assert read == parts[:end + 1]
            assert chat.unescaped(example.text[example.loss_start:example.loss_end]) == parts[end][1]


def test_conversations_are_read_as_examples_and_what_follows_the_last(formatted):
    rows = formatted.where("conv_id IN (50, 51, 52)").orderBy("conv_id", "start").toPandas()
    found = {}
    for conv_id, new, text, span in chat._examples(iter([rows[:100], rows[100:]])):
        assert new == (conv_id not in found)
        found.setdefault(conv_id, []).append((text, span and chat.unescaped(text[span])))
    whole = rows.groupby("conv_id")["formatted"].sum()
    assert [reply for _, reply in found[50]] == ["same"] * 3 and found[51] == [(whole[51], None)]
    assert [reply for _, reply in found[52]] == [f"turn {t}" for t in range(1, 300, 2)]
    assert all(texts[-1][0] == whole[conv_id] for conv_id, texts in found.items())


def test_formatted_text_holds_only_the_marks_of_its_turns(formatted):
    marks = F.regexp_count("formatted", F.lit(r"\[/?(SYS|INST|ROLE|TURN)\]|</?s>"))
    assert formatted.where(~marks.isin(2, 4)).count() == 0


def test_an_empty_table_has_no_examples(spark):
    empty = chat.format_turns(spark.createDataFrame([], SCHEMA))
    assert empty.count() == chat.example_texts(empty).count() == chat.read_conversations(empty).count() == 0
