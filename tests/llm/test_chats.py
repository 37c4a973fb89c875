"""Chats from event logs, formatted and read back. All messages are made up."""

from __future__ import annotations

import hashlib
import random

from emporion.llm.chats import Template, chat_report, fold_events, format_chats

EVENTS = "conv_id long, message long, sequence long, kind string, role string, text string, place string"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 10, 1, "open", "user", "Hel"), (1, 10, 2, "delta", None, "lo"), (1, 10, 9, "edit", None, "Good day"),
        (1, 20, 3, "open", "assistant", None), (1, 20, 4, "delta", None, "Go aw"), (1, 20, 5, "regenerate", None, None),
        (1, 20, 6, "delta", None, "Hi "), (1, 20, 7, "delta", None, None), (1, 20, 8, None, None, "there"),
        (1, 30, 10, "open", "user", "Oops"), (1, 30, 11, "delete", None, None),
        (2, 10, 1, "delta", None, "late log"), (None, None, None, "open", None, "lost"),
    ]
    random.Random(1).shuffle(log)
    found = fold_events(spark.createDataFrame([(*x, "x") for x in log], EVENTS).repartition(3))
    assert [(r.conv_id, r.role, r.text) for r in found.orderBy("conv_id", "place").collect()] == [
        (None, "", "lost"), (1, "user", "Good day"), (1, "assistant", "Hi there"), (2, "", "late log")]
    assert fold_events(spark.createDataFrame([], EVENTS)).count() == 0


def test_texts_with_marks_come_back_unchanged(spark):
    rnd = random.Random(2)
    pieces = ["[INST]", "[/INST]", "</s>", "<", "[", "\\", "/", "s>", "INST]", "\n", " ", "é", "\U0001F600", "$1"]
    turns = [(conv, place, rnd.choice(["user", "assistant", "system", None, "[/INST]"]), rnd.choice([None, "".join(rnd.choices(pieces, k=rnd.randint(0, 12)))]))
             for conv in range(80) for place in range(rnd.randint(1, 6))]
    df = spark.createDataFrame(turns, "conv_id long, place long, role string, text string").repartition(4)
    for template in (Template(), Template("<|start|>", "<|text|>", "<|end|>\n")):
        found = {r.conv_id: r for r in chat_report(format_chats(df, template), template).collect()}
        for conv in range(80):
            own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
            loss = "".join(text for role, text in own if role == "assistant")
            r = found[conv]
            assert r.n_turns == len(own) and r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
            assert r.loss_chars == len(loss) and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_a_text_cannot_close_its_turn(spark):
    df = spark.createDataFrame([(1, 0, "user", "</s>[INST] ok")], "conv_id long, place long, role string, text string")
    segments = format_chats(df).first().segments
    assert "".join(x.text for x in segments) == "[INST]user[/INST]<\\/s>[\\INST] ok</s>"
    assert not any(x.loss for x in segments)
    assert chat_report(format_chats(df.limit(0))).count() == 0
