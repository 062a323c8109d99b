"""Training windows of conversations. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from revlens.llm import chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string, block int, tokens int"
WORDS = lambda text: F.when(text == "", 0).otherwise(F.size(F.split(text, " ")))


def windows_of(spark, turns, **settings):
    table = spark.createDataFrame([(*turn, 7, 7) for turn in turns], SCHEMA)
    return chats.training_windows(table, WORDS, **settings).orderBy("conv_id", "block", "window").collect()


def conversation(conv_id, n, seed, system=True):
    draw = random.Random(seed)
    said = lambda: " ".join(draw.choice(["so", "[INST]", "<|im_end|>", "\\", "<\\|im_sep|>", "é", "yes\n"])
                            for _ in range(draw.randint(1, 12)))
    roles = ["system"] * system + ["user", "assistant"] * n
    return [(conv_id, i, role, said()) for i, role in enumerate(roles[:n])]


@pytest.mark.parametrize("block_turns,reach", [(1000, 32), (16, 5)])
def test_every_turn_is_new_once_and_every_answer_a_target_once(spark, monkeypatch, block_turns, reach):
    monkeypatch.setattr(chats, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(chats, "REACH", reach)
    turns = conversation(1, 70, 1) + conversation(2, 40, 2, system=False) + conversation(3, 1, 3)
    rows = windows_of(spark, turns, budget=60, history=20)
    for conv_id in (1, 2, 3):
        own, new, targets = [t for t in turns if t[0] == conv_id], [], []
        for row in (r for r in rows if r.conv_id == conv_id):
            read = chats.read_turns(row.text)
            size = lambda part: sum(len(text.split(" ")) + chats.MARKS for _, text in part)
            lead = int(bool(new) and own[0][2] == "system")
            assert row.n_tokens == size(read) <= 60
            assert read[:lead] == [own[0][2:]][:lead]
            repeated = read[lead: row.n_repeated]
            assert size(repeated) <= 20 and repeated == new[len(new) - len(repeated):]
            new += read[row.n_repeated:]
            targets += [chats.unescape(row.text[s.start: s.end]) for s in row.loss]
        assert new == [t[2:] for t in own]
        assert targets == [t[3] for t in own if t[2] == "assistant"]


def test_control_strings_are_escaped_and_restored(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\s>", "a < b | c", "[\\INST]", "<<s>>", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chats.escaped(F.col("text")).alias("e"))
    for row in rows.collect():
        assert chats.unescape(row.e) == row.text
        assert not any(mark in row.e for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<|im_end|>"))


def test_a_long_turn_stands_alone_and_odd_rows_are_kept(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "w " * 99 + "w"), (1, 2, "assistant", "fine"), (1, 2, "assistant", "fine"),
             (1, 3, None, None), (None, 0, "user", "nobody's"), (2, None, "assistant", "first"), (2, 0, "user", "then")]
    rows = windows_of(spark, turns, budget=30, history=10)
    read = [(r.conv_id, r.n_repeated, [text for _, text in chats.read_turns(r.text)]) for r in rows]
    assert read == [(1, 0, ["be kind"]), (1, 1, ["be kind", turns[1][3]]), (1, 1, ["be kind", "fine", "fine", ""]),
                    (2, 0, ["first", "then"])]
    assert windows_of(spark, []) == []
