"""Chat formatting: round trips of turns, and the layouts it can read.

All records and turns here are made up for the tests.
"""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from barlake.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments string, layout string"
PIECES = ["<|im_start|>", "<|im_end|>\n", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "|im_end|>", "<\\s>", "\n", "é", "𝄞", "a b", "$1", "<<SYS>>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatting_keeps_every_turn(spark):
    rng = random.Random(1)
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 5)):
            text = rng.choice([None, "", *["".join(rng.choices(PIECES, k=rng.randint(1, 9))) for _ in range(8)]])
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "system", None, "tool\n<|im_end|>"]), text))
    rows += [rows[0], (None, 0, "user", "alone"), (None, 0, "assistant", "too"), (200, None, "user", "no turn"), (201, 0, "assistant", "word " * 50_000)]
    rng.shuffle(rows)
    want, alone = {}, []
    for conv, turn, role, text in rows:
        (alone.append([(turn, role, text)]) if conv is None else want.setdefault(conv, []).append((turn, role, text)))
    expected = []
    for conv, turns in [*want.items(), *((None, t) for t in alone)]:
        turns.sort(key=lambda t: tuple((x is not None, x) for x in t))
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        expected.append((conv, len(turns), digest("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)), len(learned), digest(learned)))
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    got = [tuple(r)[:5] for r in chat.conversation_digests(table).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_control_strings_never_stay_in_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=6)) for _ in range(500)]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", chat.escaped(F.col("t")).alias("e"), chat.unescaped(chat.escaped(F.col("t"))).alias("back")).collect()
    assert all(r.t == r.back for r in out)
    assert not any(c in r.e for r in out for c in ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


@pytest.mark.parametrize("record, turns", [
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b", "weight": 1.5}], "id": 3}, [("user", "a"), ("assistant", "b")]),
    ({"system": "s", "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "", "output": "b", "source x": {"text": "t", "deep": [[{"role": 1}]]}}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "i", "output": "b"}, [("user", "a"), ("user", "i"), ("assistant", "b")]),
    ({"prompt": "a", "response": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"prompt": "a", "completion": None}, [("user", "a")]),
    ({"question": "a", "answer": 42}, [("user", "a"), ("assistant", "42")]),
    ({"role": "user", "text": None}, [("user", None)]),
    ({"title": "a"}, None),
    ([1, 2], None),
    (None, None),
])
def test_layouts(spark, record, turns):
    line = None if record is None else json.dumps(record)
    rows = spark.createDataFrame([(1, 0, line)], "conv_id long, turn long, line string").withColumn("record", F.try_parse_json("line"))
    got = chat.canonical_turns(rows).first().turns
    assert (got and [tuple(t) for t in got]) == turns
    assert len(chat.formatted(rows).collect()) == 1


def test_field_paths(spark):
    line = json.dumps({"a": [{"b": {"c": 1}, "d e": [1.5]}], "f": {}, "g": []})
    got = spark.createDataFrame([(line,)], "line string").select(chat.field_paths(F.parse_json("line"))).first()[0]
    assert sorted(got) == ["a", "a[].b", "a[].b.c", "a[].d e", "f", "g"]


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
