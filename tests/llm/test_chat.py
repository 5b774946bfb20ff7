"""Reply examples and their exact round trip. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib

from dimkit.llm.chat import reply_examples, read_back

CHATS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "and?"), ("assistant", "bye")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("assistant", r"<\|turn|> <\\|end|> <<|text|> [[INST] <\/s> \<s> $1 <"), ("user", "tail <|end|>")],
    4: [("user", "no reply")],
    5: [(None, None), ("assistant", None), ("assistant", "Ünï\n🙂"), ("sys<|text|>tem", "x\n")],
    6: [("user" if k % 2 == 0 else "assistant", f"turn {k} " * 20) for k in range(300)],
    7: [("assistant", "long " * 100_000)],
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_loss(spark):
    rows = [(c, k, role, text, "x") for c, turns in CHATS.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id int, turn int, role string, text string, example string")
    got = {r.conv_id: r for r in read_back(reply_examples(turns)).collect()}
    assert got.keys() == CHATS.keys()
    for conv, said in CHATS.items():
        loss = "".join(text or "" for role, text in said if role == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(said), len(loss))
        assert got[conv].turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in said))
        assert got[conv].loss_sha256 == sha(loss)


def test_each_reply_is_one_example_with_its_context(spark):
    rows = [(1, k, role, text) for k, (role, text) in enumerate(CHATS[1])]
    out = reply_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    seen = [(r.text, r.text[r.loss_start:r.loss_end]) for r in out.orderBy("example").collect()]
    first = "<|turn|>user<|text|>hi<|end|><|turn|>assistant<|text|>hello<|end|>"
    assert seen == [(first, "hello"), (
        first + "<|turn|>user<|text|>and?<|end|><|turn|>assistant<|text|>bye<|end|>", "bye")]
    assert read_back(reply_examples(out.limit(0).selectExpr(
        "conv_id", "example turn", "text role", "text"))).collect() == []
