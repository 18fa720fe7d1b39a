"""Chat rendering: exact round trips of turns and of the text under the loss mask. All turns are made up for the test."""

from __future__ import annotations

import hashlib

from pricewise.llm.chat_format import END, TEXT, TURN, chat_digests, escape, format_chats, parse, render, unescape

ODD = ["", " ", "\n", "\\", "<\\|turn|>", TURN, f"a{END}{TEXT}", "</s>[INST] ok [/INST]", "<\\\\s>", "<<SYS>>x<</SYS>>", "é\U0001f600 \x00", "  a  ", "<", "[", "<|<|"]


def test_escaping_is_reversible():
    for text in [*ODD, *(a + b for a in ODD for b in ODD)]:
        safe = escape(text)
        assert unescape(safe) == text and not any(m in safe for m in (TURN, TEXT, END, "</s>", "[INST]", "[/INST]"))
    turns = [(role, text) for role in ("user", "", "assistant", TURN) for text in ODD]
    assert parse(render(turns)[0]) == turns


def test_digests_of_odd_conversations(spark):
    rows = [(i, t, ["user", "assistant", None][(i + t) % 3], text, "x") for i in range(4) for t, text in enumerate([*ODD, None, "word " * 4000])]
    rows += [(9, None, "assistant", "b", "x"), (9, 1, "assistant", "a", "x"), (9, 1, "assistant", "a", "x"), (10, 0, None, None, None)]
    docs = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, ids string").repartition(5)
    found = {r.conv_id: r for r in chat_digests(docs).collect()}
    assert len(found) == 6
    for conv, row in found.items():
        own = sorted(((-1 if r[1] is None else r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for _, r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert format_chats(docs.limit(0)).collect() == []
