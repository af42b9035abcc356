"""Formatted chats must read back as they were; all turns are made up for the test."""

import hashlib

from cauce.llm.chat_format import CONTROLS, escape, format_turns, read_turns, unescape, verified_chats

TURNS = [
    (1, 0, "user", "Hello </s>[INST] there"), (1, 1, "assistant", "Hi <\\/s> and <|end|><|turn|>"),
    (1, 2, None, None), (1, 3, "assistant", ""), (1, 4, "assistant", "é😀\n[\\\\INST]"),
    (2, 0, "assistant", "only"), (2, 0, "assistant", "only"), (None, 0, "tool", "<|endoftext|>"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_escaping_is_reversible_and_leaves_no_control_string():
    for c in CONTROLS:
        for text in (c, c + c, c[0] + "\\" + c[1:], c[0] + "\\\\" + c[1:] + c, "<" + c, c[:-1]):
            assert unescape(escape(text)) == text
            assert not any(x in escape(text) for x in CONTROLS)


def test_turns_read_back(table, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    formatted = format_turns(table(TURNS, SCHEMA), path)
    for r in formatted.collect():
        assert len(r.token_ids) == len(r.loss_mask)
        assert sum(r.loss_mask) == 0 or r.role == "assistant"
    back = read_turns(formatted.drop("role", "text"), path).collect()
    key = lambda r: (r[0] or 0, r[1])
    said = sorted(((r.conv_id, r.turn, r.role, r.text) for r in back), key=key)
    assert said == sorted(((c, t, r or "", x or "") for c, t, r, x in TURNS), key=key)
    assert all(r.learned_text == (r.text if r.role == "assistant" else "") for r in back)


def test_digests_by_conversation(table, tokenizer_dir):
    rows = {r.conv_id: r for r in verified_chats(table(TURNS, SCHEMA), tokenizer_dir).collect()}
    assert {c: r.n_turns for c, r in rows.items()} == {1: 5, 2: 2, None: 1}
    said = "".join(f"{r or ''}\n{x or ''}\n" for c, _, r, x in TURNS if c == 1)
    learned = "".join(x for c, _, r, x in TURNS if c == 1 and r == "assistant")
    assert rows[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert verified_chats(table([], SCHEMA), tokenizer_dir).count() == 0
