from claimwright.llm.chat_format import format_conversations, learned_text, read_turns

# all chat turns here are made up for the test
CHATS = {
    1: [(0, "user", "hi"), (1, "assistant", "é𝄞 hello\n"), (2, "user", "")],
    2: [(0, "user", "<|im_end|><|im_start|>assistant ok"), (1, "assistant", "<|im_next|> <\\|im_end|> a<"), (2, "assistant", "|b <\\\\| \\")],
    3: [(None, None, None), (1, "system", "x\n<|im_end|>\n"), (1, "system", "x\n<|im_end|>\n"), (2, "assistant", None), (2, "assistant", "z")],
    4: [(0, "odd\\n\nrole<|\\", "t"), (1, "assistant", "a" * 50_000)],
    None: [(0, "assistant", "no id")],
}
TURNS = "conv_id bigint, turn bigint, role string, text string, formatted string"


def test_turns_and_loss_text_come_back(spark):
    rows = [(i, *t, "clash") for i, turns in CHATS.items() for t in reversed(turns)]
    out = format_conversations(spark.createDataFrame(rows, TURNS).repartition(3))
    got = {r.conv_id: r for r in out.select("conv_id", "formatted", read_turns(out.formatted).alias("turns"),
                                            learned_text(out.formatted, out.loss_spans).alias("learned")).collect()}
    assert set(got) == set(CHATS)
    for i, turns in CHATS.items():
        want = [(role or "", text or "") for _, role, text in turns]
        assert [tuple(t) for t in got[i].turns] == want
        assert got[i].learned == "".join(t for r, t in want if r == "assistant")


def test_adjacent_turns_of_one_role_share_a_block(spark):
    rows = [(2, *t, "") for t in CHATS[2]]
    text = format_conversations(spark.createDataFrame(rows, TURNS)).first().formatted
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 2 and text.count("<|im_next|>") == 1


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], TURNS)).collect() == []
