"""Conversations from quoted messages. All messages are made up for the tests."""

from meteoflow.llm.quotations import conversations

SCHEMA = "message_id int, sent_at int, role string, text string, turn string"


def linked(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in conversations(table).collect()}


def test_nested_and_wrapped_quotes(spark):
    got = linked(spark, [
        (1, 10, "user", "Where is the\nkey?"),
        (2, 20, "assistant", "Under the mat.\n> where is  the key?"),
        (3, 30, "user", "> Under the mat.\n>> Where is the\n>> key?\n\nThanks!"),
        (4, 40, "user", "> Thanks!\n> > Under the mat.\nAnytime"),
        (5, 50, "user", "Unrelated > text"),
        (6, 60, "assistant", "> lost original\n>> Under the mat.\nStill there?"),
    ])
    assert got == {
        1: (1, 0, None, "Where is the\nkey?"), 2: (1, 1, 1, "Under the mat."), 3: (1, 2, 2, "Thanks!"), 4: (1, 3, 3, "Anytime"),
        5: (5, 0, None, "Unrelated > text"), 6: (1, 2, 2, "Still there?")}


def test_long_chain_and_many_replies(spark):
    chain = [(0, 0, "u", "text 0")] + [(i, i, "u", f"text {i}\n> text {i - 1}") for i in range(1, 40)]
    replies = [(100 + i, 100, "u", f"answer {i}\n> text 0") for i in range(200)]
    got = linked(spark, chain + replies)
    assert all(got[i][:2] == (0, i) for i in range(40))
    assert all(got[100 + i][:3] == (0, 1, 0) for i in range(200))


def test_equal_messages_in_many_conversations(spark):
    rows = []
    for c in range(0, 50, 10):
        rows += [
            (c, c, "u", f"Question {c}\n\nMore about {c}"), (c + 1, c + 1, "a", f"Thanks!\n> Question {c}\n> \n> More about {c}"),
            (c + 2, c + 2, "u", f"> Thanks!\n>> Question {c}\n>>\n>> More about {c}\nWelcome"),
            (c + 3, c + 3, "a", f"Bye\n> Welcome\n>> Thanks!")]
    got = linked(spark, rows)
    # The last replies quote the same two texts, so nothing tells them apart and the first writer is taken.
    assert {k: v[:3] for k, v in got.items()} == {
        c + k: (c, turn, None if parent is None else c + parent)
        for c in range(0, 50, 10) for k, turn, parent in [(0, 0, None), (1, 1, 0), (2, 2, 1)]} | {
        c + 3: (0, 3, 2) for c in range(0, 50, 10)}


def test_trimmed_and_interleaved_quotes(spark):
    got = linked(spark, [
        (1, 1, "u", "Hi,\n\nwhen does the\nship leave?\n\nWhat does it cost?\nIs there food?"),
        (2, 2, "a", "> When does the ship\n> leave?\nAt nine."),
        (3, 3, "a", "> What does it cost?\nTen.\n> Is there food?\nYes."),
        (4, 4, "u", "> Ten.\nToo much"),
        (5, 5, "a", "> Hi,\n> \n> this message was never stored in the archive\nI see")])
    assert {k: v[:3] for k, v in got.items()} == {1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 3), 5: (5, 0, None)}


def test_part_of_a_deeper_quote_tells_equal_messages_apart(spark):
    rows = []
    for c in range(0, 50, 10):
        rows += [(c, c, "u", f"Question {c}\n\nMore about {c}"), (c + 1, c + 1, "a", f"Thanks!\n> Question {c}\n> \n> More about {c}"),
                 (c + 2, c + 2, "u", f"Only a part\n> Thanks!\n>> More about {c}")]
    got = linked(spark, rows)
    assert all(got[c + 1][:3] == (c, 1, c) and got[c + 2][:3] == (c, 2, c + 1) for c in range(0, 50, 10))


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, 1, "u", None, ""), (1, 1, "u", "a", ""), (2, None, None, "", ""), (None, 3, "u", "b\n> a", "")], SCHEMA)
    got = sorted(((r.conversation_id, r.text) for r in conversations(table).collect()), key=str)
    assert got == [(1, ""), (2, ""), (None, "b")]
    assert conversations(table.limit(0)).count() == 0
