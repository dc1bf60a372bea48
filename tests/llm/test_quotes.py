"""Quotation linking on small exchanges that are made up for the test."""

from __future__ import annotations

import random

from stridewise.llm.quotes import link_quotes, thread_starts

MESSAGES = [
    (1, "Shall we meet on Monday?\n\nBring the plans."),
    (2, "> Shall we meet on\n> monday?\n\nYes.\n\nAt ten?"),
    (3, ">> Shall we meet on Monday?\n> At ten?\n\nTen is fine."),
    (4, "Something else.\r\nIn two lines."),
    (5, " > something   else. In two\n> lines.\n\nIndeed."),
    (6, "> never said\n\nOdd quote."),
    (7, None), (8, ""), (9, "> Yes.\n> \n> Bring the plans.\nThanks."), (9, "> Yes.\n> \n> Bring the plans.\nThanks."),
]


def test_replies_and_conversations(spark):
    rows = {r.message_id: r for r in link_quotes(spark.createDataFrame(MESSAGES, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.reply_to) for i, r in rows.items()} == {
        1: (1, None), 2: (1, 1), 3: (1, 2), 4: (4, None), 5: (4, 4), 6: (6, None), 7: (7, None), 8: (8, None), 9: (1, 2)
    }
    assert rows[2].text == "Yes.\n\nAt ten?" and rows[9].text == "Thanks." and rows[7].text == ""
    assert rows[4].text == "Something else.\nIn two lines."


def test_short_replies_in_many_conversations(spark):
    """Made-up exchanges that use the same words: each reply stays in its own conversation."""
    talk = ["Are you there?", "> Are you there?\n\nYes.", "> Yes.\n\nGood."]
    messages = [(10 * c + i, text) for c in range(300) for i, text in enumerate(talk)]
    rows = link_quotes(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to) for r in rows} == {10 * c + i: (10 * c, 10 * c + i - 1 if i else None) for c in range(300) for i in range(3)}


def test_long_and_wide_threads(spark):
    """A chain of 300 replies, 200 replies to one message, and a random forest against a walk from reply to reply."""
    rnd = random.Random(5)
    up = {i: i - 1 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1201)} | {i: rnd.randrange(2000, i) for i in range(2005, 2300)}

    def first(i: int) -> int:
        while i in up:
            i = up[i]
        return i

    got = thread_starts(spark.createDataFrame(list(up.items()), "message_id long, reply_to long")).collect()
    assert sorted((r.message_id, r.start) for r in got) == sorted((i, first(i)) for i in up)


def test_no_messages(spark):
    assert link_quotes(spark.createDataFrame([], "message_id long, text string")).collect() == []
