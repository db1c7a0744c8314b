"""Conversations from quoted passages."""

from __future__ import annotations

from skyledger.llm.quotes import build_conversations


def test_common_answers_lead_to_their_own_conversation(spark):
    # The messages are made up for this test.
    rows = [
        ("a1", 1, "Shall I book the train?"),
        ("b1", 1, "Shall I send the report?"),
        ("a2", 2, "> Shall I book the train?\nYes please"),
        ("b2", 3, "> Shall I send the report?\nYes please"),
        ("a3", 4, "> > Shall I book the train?\n> Yes please\nBooked for nine."),
        ("b3", 4, "> > Shall I send the report?\n> Yes please\nSent it."),
        ("b4", 5, "> > Yes please\n> Sent it.\nThank you"),
        ("a4", 6, "> Booked for nine.\n> and an unknown line\nFine"),  # only a line is known
    ]
    found = build_conversations(spark.createDataFrame(rows, "message_id string, sent int, text string"))
    parents = {r["message_id"]: (r["conversation"], r["parent"], r["depth"]) for r in found.collect()}
    assert parents == {
        **{f"{c}1": (f"{c}1", None, 0) for c in "ab"},
        **{f"{c}{i}": (f"{c}1", f"{c}{i - 1}", i - 1) for c in "ab" for i in (2, 3, 4)},
    }
