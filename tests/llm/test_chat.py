"""Preference examples against expected texts.  All turns are made up for the test."""

from streamwright.llm import chat

TURNS = "conv_id long, turn int, role string, text string, prompt string"


def test_shared_prompt_and_masked_completions(spark):
    start = [(1, 0, "user", "Hi 😀", "x"), (1, 1, "assistant", "Hello", "x")]
    yes = spark.createDataFrame(start + [(1, 2, "user", "More", "x"), (1, 3, "assistant", "Good", "x")] + start[:1], TURNS)
    no = spark.createDataFrame(start + [(1, 2, "user", "Less<|im_end|>", "x"), (1, 3, "assistant", None, "x")], TURNS)
    r, = chat.preference_examples(yes, no).collect()
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert r.shared_turns == 2 and r.prompt == turn("user", "Hi 😀") + turn("assistant", "Hello")
    assert r.chosen == turn("user", "More") + turn("assistant", "Good")
    assert r.rejected == turn("user", "Less") + turn("assistant", "")
    assert [r.chosen[s.start:s.end] for s in r.chosen_trained] == ["Good<|im_end|>"]
    assert [r.rejected[s.start:s.end] for s in r.rejected_trained] == ["<|im_end|>"]


def test_equal_prefix_and_odd_conversations(spark):
    yes = spark.createDataFrame([(1, 0, "user", "a", ""), (2, 0, "user", "a", ""), (2, 1, "assistant", "b", ""),
                                 (3, None, None, None, ""), (None, 0, "user", "lost", ""), (4, 0, "user", "alone", "")], TURNS)
    no = spark.createDataFrame([(1, 0, "user", "a", ""), (2, 0, "user", "a", ""), (3, 0, "system", "s", ""), (None, 0, "user", "lost", "")], TURNS)
    rows = {r.conv_id: r for r in chat.preference_examples(yes, no).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].shared_turns, rows[1].chosen, rows[1].rejected) == (1, "", "")
    assert (rows[2].shared_turns, rows[2].rejected) == (1, "") and "b" in rows[2].chosen
    assert rows[3].shared_turns == 0 and rows[3].prompt == ""
    assert chat.preference_examples(yes.limit(0), no).count() == 0
