"""Dialogues rendered from each side, read back from the examples. The chat turns are made up for the tests."""

from __future__ import annotations

from tribo.llm.perspectives import CONTEXT, END, STRETCH, conversation_perspectives, rotate

COLUMNS = "conv_id long, turn long, role string, text string, speaker int"


def test_each_speaker_is_once_the_assistant(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi 😀"), (1, 2, "bob", "Yes?"), (1, 2, "bob", "Yes?"), (1, 3, "cy", "<|end|> me"), (1, 4, "ann", None)]
    rows = rotate(spark.createDataFrame([(*t, 1) for t in turns], COLUMNS)).collect()
    examples = {r.speaker: r for r in rows}
    assert set(examples) == {"ann", "bob", "cy"} and len(rows) == 3
    assert examples["ann"].text == (
        "<|system|>Be brief.<|end|><|assistant|>Hi 😀<|end|><|user bob|>Yes?<|end|><|user cy|>< |end|> me<|end|><|assistant|><|end|>"
    )
    learned = {name: [r.text[s.start : s.end] for s in r.learned] for name, r in examples.items()}
    assert learned == {"ann": ["Hi 😀" + END, END], "bob": ["Yes?" + END], "cy": ["< |end|> me" + END]}


def test_odd_rows_and_long_dialogues(spark):
    rows = [(None, 1, "a", "lost", 0), (2, None, None, "first", 0), (2, 1, "a", "second", 0), (3, 0, "system", "alone", 0)]
    rows += [(4, i, "ab"[i % 2], f"turn {i}", 0) for i in range(2 * STRETCH + 1)]
    found = rotate(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.conv_id, r.stretch, r.speaker) for r in found} == {
        (2, 0, "unknown"), (2, 0, "a"), (4, 0, "a"), (4, 0, "b"), (4, 1, "a"), (4, 1, "b"), (4, 2, "a"),
    }
    said = [r.text[s.start : s.end - len(END)] for r in found if r.conv_id == 4 for s in r.learned]
    assert sorted(said) == sorted(f"turn {i}" for i in range(2 * STRETCH + 1))
    assert rotate(spark.createDataFrame([], COLUMNS)).count() == 0


def test_later_stretches_know_the_instructions_and_the_turns_before(spark):
    rows = [(1, 0, "system", "Be brief.", 0)] + [(1, i, "ab"[i % 2], f"turn {i}", 0) for i in range(1, 2 * STRETCH + 1)]
    found = {(r.stretch, r.speaker): r for r in rotate(spark.createDataFrame(rows, COLUMNS)).collect()}
    for stretch in (1, 2):
        first = stretch * STRETCH
        text = found[stretch, "a"].text
        before = "".join(f"{'<|user b|>' if i % 2 else '<|assistant|>'}turn {i}{END}" for i in range(first - CONTEXT, first))
        assert text.startswith(f"<|system|>Be brief.{END}{before}<|assistant|>turn {first}{END}")
        span = found[stretch, "a"].learned[0]
        assert text[span.start : span.end] == f"turn {first}{END}"
    assert found[1, "b"].n_turns == STRETCH


def test_a_whole_dialogue_in_one_example(spark):
    rows = [(1, i, "ab"[i % 2], f"turn {i}", 0) for i in range(2 * STRETCH)]
    found = {r.speaker: r for r in rotate(spark.createDataFrame(rows, COLUMNS), stretch=None).collect()}
    assert set(found) == {"a", "b"} and all(r.n_turns == 2 * STRETCH and len(r.learned) == STRETCH for r in found.values())


def test_long_conversations_are_shown_whole(spark, tmp_path):
    rows = [(1, 0, "system", "Be brief.", 0)] + [(1, i, "ab"[i % 2], f"turn {i}", 0) for i in range(1, 2 * STRETCH)]
    spark.createDataFrame(rows, COLUMNS).drop("speaker").write.parquet(str(tmp_path / "conversations.parquet"))
    found = {r.speaker: r for r in conversation_perspectives(spark, str(tmp_path)).collect()}
    assert set(found) == {"a", "b"}
    for example in found.values():
        assert example.n_turns == 2 * STRETCH and all(f"turn {i}{END}" in example.text for i in range(1, 2 * STRETCH))
