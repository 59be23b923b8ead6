from corpusflow.llm import transcripts

# All talk in this file is made up.
TALK = ["User: How are you?", "Assistant: Fine.", "And you?", "User: Well.", "Assistant: Good."]
STATES = ["user+", "assistant+", "assistant", "user+", "assistant+"]


def test_speakers_are_found_with_and_without_markers(spark):
    known = [("\n".join(TALK), STATES)] * 30 + [("\n".join(["### Human: Why?", "Because.", "### Human: Oh?", "Yes."]), ["user+", "assistant+"] * 2)] * 10
    model = transcripts.fit(spark.createDataFrame([*known, (None, None)], "text string, states array<string>"))
    rows = [(1, "\n".join(TALK)), (2, "Q: Is it far?\nNot at all.\nQ: Is it near?\nA: Yes."), (3, None), (4, " \n"), (5, "")]
    table = spark.createDataFrame(rows, "conv_id bigint, text string")
    found = {r["conv_id"]: r for r in transcripts.format_transcripts(table, model).collect()}
    assert found[1]["roles"] == ["user", "assistant", "user", "assistant"]
    assert found[1]["turns"] == ["How are you?", "Fine.\nAnd you?", "Well.", "Good."]
    assert found[2]["roles"] == ["user", "assistant", "user", "assistant"]
    assert found[2]["turns"][1] == "Not at all."
    assert found[1]["chat"].startswith("<|user|>\nHow are you?\n<|end|>\n<|assistant|>\nFine.")
    assert all(found[i]["roles"] == [] and found[i]["chat"] == "" for i in (3, 4, 5))


def test_a_model_without_examples_reads_markers(spark):
    model = transcripts.fit(spark.createDataFrame([], "text string, states array<string>"))
    assert [role for role, _ in transcripts.split_turns("System: Be kind.\nUser: Hi\nAI: Hello", model)] == ["system", "user", "assistant"]
