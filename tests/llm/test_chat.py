"""Test chat perspective rotation against a reference renderer. All turns here are synthetic."""

import re
from itertools import batched, compress, groupby, takewhile

from tokenizers import Tokenizer

from seriesflow.llm import queries
from seriesflow.llm.chat import END, START, rotate_perspectives
from seriesflow.llm.vocabulary import Vocabulary
from tests.llm.corpus import SCHEMAS, WHITE_SPACE, tokenizer_file
from tests.support.tables import make_df


def render_expected_examples(turns, max_turns):
    normalized_turns = sorted(
        (
            conv_id,
            turn is not None,
            turn,
            (role or "").strip(WHITE_SPACE) or "unknown",
            text or "",
        )
        for conv_id, turn, role, text in turns
        if conv_id is not None
    )
    for conv_id, conv_turns in groupby(normalized_turns, lambda turn: turn[0]):
        messages = [turn[3:] for turn in conv_turns]
        system_prompt = tuple(takewhile(lambda msg: msg[0] == "system", messages))
        user_headers = {
            role: "user name=" + re.sub(r"[^\w.-]", "_", role) for role, _ in messages
        }
        for i, batch in enumerate(batched(messages, max_turns)):
            part = system_prompt[: i * max_turns] + batch
            for speaker in user_headers.keys() - {"system"}:
                headers = user_headers | {speaker: "assistant", "system": "system"}
                text = "".join(
                    f"{START}{headers[role]}\n{msg}{END}\n" for role, msg in part
                )
                yield conv_id, i, speaker, text, [
                    msg + END for role, msg in part if role == speaker
                ]


def assert_examples(result, turns, max_turns=512):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.CHAT_VOCABULARY))
    tokenizer.add_tokens([START, END])
    actual = []
    for row in result.collect():
        targets = [row.text[start:end] for start, end in row.loss_spans]
        assert tokenizer.decode(row.input_ids) == row.text
        assert tokenizer.decode(
            list(compress(row.input_ids, row.loss_mask))
        ) == "".join(targets)
        assert row.input_ids.count(tokenizer.token_to_id(END)) == row.n_turns
        actual.append((row.conv_id, row.part, row.participant, row.text, targets))
    assert sorted(actual) == sorted(render_expected_examples(turns, max_turns))


def test_builds_example_per_participant_with_loss_on_their_turns(spark, corpus):
    result = queries.chat_perspectives(spark, corpus.path)
    assert_examples(result, corpus.rows("FROM conversations"))


def test_splits_long_conversation_into_parts(spark, tight_limits):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ana", "Hi"), (1, 2, "Bo Li", "Yo")]
    turns += [(1, turn, f"p{turn % 5}", f"turn {turn}") for turn in range(3, 100)]
    vocabulary = Vocabulary(spark, queries.CHAT_VOCABULARY)
    result = rotate_perspectives(
        make_df(spark, turns, SCHEMAS["conversations"]), vocabulary, 3
    )
    assert_examples(result, turns, 3)
    assert result.filter("participant = 'Ana' AND part = 0").first().text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nYo<|im_end|>\n"
    )


def test_parts_repeat_system_prompt_and_reassemble_into_full_conversation(spark):
    speakers = ["system"] * 3 + ["Ana", "Bo", "Bo", "system", "system", "Cy"]
    turns = [
        (1, turn, speaker, f"turn {turn}") for turn, speaker in enumerate(speakers)
    ]
    turns_df = make_df(spark, turns, SCHEMAS["conversations"])
    vocabulary = Vocabulary(spark, queries.CHAT_VOCABULARY)
    parts = sorted(rotate_perspectives(turns_df, vocabulary, 2).collect())
    system_prompt = "".join(f"{START}system\nturn {turn}{END}\n" for turn in range(3))
    assert len(parts) == 15 and all(
        row.text.startswith(system_prompt) for row in parts if row.part
    )
    for full in rotate_perspectives(turns_df, vocabulary).collect():
        rows = [row for row in parts if row.participant == full.participant]
        assert "".join(row.text[row.repeated_chars :] for row in rows) == full.text
        for column in ("input_ids", "loss_mask"):
            assert [
                x for row in rows for x in row[column][row.repeated_tokens :]
            ] == full[column]
