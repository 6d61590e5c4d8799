"""Round-trip and example-based tests for chat formatting. All conversations here are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    sort_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import FORCE_SKEW_CONF, evaluate_expression, settings, values
from touchline.llm import chat
from touchline.llm.jobs import format_conversations
from touchline.llm.tables import settle
from touchline.llm.vocabularies import RANKS_FILE, get_vocabulary_path

BUDGET, HISTORY = 30, 8
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    fragments = [chat.OPEN, chat.SAY, chat.CLOSE, "</turn>", "<", "turn>"]
    fragments += ["\\", "\\\\", "$1", "😀", "\n", " a "]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        (1, -1, "system", "be brief"),
        (2, 0, "user", "hi"),
        (2, 1, "system", "not first"),
    ]
    rows += [
        (1 + n % 2, n, rng.choice(["user", "assistant"]), random_text())
        for n in range(2, 1500)
    ]
    rows += [(1, 700, "assistant", "long " * 100_000), (3, 0, "system", "alone")]
    rows += [
        (4, 0, "system", "too long " * BUDGET),
        (4, 1, "user", "a"),
        (4, 2, "assistant", "b"),
    ]
    rows += [
        (5, 1, None, "no role"),
        (5, None, "assistant", None),
        (5, 1, random_text(), "odd role"),
    ]
    return rows + [(None, 0, "assistant", "twice"), (None, 0, "assistant", "twice")]


@pytest.fixture(scope="module", params=[{}, FORCE_SKEW_CONF], ids=["ordinary", "hot"])
def windows(request, spark):
    turns_df = with_clashing_columns(
        create_corpus_df(spark, "conversations", make_edge_case_turns())
    )
    with settings(spark, request.param):
        return settle(chat.format_windows(turns_df, BUDGET, HISTORY), "windows")


def test_turns_and_loss_targets_round_trip_exactly_once(windows):
    actual = chat.conversation_digests(windows).select(DIGEST_COLUMNS).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force.compute_conversation_digests(make_edge_case_turns())
    )


def test_windows_respect_budget_and_repeat_system_turn_and_recent_history(windows):
    conversations = brute_force.conversations(make_edge_case_turns())
    n_with_history = 0
    for window in windows.withColumn("turns", chat.parse_turns("text")).collect():
        turns = conversations[window.conv_id]
        window_turns = list(map(tuple, window.turns))
        first_turn = window.first_turn
        n_new = len(window_turns) - window.n_repeated
        system_turns = turns[:1] if turns[0][0] == "system" and first_turn else []
        n_history = window.n_repeated - len(system_turns)
        assert (
            window_turns
            == system_turns + turns[first_turn - n_history : first_turn + n_new]
        )

        token_counts = [
            len((turn + chat.CLOSE).split())
            for turn in window.text.split(chat.CLOSE)[:-1]
        ]
        assert window.n_tokens == sum(token_counts)
        assert window.n_tokens <= BUDGET or (n_new, n_history) == (1, 0)
        assert sum(token_counts[len(system_turns) : window.n_repeated]) <= HISTORY
        n_with_history += n_history > 0
    assert n_with_history > 0.9 * windows.count()


def test_formats_example_conversation(spark):
    texts = ["s", "a b", "c", "d", "</turn>", "e\\"]
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns_df = create_corpus_df(
        spark, "conversations", zip([1] * 6, range(6), roles, texts)
    )
    first, second = values(
        chat.format_windows(turns_df, 5, 2), "first_turn", "text", "loss_spans"
    )
    system_turn = "<turn>system<say>s</turn>\n"
    history = "<turn>assistant<say>c</turn>\n<turn>user<say>d</turn>\n"
    assert first == (
        0,
        f"{system_turn}<turn>user<say>a b</turn>\n{history}",
        [(72, 73)],
    )
    new_turns = "<turn>assistant<say><\\/turn></turn>\n<turn>user<say>e\\\\</turn>\n"
    assert second == (4, system_turn + history + new_turns, [(99, 107)])


@pytest.mark.parametrize("section_budgets, n_windows", [(1, 18), (100, 15)])
def test_only_last_window_of_section_may_be_underfilled(
    spark, section_budgets, n_windows
):
    turns_df = create_corpus_df(
        spark, "conversations", [(1, n, "user", "a b") for n in range(30)]
    )
    windows_df = chat.format_windows(
        turns_df, budget=5, history=0, section_budgets=section_budgets
    )
    token_counts = [count for (count,) in values(windows_df, "n_tokens")]
    assert (len(token_counts), sum(token_counts)) == (n_windows, 60)


def test_handles_empty_input_and_rejects_oversized_history(spark):
    empty_df = create_corpus_df(spark, "conversations", [])
    assert chat.conversation_digests(chat.format_windows(empty_df)).collect() == []
    with pytest.raises(ValueError, match="history"):
        chat.format_windows(empty_df, budget=10, history=10)


def test_counts_tokens_with_bpe_vocabulary(spark):
    count_tokens = chat.make_bpe_counter(spark, get_vocabulary_path(RANKS_FILE))
    assert evaluate_expression(
        spark, count_tokens(col("x")), ["Hello world", "", "<|endoftext|>"]
    ) == [2, 0, 7]


def test_stored_conversations_match_brute_force(spark, data):
    digests_df = chat.conversation_digests(format_conversations(spark, data))
    expected = brute_force.compute_conversation_digests(
        read_stored_rows(data, "conversations")
    )
    assert values(digests_df, *DIGEST_COLUMNS) == sorted(expected)
