"""Test reply thread reconstruction from quotations. All messages are synthetic."""

import random
from collections import Counter

import pytest

from lapsewatch.llm.quotations import (
    SHORT_CONVERSATION_THRESHOLD,
    own_text,
    quotation_links,
    build_reply_threads,
    format_transcripts,
)
from lapsewatch.operators.reshape import create_small_dataframe
from tests.llm.corpora import generate_prose
from tests.support import evaluate_column_function, collect_sorted_tuples

QUESTION = "Which soil suits tomatoes best? Mine keep wilting in the clay."
LOAM = "Try loam with plenty of compost."
SAND = "Sand drains far better than that."
THANKS = "Thank you, that worked well."

parametrize_in_row_and_join_paths = pytest.mark.parametrize(
    "short", [SHORT_CONVERSATION_THRESHOLD, 1]
)


def make_messages(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.selectExpr("*", "0 AS message", "0 AS position", "0 AS level")


@pytest.fixture(scope="module")
def garden(spark):
    texts = [
        QUESTION,
        f"Kim wrote:\n> which SOIL suits\n> tomatoes best?\n\n{LOAM}",
        f">Mine keep wilting in the clay.\r\n{SAND}",
        f"> > {QUESTION}\n> {LOAM}\n{THANKS}",
        f"> Nobody here ever said this.\n>> {SAND}\nNot in winter.",
        "> Yes.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    return make_messages(spark, [*rows, (2, 9, "user", f"> {LOAM}\nWrong list.")])


def test_own_text_strips_quotations_and_attribution_lines(spark):
    cases = {
        "On Monday, Kim wrote:\n\n> a\n > > b\nfirst\n> c\n\nsecond\n": "first\n\nsecond",
        "Kim wrote:\nno quotation, as 2 > 1": "Kim wrote:\nno quotation, as 2 > 1",
        ">" * 50_000: "",
    }
    assert evaluate_column_function(spark, own_text, list(cases)) == list(
        cases.values()
    )


def test_links_each_quote_level_to_its_source_ignoring_case_and_wrapping(garden):
    links = collect_sorted_tuples(
        quotation_links(garden), "message.turn", "level", "original.turn"
    )
    assert links == [(1, 1, 0), (2, 1, 0), (3, 1, 1), (3, 2, 0), (4, 2, 2)]


def test_links_quoted_lines_without_a_complete_sentence(spark):
    lines = [
        "I filled two beds with new",
        "soil last spring. The clay one kept",
        "its water for",
    ]
    texts = ["\n".join([*lines, "a whole week."]), SAND, f"> {lines[1]}\n{THANKS}"]
    texts.append(f"> {lines[1]}\n> {lines[2]}\n{LOAM}")
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    links = quotation_links(make_messages(spark, rows))
    assert collect_sorted_tuples(links, "message.turn", "original.turn") == [
        (2, 0),
        (3, 0),
    ]


def test_links_quotation_to_message_with_highest_coverage(spark):
    footer = "This message is meant only for the members of the allotment society."
    conversations = [
        [f"{body}\n{footer}" for body in (LOAM, SAND, THANKS)]
        + [f"> {SAND}\n> {footer}\n{footer}"],
        [LOAM, LOAM, SAND, f"> {LOAM}", LOAM],
        [LOAM, SAND, f"{LOAM}\n{SAND}", *[LOAM, SAND] * 10, f"> {LOAM}\n> {SAND}"],
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    links = quotation_links(make_messages(spark, rows))
    actual = collect_sorted_tuples(
        links, "message.conv_id", "message.turn", "original.turn"
    )
    assert actual == [(0, 3, 1), (1, 3, 1), (2, 23, 2)]


def test_links_short_quotations_and_preserves_unmatched_code(spark):
    repl_code = "Like this:\n>>> total = first + second\n>>> print(total)\n5"
    fenced_code = "Run it:\n```\n> make all\n```"
    conversations = [
        [original, SAND, f"> {original}\nYes."]
        for original in ("Ship it?", "明天几点开会？", "👍")
    ]
    conversations += [
        [LOAM, SAND, repl_code],
        [LOAM, SAND, f">>> {LOAM}\nYes."],
        [fenced_code, SAND, f"> make all\n{fenced_code}"],
        [LOAM, SAND, ">>> From elsewhere.\n>> So is this.\nYes."],
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    last_messages = build_reply_threads(make_messages(spark, rows)).filter("turn = 2")
    assert collect_sorted_tuples(
        last_messages, "conv_id", "reply_to_turn", "linked", "text", "unlinked_chars"
    ) == [
        *[(n, 0, True, "Yes.", 0) for n in range(3)],
        (3, 1, False, repl_code, 0),
        (4, 0, True, "Yes.", 0),
        (5, 0, True, fenced_code, 0),
        (6, 1, False, "Yes.", 33),
    ]


@parametrize_in_row_and_join_paths
def test_links_match_brute_force_on_random_threads(spark, short):
    rng = random.Random(2)
    rows = []
    expected = Counter()
    lines = [
        letter * length
        for letter, length in zip("abcdefghijkl", [1, 2, 2, 3, 4, 4] * 2)
    ]
    for conv_id, num_turns in enumerate([1, 5, 12, 70]):
        unquoted_by_turn = []
        for turn in range(num_turns):
            lines_by_level = [rng.sample(lines, rng.randint(0, 4)) for _ in range(3)]
            text = "\n".join(
                f"{'> ' * n}{line}." for n in (2, 1, 0) for line in lines_by_level[n]
            )
            rows.append((conv_id, turn, "user", text))
            for level in (1, 2):
                coverage = [
                    sum(map(len, unquoted & set(lines_by_level[level])))
                    for unquoted in unquoted_by_turn
                ]
                for line in lines_by_level[level]:
                    if candidates := [
                        (coverage[n], n)
                        for n, unquoted in enumerate(unquoted_by_turn)
                        if line in unquoted
                    ]:
                        expected[conv_id, turn, level, max(candidates)[1]] += len(line)
            unquoted_by_turn.append(set(lines_by_level[0]))
    links = quotation_links(make_messages(spark, rows), short)
    actual = collect_sorted_tuples(
        links, "message.conv_id", "message.turn", "level", "original.turn", "chars"
    )
    assert actual == sorted((*link, chars) for link, chars in expected.items())


def test_duplicate_rows_do_not_affect_links(garden):
    assert collect_sorted_tuples(
        quotation_links(garden.union(garden))
    ) == collect_sorted_tuples(quotation_links(garden))


@parametrize_in_row_and_join_paths
def test_replies_are_ordered_under_their_parent(garden, short):
    threads = build_reply_threads(garden, short)
    assert collect_sorted_tuples(threads.drop("role", "unlinked_chars")) == [
        (1, 0, 0, 0, None, False, QUESTION),
        (1, 1, 1, 1, 0, True, LOAM),
        (1, 2, 3, 2, 1, True, THANKS),
        (1, 3, 2, 1, 0, True, SAND),
        (1, 4, 4, 2, 2, True, "Not in winter."),
        (1, 5, 5, 3, 4, False, ""),
        (2, 0, 9, 0, None, False, "Wrong list."),
    ]
    assert collect_sorted_tuples(
        threads.filter("unlinked_chars > 0"), "turn", "unlinked_chars"
    ) == [
        (4, len("> Nobody here ever said this.")),
        (5, len("> Yes.")),
        (9, len(f"> {LOAM}")),
    ]
    assert collect_sorted_tuples(format_transcripts(threads, messages_per_part=3))[
        1:
    ] == [
        (1, 1, f"<|user|>\n{SAND}\n<|user|>\nNot in winter."),
        (2, 0, "<|user|>\nWrong list."),
    ]


@parametrize_in_row_and_join_paths
def test_large_conversation_is_ordered_depth_first(spark, as_on_a_cluster, short):
    rng, num_turns = random.Random(1), 250
    parent = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)])
        for turn in range(1, num_turns)
    }
    quotes = {
        turn: f"> {generate_prose(parent_turn, 10)}\n"
        for turn, parent_turn in parent.items()
    }
    rows = [
        (7, turn, "user", quotes.get(turn, "") + generate_prose(turn, 10))
        for turn in range(num_turns)
    ]

    def traverse(turn: int, depth: int) -> list[tuple]:
        replies = [
            traverse(reply, depth + 1) for reply in parent if parent[reply] == turn
        ]
        return sum(replies, [(turn, depth, parent.get(turn))])

    threads = build_reply_threads(make_messages(spark, rows), short)
    actual = collect_sorted_tuples(
        threads, "position", "turn", "depth", "reply_to_turn"
    )
    assert actual == [(position, *node) for position, node in enumerate(traverse(0, 0))]


@parametrize_in_row_and_join_paths
def test_handles_nulls_ties_duplicates_and_long_texts(spark, short):
    long_text = generate_prose(1, 20_000)
    quoted_text = "> " + long_text.replace("\n", "\n> ")
    rows = [(None, None, None, None)] * 2 + [
        (None, 1, "a", long_text),
        (None, 3, "a", quoted_text),
    ]
    rows += [(None, 2, "a", "one"), (None, 2, "a", "one"), (None, 2, "b", "")]
    threads = build_reply_threads(make_messages(spark, rows), short)
    assert collect_sorted_tuples(
        threads, "position", "turn", "reply_to_turn", "linked"
    ) == [
        (0, None, None, False),
        (1, 1, None, False),
        (2, 2, 1, False),
        (3, 2, 2, False),
        (4, 3, 1, True),
    ]
    assert sorted(row.text for row in threads.collect()) == sorted(
        ["", "", "", "one", long_text]
    )


def test_empty_input_returns_no_rows(spark):
    assert build_reply_threads(make_messages(spark, [])).isEmpty()
