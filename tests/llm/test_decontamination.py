"""Tests for detecting benchmark contamination by verbatim and template matching. All questions are synthetic."""

from __future__ import annotations

import random
from itertools import product

from claimloom.llm.decontamination import drop_contaminated, find_contamination
from claimloom.sources.literals import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted

QUESTION_TEMPLATE = "{0} walks {1} {2} to meet {3}, and then rides {4} {2} back home. How far does {0} travel on that trip?"
ITEM = QUESTION_TEMPLATE.format("Ann", "3", "miles", "Bob", "12")
SHORT_ITEM = "which planet of ours has the largest known volcano"
APPLES_TEMPLATE = (
    "{} has {} apples in the basket that stands beside the door of {} "
    "and then walks to town and buys {} more at the market"
)


def make_benchmark_df(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "item_id long, text string")


def test_detects_substituted_values_only_when_slots_are_consistent(spark):
    verbatim = (True, False, [1, 5])
    substituted = (True, True, [1, 5])
    clean = (False, False, [])
    cases = {
        f"{generate_text(1, 30)} {ITEM} {generate_text(2, 30)}": verbatim,
        ITEM.upper().replace(" ", "\n ").replace(",", " —"): verbatim,
        ITEM.upper(): verbatim,
        ITEM.title(): verbatim,
        QUESTION_TEMPLATE.format(
            "Émile", "1,250.5", "km", "Mary Jane", "twenty-five"
        ): substituted,
        QUESTION_TEMPLATE.format("Tom", "7", "km", "Eve", "9").replace(
            " km", "km"
        ): substituted,
        QUESTION_TEMPLATE.format("Tom", "7", "km", "Eve", "9").replace(
            "does Tom", "does Eve"
        ): clean,
        QUESTION_TEMPLATE.format("Tom", "7", "km", "Eve", "9").replace(
            "does Tom", "does Zoe"
        ): clean,
        QUESTION_TEMPLATE.format("Tom", "Eve", "7", "km", "Zoe"): clean,
        " ".join(ITEM.split()[:12]): clean,
        f"Say: {SHORT_ITEM}?": (True, False, [2]),
        "it is too short": clean,
        "9, 8, 7, 6, 5, 4, 3, 2, 1, 0, 11, 12, 13": clean,
    }
    items = [
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, "it is too short"),
        (4, ", ".join(map(str, range(13)))),
        (5, ITEM),
    ]
    result_df = find_contamination(
        make_documents_df(spark, list(enumerate(cases))),
        make_benchmark_df(spark, items),
    )
    assert [row[1:] for row in collect_sorted(result_df.drop("n_windows"))] == list(
        cases.values()
    )


def test_items_sharing_a_template_match_by_their_own_slot_equality_pattern(spark):
    items = [
        (1, APPLES_TEMPLATE.format("Ann", 3, "Bob", 3)),
        (2, APPLES_TEMPLATE.format("Ann", 3, "Bob", 5)),
    ]
    texts = [
        APPLES_TEMPLATE.format("Tom", 4, "Eve", 9),
        APPLES_TEMPLATE.format("Tom", 4, "Eve", 4),
        APPLES_TEMPLATE.format("Tom", 4, "Tom", 9),
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    benchmark_df = make_benchmark_df(spark, items)
    assert collect_sorted(drop_contaminated(documents_df, benchmark_df), "doc_id") == [
        (2,)
    ]
    assert collect_sorted(
        find_contamination(documents_df, benchmark_df), "doc_id", "item_ids"
    ) == [(0, [2]), (1, [1]), (2, [])]


def test_shared_window_reports_all_items_and_counts_once(spark):
    phrase = generate_text("shared", 14)
    items = [
        (i, f"{generate_text(i, i % 5)} {phrase} {generate_text(-i, 5)}")
        for i in range(200)
    ]
    items += [(i, APPLES_TEMPLATE.format("Ann", i, "Bob", 1)) for i in range(200, 400)]
    documents_df = make_documents_df(
        spark, [(1, phrase), (1, phrase), (2, items[-1][1])]
    )
    actual = collect_sorted(
        find_contamination(documents_df, make_benchmark_df(spark, items)),
        "doc_id",
        "n_windows",
        "item_ids",
    )
    assert actual == [(1, 2, list(range(200)))] * 2 + [(2, 14, list(range(200, 400)))]


def test_template_detection_matches_brute_force(spark):
    rng = random.Random(4)
    clauses = [generate_text(("clause", i), 6).split() for i in range(2)]

    def generate_question() -> list[str]:
        return [
            word
            for _ in range(rng.randint(2, 5))
            for word in (*rng.choice(clauses), rng.choice("123"))
        ]

    def is_consistent(pairs: list[tuple[str, str]]) -> bool:
        same_template = all(
            left == right or (left + right).isdigit() for left, right in pairs
        )
        return same_template and all(
            len(set(side)) == len(set(pairs)) for side in zip(*pairs, strict=True)
        )

    def find_match_starts(words: list[str], item: list[str]) -> set[int]:
        verbatim_starts, windows_by_offset = set(), {}
        for doc_start, item_start in product(
            range(len(words) - 12), range(len(item) - 12)
        ):
            if is_consistent(
                pairs := list(
                    zip(
                        words[doc_start : doc_start + 13],
                        item[item_start:],
                        strict=False,
                    )
                )
            ):
                windows_by_offset.setdefault(doc_start - item_start, {})[
                    doc_start
                ] = pairs
            if all(left == right for left, right in pairs):
                verbatim_starts.add(doc_start)
        return verbatim_starts.union(
            *(
                windows
                for windows in windows_by_offset.values()
                if is_consistent(sum(windows.values(), []))
            )
        )

    items = [generate_question() for _ in range(30)]
    texts = [generate_question() for _ in range(40)]
    matches = [[find_match_starts(words, item) for item in items] for words in texts]
    expected = [
        (
            doc_id,
            len(set().union(*doc_matches)),
            [item_id for item_id, starts in enumerate(doc_matches) if starts],
        )
        for doc_id, doc_matches in enumerate(matches)
    ]
    documents_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    result_df = find_contamination(
        documents_df, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )
    assert collect_sorted(result_df, "doc_id", "n_windows", "item_ids") == expected


def test_slot_heavy_item_requires_full_template_match(spark):
    price_template = (
        "{0} buys {1} {2} at {3} {4} and {5} {2} at {6} {4}. What does {0} pay?"
    )
    items = [
        (1, price_template.format("Tom", 3, "kg", 5, "dollars", 2, 7)),
        (2, "Ann adds 3 kg to 5 kg and 7 kg"),
    ]
    items += [(3, "2 kg, 4 kg, 6 kg and 8 kg together")]
    contaminated_text = price_template.format("Mary Jane", 4, "lb", 6, "euros", 8, 9)
    cases = {
        items[0][1]: (False, 5, [1]),
        f"{generate_text(1, 20)} {contaminated_text} {generate_text(2, 20)}": (
            True,
            5,
            [1],
        ),
        contaminated_text.replace("does Mary Jane", "does Eve"): (False, 0, []),
        contaminated_text.replace("pay", "eat"): (False, 0, []),
        contaminated_text.replace("buys", "sells"): (False, 0, []),
        "Bob adds 1 oz to 2 oz and 9 oz": (True, 1, [2]),
        items[2][1]: (False, 1, [3]),
        "1 oz, 3 oz, 5 oz and 7 oz together": (False, 0, []),
    }
    result_df = find_contamination(
        make_documents_df(spark, list(enumerate(cases))),
        make_benchmark_df(spark, items * 2),
    )
    assert [row[2:] for row in collect_sorted(result_df)] == list(cases.values())


def test_verbatim_detection_matches_brute_force(spark):
    rng = random.Random(9)
    items = [generate_text(("item", i), 30).split() for i in range(50)]
    rows = []
    for i in range(300):
        start = rng.randrange(20)
        passage = " ".join(rng.choice(items)[start : start + rng.randint(8, 18)])
        rows.append(
            (
                i,
                f"{generate_text(i, rng.randrange(3))} {passage} {generate_text(-i, rng.randrange(3))}",
            )
        )

    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[start : start + 13]) for start in range(len(words) - 12)]

    benchmark_ngrams = {ngram for item in items for ngram in extract_ngrams(item)}
    expected = [
        (
            doc_id,
            sum(ngram in benchmark_ngrams for ngram in extract_ngrams(text.split())),
        )
        for doc_id, text in rows
    ]
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    assert (
        collect_sorted(
            find_contamination(make_documents_df(spark, rows), benchmark_df),
            "doc_id",
            "n_windows",
        )
        == expected
    )


def test_drops_only_contaminated_rows_from_edge_case_input(spark):
    words = ITEM.split()
    clean_rows = [
        *make_edge_case_rows(),
        (30, " ".join(words[:11])),
        (31, " ".join(words[11:])),
    ]
    contaminated_rows = [
        (None, ITEM),
        (8, ITEM),
        (8, ITEM),
        (32, f"{generate_text('long', 90_000)} {ITEM}"),
    ]
    documents_df = make_documents_df(spark, clean_rows + contaminated_rows).coalesce(1)
    clean_df = drop_contaminated(
        documents_df,
        make_benchmark_df(spark, [(None, ITEM), (None, ITEM), (1, None), (2, "")]),
    )
    assert clean_df.columns == documents_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, ITEM)])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted(result_df) == [(1, False, False, 0, [])]
