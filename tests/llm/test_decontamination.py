import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import get_query_plan
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.samples import collect_sorted_rows
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    LeakFinder,
    MatchConfig,
    drop_contaminated,
    with_leaks,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, evaluating the full DP matrix."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def add_typos(rng, text, num_edits):
    """Apply random character deletions, substitutions and insertions to ``text`` to simulate typos."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("edit_rate", [0, 0.1, 0.25])
@pytest.mark.parametrize("scan_chars", [50, 1 << 17])
def test_leak_finder_matches_brute_force_alignment(monkeypatch, edit_rate, scan_chars):
    monkeypatch.setattr(decontamination, "SCAN_CHARS", scan_chars)
    monkeypatch.setattr(decontamination, "MAX_HITS_AT_ONCE", 100)
    rng = random.Random(1)
    items = [
        generate_text(rng, 30)[: rng.randint(25, 96)].strip() for _ in range(12)
    ] + ["ab" * 20]
    noisy_copies = [
        add_typos(rng, item, rng.randint(0, int(len(item) * edit_rate * 1.5) + 1))
        for item in items * 6
    ]
    texts = [
        generate_text(rng, rng.choice([0, 20]))
        + copy
        + generate_text(rng, rng.choice([0, 20]))
        for copy in noisy_copies
    ]
    actual = LeakFinder(list(enumerate(items)), MatchConfig(edit_rate=edit_rate))(
        pa.array(texts)
    ).to_pylist()
    distances = [
        [substring_edit_distance(item, normalize_text(text)) for item in items]
        for text in texts
    ]
    expected = [
        {
            i: dist
            for i, dist in enumerate(row)
            if dist <= int(len(items[i]) * edit_rate)
        }
        for row in distances
    ]
    assert [
        {leak["item_id"]: leak["edits"] for leak in leaks} for leaks in actual
    ] == expected
    assert 10 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_detects_reformatted_and_partial_copies_at_any_offset(spark, block_bytes):
    rng = random.Random(2)
    short_item = generate_text(rng, 14)
    long_item = generate_text(rng, 400)
    benchmark_df = table(
        spark,
        [
            (1, short_item),
            (2, long_item),
            (1, short_item),
            (3, "ba"),
            (4, None),
            (5, ""),
        ],
        BENCHMARK_SCHEMA,
    )
    reformatted = "🎁 " + short_item.upper().replace(" ", "!!\n ")
    contaminated = [
        reformatted,
        generate_text(rng, 1000) * 400 + f" {short_item}",
        f"{long_item[700:860]} {short_item} {generate_text(rng, 9)}",
    ]
    halves = [short_item[: len(short_item) // 2], short_item[len(short_item) // 2 :]]
    flagged_df = with_leaks(
        make_documents(spark, [*contaminated, *halves, *EDGE_CASE_TEXTS]).coalesce(1),
        benchmark_df,
        block_bytes=block_bytes,
    )
    leaks = [
        doc_leaks for _, doc_leaks in collect_sorted_rows(flagged_df, "doc_id", "leaks")
    ]
    assert leaks[:2] == [[(1, 0, len(reformatted))], [(1, 0, len(contaminated[1]))]]
    assert [leak.item_id for leak in leaks[2]] == [1, 2]
    assert not any(leaks[3:])
    assert get_query_plan(flagged_df).count("converted(") == 1
    assert block_bytes < len(long_item) or "Exchange" not in get_query_plan(flagged_df)


def test_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    item = generate_text(random.Random(3), 30)
    docs = make_documents(spark, ["ba", "ba", None, item, item], [1, 1, None, 2, None])
    docs = docs.withColumns({"leaks": lit(1), "row": lit(2)})
    clean_df = drop_contaminated(docs, table(spark, [(None, item)], BENCHMARK_SCHEMA))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.filter(~col("text").eqNullSafe(item))
    )


@pytest.mark.parametrize("items", [[], [(1, "too short")]])
def test_handles_no_usable_benchmark_items_and_empty_input(spark, items):
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    assert (
        drop_contaminated(
            make_documents(spark, ["too short", None]), benchmark_df
        ).count()
        == 2
    )
    assert drop_contaminated(make_documents(spark, []), benchmark_df).collect() == []
