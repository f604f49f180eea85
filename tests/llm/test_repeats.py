"""Test Burrows-Wheeler transforms, their merge and substring deduplication against brute-force references."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, read_sample_rows
from tripkit.llm import queries, repeats, tables
from tripkit.llm.bwt import build_shard, merge_transforms
from tripkit.llm.minimizers import find_minimizer_runs

STRINGS = st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=4)


def expected_removals(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            [{"start": run[0], "end": run[-1] + 1} for run in runs],
            retained,
        )
    return [results[doc_id] for doc_id, _ in rows if doc_id is not None]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 20_000)
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 9000,
        "é" * 300,
        "\0" * 250,
        long_text,
    ]
    texts += [
        long_text[5000:70_000] + "!" + long_text[:9000],
        passage + passage,
        passage[:50],
        passage[50:120],
    ]
    texts += [
        f"{generate_text(i, 9)} {passage[rng.randrange(90) :]} {generate_text(-i, 9)}"
        for i in range(10, 90)
    ]
    texts += [
        "".join(rng.choices(["xy" * 30, "xyz" * 20, "ü"], k=12)) for _ in range(20)
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    return [*rows, rows[11], (None, passage)]


def test_removals_match_brute_force_reference(spark):
    rows = make_edge_case_rows()
    assert_same_rows(
        repeats.remove_repeats(make_documents_df(spark, rows)),
        expected_removals(rows, 100),
    )


def test_salted_groups_take_multiple_rounds_and_match_reference(
    spark, without_broadcast, monkeypatch
):
    rounds, original = [], repeats._judged
    monkeypatch.setattr(
        repeats, "_judged", lambda *args: rounds.append(1) or original(*args)
    )
    monkeypatch.setattr(repeats, "GROUP_BYTES", 12_000)
    monkeypatch.setattr(repeats, "PIECE_WINDOWS", 300)
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 50)
    rows = make_edge_case_rows()
    assert_same_rows(
        repeats.remove_repeats(make_documents_df(spark, rows), 30),
        expected_removals(rows, 30),
    )
    assert len(rounds) > 1


def test_different_texts_with_same_id_are_separate_documents(spark):
    passage = generate_text(3, 40)
    actual = repeats.remove_repeats(
        make_documents_df(spark, [(1, f"<{passage}"), (1, f"{passage}>")])
    ).collect()
    assert sorted(len(row.kept) for row in actual) == [1, len(passage.encode()) + 1]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).count() == 0


def test_suffix_dedup_query_on_sample_documents(spark, data_root):
    expected = expected_removals(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(data_root)], 100
    )
    digests = [
        (i, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for i, size, spans, retained in expected
    ]
    assert_same_rows(queries.suffix_dedup(spark, str(data_root / "sf0.001")), digests)


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 40))
def test_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    suffixes, transforms = [], []
    for strings in shards:
        symbols = b"".join(
            bytes(byte + 1 for byte in string) + b"\0" for string in strings
        )
        shard = build_shard(strings)
        assert shard.starts.tolist() == sorted(
            range(len(symbols)), key=lambda start: symbols[start:]
        )
        suffixes += [
            symbols[start : symbols.index(0, start)].ljust(depth, b"\0")[:depth]
            for start in shard.starts
        ]
        transforms.append(shard.transform)
    merged = merge_transforms(transforms, depth)
    assert [suffixes[row] for row in merged.rows] == sorted(suffixes)
    assert merged.common.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=12, max_size=60).map(str.encode), min_size=1, max_size=5
    ),
    st.integers(1, 12),
)
def test_each_window_has_one_minimizer_shared_by_equal_windows(strings, width):
    minimizer_by_window, covered = {}, []
    for string_index, first, end, minimizer, n_positions in zip(
        *find_minimizer_runs(strings, 12, width)
    ):
        windows = [
            strings[string_index][start : start + 12] for start in range(first, end)
        ]
        assert all(
            minimizer_by_window.setdefault(window, minimizer) == minimizer
            for window in windows
        )
        assert n_positions > 1 or len(set(windows)) == len(windows)
        covered += [(string_index, start) for start in range(first, end)]
    assert covered == [
        (i, start)
        for i, string in enumerate(strings)
        for start in range(len(string) - 11)
    ]
