"""Test the cuckoo filter and exact deduplication against set- and dict-based references."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import substring

from lapsewatch.llm import queries
from lapsewatch.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter, FilterOverflowError
from lapsewatch.llm.exact_copies import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from lapsewatch.operators.reshape import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, Rows, documents
from tests.support import collect_sorted_tuples

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"
VARIANTS: Rows = [
    (1, "a b c"),
    (2, "abc"),
    (3, "a\tb\r\nc"),
    (4, " abc\x0b\x0c"),
    (5, "ABC"),
    (6, "a bc"),
    (7, "é é"),
    (8, "éé  "),
    (None, "éé  "),
    (9, "other"),
    (9, "text"),
]


def content(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def reference_duplicate_groups(rows: Rows) -> list[tuple]:
    groups, results = defaultdict(list), []
    for doc_id, text in rows:
        groups[content(text)].append((-len(text or ""), doc_id is None, doc_id))
    for members in groups.values():
        canonical = min(members)
        results += [
            (member[2], canonical[2], len(members), member == canonical)
            for member in members
        ]
    return sorted(results, key=str)


def collect_dedup_results(groups_df) -> list[tuple]:
    return sorted(collect_sorted_tuples(groups_df, *DEDUP_COLUMNS), key=str)


def keys(start: int, stop: int) -> np.ndarray:
    return np.arange(start, stop, dtype=np.uint64)


@settings(deadline=None, max_examples=100)
@given(st.lists(st.sets(st.integers(0, 400), max_size=150), max_size=8))
def test_filter_has_no_false_negatives_after_inserts_and_deletes(key_batches):
    cuckoo = CuckooFilter.of(keys(0, 0), 128)
    live_keys = set()
    for batch in key_batches:
        cuckoo.delete(np.fromiter(batch & live_keys, np.uint64))
        cuckoo.insert(np.fromiter(batch - live_keys, np.uint64))
        live_keys ^= batch
        assert (
            len(cuckoo) == len(live_keys)
            and cuckoo.contains(np.fromiter(live_keys, np.uint64)).all()
        )


def test_filter_load_factor_false_positive_rate_and_overflow():
    cuckoo = CuckooFilter.of(keys(0, 62_000))
    assert cuckoo.slots.size == 1 << 16 and cuckoo.contains(keys(0, 62_000)).all()
    assert (
        0
        < cuckoo.contains(keys(100_000, 1_100_000)).mean()
        < 2 * SLOTS_PER_BUCKET / 50_000
    )
    cuckoo.delete(keys(0, 61_000))
    assert len(cuckoo) == 1_000 and cuckoo.contains(keys(61_000, 62_000)).all()
    with pytest.raises(KeyError):
        cuckoo.delete(keys(0, 1))
    with pytest.raises(FilterOverflowError):
        cuckoo.insert(keys(100_000, 164_500))


def test_query_matches_reference(tiny, sample_rows):
    groups_df = queries.exact_copy_groups(tiny.spark, tiny.folder)
    assert collect_dedup_results(groups_df) == reference_duplicate_groups(sample_rows)
    digests = [
        (n, hashlib.sha256(content(text).encode()).hexdigest())
        for n, text in sample_rows
    ]
    assert collect_sorted_tuples(groups_df, "doc_id", "text_sha256") == sorted(digests)
    assert not groups_df.filter("NOT kept").isEmpty()


def test_handles_edge_cases_and_skewed_group(spark, as_on_a_cluster):
    rows = [
        *EDGE_CASE_ROWS,
        *VARIANTS,
        *[(n, "hot" + " " * (n % 3)) for n in range(100, 3_000)],
    ]
    docs_df = documents(spark, rows)
    assert collect_dedup_results(
        find_exact_duplicates(docs_df)
    ) == reference_duplicate_groups(rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df.filter("doc_id > 0"), "doc_id") == [
        (n,) for n in (3, 5, 6, 8, 9, 101)
    ]
    assert deduped_df.filter("doc_id IS NULL").count() == 3


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [*VARIANTS, *[(n, f"text {n % 700}") for n in range(100, 1_000)]]
    index = DigestIndex.empty(spark, lambda text: substring(sha256(text), 1, 1))
    assert collect_dedup_results(
        index.insert(documents(spark, rows)).groups()
    ) == reference_duplicate_groups(rows)


def test_index_supports_resize_reload_and_delete(spark, tmp_path):
    first_batch = [(n, f"text {n % 4_000}") for n in range(5_000)]
    second_batch = [(n, f"text  {n - 3_000}") for n in range(5_000, 60_000)]
    initial_index = DigestIndex.empty(spark).insert(documents(spark, first_batch))
    resized_index = initial_index.insert(
        documents(spark, second_batch),
        keys_per_bucket=60_000 // (initial_index.buckets + 1),
    )
    assert resized_index.buckets > initial_index.buckets
    resized_index.save(str(tmp_path))

    deleted_ids = {n for n in range(70_000) if n % 3}
    ids_df = create_small_dataframe(
        spark, [(n,) for n in (*deleted_ids, None)], "doc_id bigint"
    )
    index = DigestIndex.load(spark, str(tmp_path)).delete(ids_df)
    remaining_rows = [
        row for row in first_batch + second_batch if row[0] not in deleted_ids
    ]
    assert collect_dedup_results(index.groups()) == reference_duplicate_groups(
        remaining_rows
    )

    texts = {content(text) for _, text in remaining_rows}
    slots = b"".join(row.slots for row in index.filters.collect())
    assert np.count_nonzero(np.frombuffer(slots, np.uint16)) == len(texts)
    lookup_rows = [(n, f"text\n{n}") for n in range(70_000)]
    expected = [(n,) for n, text in lookup_rows if content(text) in texts]
    assert collect_sorted_tuples(index.known(documents(spark, lookup_rows))) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
