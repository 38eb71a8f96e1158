from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimhistory.llm import ExactDedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_original_rows,
    make_documents,
    make_documents_from_texts,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan


def compute_expected_groups(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    for doc_id, text, _ in rows:
        group = ids_by_text[text or ""]
        keep_id = choose(
            (member_id for member_id in group if member_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_edge_case_rows_by_full_text(spark, keep, choose):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    expected = list(compute_expected_groups(EDGE_CASE_ROWS, choose))
    assert bag(ExactDedup(keep).groups(docs)) == bag(expected)
    retained_rows = {
        row
        for row, (*_, is_retained) in zip(EDGE_CASE_ROWS, expected, strict=True)
        if is_retained
    }
    assert collect_original_rows(ExactDedup(keep).drop_copies(docs)) == Counter(
        retained_rows
    )


def test_texts_are_not_normalised(spark):
    texts = ["é", "é", "É", "é ", "é\x00", "x" * 100_000 + "a", "x" * 100_000 + "b"]
    assert (
        ExactDedup()
        .groups(make_documents_from_texts(spark, texts))
        .where("group_size > 1")
        .isEmpty()
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, either_join):
    rows = [(n, "same" if n % 3 else f"text {n % 40}", "web") for n in range(120)]
    rows += [(200, "a", "web"), (201, "b", "web"), (202, "of its own length", "web")]
    dedup = ExactDedup(content_hash=F.length)
    docs = make_documents(spark, rows)
    assert bag(dedup.groups(docs)) == bag(compute_expected_groups(rows, min))
    retained_ids = {
        doc_id
        for doc_id, *_, is_retained in compute_expected_groups(rows, min)
        if is_retained
    }
    assert bag(dedup.drop_copies(docs)) == bag(
        row for row in rows if row[0] in retained_ids
    )


def test_saturated_filter_and_hot_key_do_not_affect_results(spark, either_join):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 700}", "web") for n in range(1000)]
    dedup = ExactDedup(filter_words=1)
    docs = make_documents(spark, rows)
    assert bag(dedup.groups(docs)) == bag(compute_expected_groups(rows, min))
    assert dedup.drop_copies(docs).count() == len({text for _, text, _ in rows})


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(1, "same", source) for source in "abcdef"]
    baseline = ExactDedup().drop_copies(make_documents(spark, rows, 1)).collect()
    assert len(baseline) == 1
    assert (
        ExactDedup().drop_copies(make_documents(spark, rows[::-1], 4)).collect()
        == baseline
    )


def test_supports_custom_column_names_and_string_ids(spark):
    docs = make_documents_from_texts(spark, ["x", "x", "y"]).selectExpr(
        "'d' || doc_id AS url", "text AS `a b`"
    )
    actual = ExactDedup(id_column="url", text_column="a b").groups(docs)
    assert bag(actual) == bag(
        [("d0", "d0", 2, True), ("d1", "d0", 2, False), ("d2", "d2", 1, True)]
    )


def test_empty_input_returns_empty_result(spark):
    docs = make_documents(spark, [])
    assert (
        ExactDedup().groups(docs).isEmpty() and ExactDedup().drop_copies(docs).isEmpty()
    )


def test_plan_uses_partial_aggregation_and_no_python_udfs(spark):
    plan = get_physical_plan(
        ExactDedup().drop_copies(make_documents_from_texts(spark, ["x", "x"]))
    )
    assert "partial_min_by" in plan and "Python" not in plan and "InArrow" not in plan
