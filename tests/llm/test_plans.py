"""Compare the production jobs with SQL or Python reference implementations on the sample tables."""

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dimhistory.llm import plans, plans_sql
from tests.llm.support import (
    ascii_lower,
    compute_expected_components,
    plain_simhash,
    read_table_rows,
)
from tests.llm.test_mixing import assert_valid_plan
from tests.llm.test_secret_scan import compute_expected_pattern_matches
from tests.support import bag, run_sql

SQL_BY_PLAN = {
    plans.exact_duplicates: plans_sql.EXACT_DUPLICATES,
    plans.nearest_embeddings: plans_sql.NEAREST_EMBEDDINGS,
    plans.archived_pages: plans_sql.ARCHIVED_PAGES,
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_tables):
    return dict(read_table_rows(medium_tables, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, "é" * 50]
    vectors = [
        [-0.001, 0.5],
        None,
        [math.nan, 0.0],
        [0.1, None],
        [math.inf, 0.0],
        [1.0, 1.0],
        [1.0, 1.0],
    ]
    ids = range(0, 140, 20)
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "url": [None, *"abcdef"], "html": texts},
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
@pytest.mark.parametrize("job", SQL_BY_PLAN, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    actual = job(spark, data_dir)
    expected = run_sql(data_dir, SQL_BY_PLAN[job])
    assert actual.columns == expected.columns
    assert bag(actual) == bag(expected.fetchall())


def test_predicts_held_out_quality_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scores = {
        row.doc_id: row for row in plans.quality_scores(spark, medium_tables).collect()
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            scores[n].predicted
            for n, true_label in labels
            if true_label == label and scores[n].held_out
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        {"doc_id": n, "quality": true_label ^ scores[n].held_out}
        for n, true_label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    documents = pq.read_table(
        f"{medium_tables}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert set(plans.quality_scores(spark, str(tmp_path)).collect()) == set(
        scores.values()
    )


def test_source_mix_has_expected_targets(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text", "source")
    assert_valid_plan(rows, plans.source_mix(spark, medium_tables).collect())


def test_token_jobs_match_reference_tokenizer(
    spark, medium_tables, texts, library_tokenizer
):
    token_ids_by_doc = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert bag(plans.token_round_trip(spark, medium_tables)) == bag(expected)
    histogram = plans.token_length_histogram(spark, medium_tables).select(
        "n_tokens", "documents"
    )
    assert dict(histogram.collect()) == Counter(map(len, token_ids_by_doc.values()))


def test_license_report_includes_all_phrase_matches(spark, medium_tables, texts):
    def compute_expected_row(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        phrases = [
            (phrase.split(), label) for phrase, label in plans.LICENSE_PHRASES.items()
        ]
        matches = {
            start: label
            for phrase, label in phrases
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    report = plans.license_report(spark, medium_tables).collect()
    assert bag(row[:6] for row in report) == bag(
        compute_expected_row(*pair) for pair in texts.items()
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
    assert any(row.labels and not row.base_labels for row in report)


def test_near_duplicates_match_brute_force(spark, medium_tables, texts):
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    components = compute_expected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    ]
    assert bag(plans.near_duplicates(spark, medium_tables).drop("group_size")) == bag(
        expected
    )


def test_secret_report_includes_all_pattern_matches(spark, medium_tables, texts):
    for row in plans.secret_report(spark, medium_tables).collect():
        spans = compute_expected_pattern_matches(texts[row.doc_id])
        kind_counts = Counter(kind for kind, *_ in spans)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)
