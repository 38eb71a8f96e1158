from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dimhistory.llm import plans
from dimhistory.runtime import stored
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_original_rows,
    make_documents,
    compute_expected_components,
    plain_simhash,
    read_table_rows,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus(medium_tables, tmp_path):
    """Write the sample corpus plus near-duplicates that differ only in whitespace."""
    table = pq.read_table(f"{medium_tables}/documents.parquet")
    near_duplicates = [
        row
        | {"doc_id": 10**6 + row["doc_id"], "text": row["text"].replace(" ", "  ", 1)}
        for row in table[:30].to_pylist()
    ]
    combined_table = pa.concat_tables(
        [table, pa.Table.from_pylist(near_duplicates, table.schema)]
    )
    pq.write_table(combined_table, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{medium_tables}/labels.parquet"), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus, library_tokenizer):
    docs, id_counts_by_stage = plans.read(spark, corpus, "documents"), []
    texts = dict(read_table_rows(corpus, "documents", "doc_id", "text"))
    for stage in list(STAGES.values())[:-1]:
        result = stored(stage(spark, docs, corpus))
        assert result.dtypes == docs.dtypes and result.subtract(docs).isEmpty()
        docs = result
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage

    labels = read_table_rows(corpus, "labels", "doc_id", "quality")
    assert sum(filtered[doc_id] == label for doc_id, label in labels) > 0.98 * len(
        labels
    )
    assert exact_deduped == Counter(
        {texts[doc_id]: doc_id for doc_id in sorted(filtered)}.values()
    )
    components = compute_expected_components(
        {doc_id: plain_simhash(texts[doc_id]) for doc_id in exact_deduped}, 2
    )
    assert near_deduped == Counter(set(components.values()))
    assert (
        len(mixed) < len(near_deduped) < len(exact_deduped) < len(filtered) < len(texts)
    )
    assert 1 < max(mixed.values()) <= 3

    encoded = corpus_pipeline.run(spark, corpus).collect()
    assert Counter(row.doc_id for row in encoded) == mixed
    for row in encoded:
        assert (
            row.token_ids
            == library_tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_tables, name):
    result = STAGES[name](
        spark,
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)),
        small_tables,
    )
    if name == "bpe_encoding":
        assert Counter(row.doc_id for row in result.collect()) == Counter(
            row[0] for row in EDGE_CASE_ROWS
        )
    else:
        assert set() < set(collect_original_rows(stored(result))) <= set(EDGE_CASE_ROWS)
    assert stored(
        STAGES[name](spark, make_documents(spark, []), small_tables)
    ).isEmpty()
