import pytest

from dimhistory.llm import row_counts
from dimhistory.operators.skew import MAX_BROADCAST_ROWS_SETTING
from tests.support import bag, override_setting


@pytest.mark.parametrize(
    "broadcast_rows, most_pages",
    [(20_000, 4), (5_000, 4), (0, 4), (5_000, 1)],
    ids=["no digest", "rest broadcast", "rest shuffled", "digest full"],
)
def test_counts_match_reference_join(spark, monkeypatch, broadcast_rows, most_pages):
    # At this load factor, hundreds of keys have a tag collision with a key whose count differs.
    monkeypatch.setattr(row_counts, "_KEYS_PER_PAGE", 6_000)
    monkeypatch.setattr(row_counts, "_MOST_PAGES", most_pages)
    counts_df = spark.range(20_000).selectExpr(
        "id AS key", "if(id % 97 = 0, id, id % 4) AS copies"
    )
    input_df = spark.range(25_000).selectExpr("id % 20000 AS key", "id AS row")
    with override_setting(spark, MAX_BROADCAST_ROWS_SETTING, str(broadcast_rows)):
        actual = row_counts.with_positive_counts(input_df, counts_df, "copies")
    expected = input_df.join(counts_df, "key").where("copies > 0")
    assert actual.dtypes == expected.dtypes
    assert bag(actual) == bag(expected)
