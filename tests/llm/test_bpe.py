import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimhistory.llm import BpeTokenizer
from dimhistory.llm.merge_table import NO_TOKEN
from dimhistory.llm.texts import get_bytes_and_offsets
from dimhistory.llm.vocabulary import Vocabulary
from dimhistory.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan

TEXT_FRAGMENTS = [
    *"abst' \n\t1.é\x85\xa0\x1c",
    "'re",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "漢",
    "🙂",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return Vocabulary.from_file(vocabulary_path)


def encode_with_reference_tokenizer(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encode_matches_reference_and_round_trips(vocabulary, library_tokenizer, texts):
    ids = vocabulary.encode(to_string_array("ignored", *texts)[1:])
    assert ids.to_pylist() == encode_with_reference_tokenizer(library_tokenizer, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encode_matches_reference_across_unicode_planes(vocabulary, library_tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x40000, 11),
    ]
    texts = [
        f"a{chr(code_point)}b 1{chr(code_point)}0 {chr(code_point)}'s"
        for code_point in code_points
    ]
    assert vocabulary.encode(
        to_string_array(*texts)
    ).to_pylist() == encode_with_reference_tokenizer(library_tokenizer, texts)


def test_encode_matches_reference_for_long_words(vocabulary, library_tokenizer):
    letters = "".join(random.Random(1).choices("etaoinsh", k=20_000))
    texts = [
        letters,
        "a" * 50_001,
        "=" * 999,
        " " * 300 + "x",
        "漢字" * 500,
        "0" * 97,
        "ab" * 48,
    ]
    assert vocabulary.encode(
        to_string_array(*texts)
    ).to_pylist() == encode_with_reference_tokenizer(library_tokenizer, texts)


def test_verification_flags_exactly_the_words_mistokenized_by_longest_match(
    vocabulary, library_tokenizer
):
    words = sorted({f" {word.strip('.')}" for word in generate_text(1, 5000).split()})
    content, offsets = get_bytes_and_offsets(to_string_array(*words))
    proposal = vocabulary.merges.propose(content, offsets)
    proposed_ids = [
        word_ids[word_ids != NO_TOKEN].tolist()
        for word_ids in np.split(proposal, offsets[1:-1])
    ]
    mismatches = [
        n
        for n, ids in enumerate(
            encode_with_reference_tokenizer(library_tokenizer, words)
        )
        if ids != proposed_ids[n]
    ]
    assert vocabulary.merges.failing_words(proposal, offsets).tolist() == mismatches
    assert 0 < len(mismatches) < len(words)


@pytest.mark.parametrize("seed", range(12))
def test_encode_handles_merges_with_unreachable_and_duplicate_tokens(
    vocabulary_path, seed
):
    rng = random.Random(seed)
    config = json.loads(vocabulary_path.read_text())
    ids = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], {}
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if len(left + right) <= 5:
            merges[left, right] = ids.setdefault(left + right, len(ids))
            tokens.append(left + right)
    merge_order = rng.sample(list(merges), len(merges)) if seed % 2 else list(merges)
    config["model"] |= {"vocab": ids, "merges": merge_order}
    config["added_tokens"] = []
    texts = [
        "".join(rng.choices("ab", k=rng.choice([2, 3, 5, 9, 120]))) for _ in range(400)
    ]
    expected = encode_with_reference_tokenizer(
        Tokenizer.from_str(json.dumps(config)), texts
    )
    assert Vocabulary(config).encode(to_string_array(*texts)).to_pylist() == expected


def test_decode_matches_reference_for_random_ids(vocabulary, library_tokenizer):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(900)
    ]
    expected = library_tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert (
        vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_rejects_unsupported_tokenizer_configs(vocabulary_path):
    config = json.loads(vocabulary_path.read_text())
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(config | {"normalizer": {"type": "NFC"}})
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(config | {"pre_tokenizer": {"type": "Whitespace"}})


def test_edge_case_rows_round_trip(spark, vocabulary_path, library_tokenizer):
    tokenizer = BpeTokenizer(spark, vocabulary_path)
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    ids = map(tuple, encode_with_reference_tokenizer(library_tokenizer, texts))
    expected = list(zip([row[0] for row in EDGE_CASE_ROWS], ids, texts, strict=True))
    actual = tokenizer.round_trip(docs_df).collect()
    assert bag((row.doc_id, tuple(row.token_ids), row.text) for row in actual) == bag(
        expected
    )
    assert bag(tokenizer.decode(tokenizer.encode(docs_df))) == bag(
        row[::2] for row in expected
    )
    assert bag(tokenizer.count(docs_df)) == bag(
        (row[0], len(row[1])) for row in expected
    )
    assert tokenizer.round_trip(make_documents(spark, [])).isEmpty()

    token_ids_df = create_small_dataframe(
        spark, [(1, None), (2, [None, -1, 64])], "doc_id long, token_ids array<int>"
    )
    assert bag(tokenizer.decode(token_ids_df)) == bag([(1, ""), (2, "a")])
    assert "Exchange" not in get_physical_plan(tokenizer.decode(token_ids_df))

    # The text is deliberately malformed UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert tokenizer.round_trip(malformed_df).first().text == "a�b"
