"""Small edge-case corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from dimhistory.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id hash content row suspect word bits key size count copies place weight target keep_id kept"
    " group_size fingerprint component component_id tied strength score label good n_tokens"
    " token_ids secrets licenses n_words first digest payload block tree vector a.b __place"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic sentences from a seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sto", "vé", "ban", "ti", "or"]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "a", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(10))
        for _ in range(max(num_words // 10, 1))
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = generate_text(0, 400_000)

EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "web"),
    (2, generate_text(1, 60), "books"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\n", "web"),
    (6, generate_text(2, 40), None),
    (6, generate_text(2, 40), None),
    (None, generate_text(3, 50), "web"),
    (None, generate_text(1, 60), "web"),
    (None, None, None),
    (7, LONG_TEXT, "books"),
    (-8, "𝒳 \x00 naïve 漢字", "𝒳"),
    (2**62, generate_text(4, 30), "￿"),
]


def make_documents(spark, rows, num_partitions: int = 3):
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def make_documents_from_texts(spark, texts):
    return make_documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df):
    """Add a column for each conflicting name, plus a non-orderable map column."""
    extra_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_cols, F.create_map(F.lit("a"), F.lit(1)).alias("tags"))


def collect_original_rows(df) -> Counter:
    """Assert the ``with_conflicting_columns`` columns are intact and return rows without them."""
    rows = df.collect()
    assert df.columns[-len(CONFLICTING_COLUMN_NAMES) - 1 :] == [
        *CONFLICTING_COLUMN_NAMES,
        "tags",
    ]
    assert all(
        list(row[-len(CONFLICTING_COLUMN_NAMES) - 1 :])
        == [*CONFLICTING_COLUMN_NAMES, {"a": 1}]
        for row in rows
    )
    return Counter(tuple(row[: -len(CONFLICTING_COLUMN_NAMES) - 1]) for row in rows)


def read_table_rows(data_dir: str, table_name: str, *column_names: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(column_names)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def to_string_array(*texts: str) -> pa.Array:
    return pa.array(texts, pa.string())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def plain_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint bit by bit, as a reference implementation."""
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bits_by_position = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hashes))) for bits in bits_by_position
        ),
        2,
    )


def compute_expected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    labels = {}
    for root in sorted(fingerprints):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            for candidate, fingerprint in fingerprints.items():
                if (
                    candidate not in labels
                    and (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    labels[candidate] = root
                    queue.append(candidate)
    return labels
