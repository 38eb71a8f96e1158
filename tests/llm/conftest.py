import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from dimhistory.llm import plans
from dimhistory.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_HOT_ROWS_SETTING
from dimhistory.runtime import session_settings


@pytest.fixture(params=["broadcast", "salted shuffle"])
def either_join(request, spark):
    """Run a test with broadcast joins, then with the salted joins used for large, skewed tables."""
    salted_join_settings = {
        MAX_BROADCAST_ROWS_SETTING: "-1",
        MIN_HOT_ROWS_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, {} if request.param == "broadcast" else salted_join_settings
    ):
        yield


@pytest.fixture(scope="session")
def vocabulary_path():
    return Path(os.environ["TOKENIZER_DIR"], plans.VOCABULARY)


@pytest.fixture(scope="session")
def library_tokenizer(vocabulary_path):
    return Tokenizer.from_file(str(vocabulary_path))
