"""Tests for the CLI and its configuration file."""

import json

import pytest

from dimhistory import FolderTable
from dimhistory.cli import main
from dimhistory.runtime import create_small_dataframe
from dimhistory.sources.warehouse import scratch_dataset
from tests.support import OPEN_END, T0, T1, T2, bag

CONFIG_TEMPLATE = """
[in_folder]
keys = ["id"]
tracked = ["role"]
source = {{ path = "{folder}/staff" }}
target = {{ path = "{folder}/history" }}

[in_database]
keys = ["id"]
tracked = ["role"]
source = {{ path = "{folder}/staff" }}
target = {{ url = "${{HR_URL}}", schema = "hr", table = "staff", staging = "{folder}/staging" }}

[in_warehouse]
keys = ["id"]
tracked = ["role"]
surrogate_key = "staff_key"
source = {{ path = "{folder}/staff" }}

[in_warehouse.target]
format = "orc"
project = "spark_catalog"
dataset = "{dataset}"
table = "staff"
staging = "{folder}/temporary"
"""


def test_csv_source_is_cast_before_assigning_surrogate_keys(spark, tmp_path):
    # Synthetic rows, one with an intentionally malformed id.
    (tmp_path / "staff.csv").write_text("id,role\n10,Cook\nx,Clerk\n2,Chef\n")
    (tmp_path / "loads.toml").write_text(f"""
        [staff]
        keys = ["id"]
        max_delete_share = 0.5
        target.path = "{tmp_path}/history"
        source.path = "{tmp_path}/staff.csv"
        source.columns = "id int, role string"
        source.quarantine = "{tmp_path}/bad_lines"
    """)
    assert main(["load", f"{tmp_path}/loads.toml"]) == 0
    history_df = FolderTable(spark, f"{tmp_path}/history").read()
    assert dict(history_df.select("id", "sk_id").collect()) == {2: 1, 10: 2}
    assert FolderTable(spark, f"{tmp_path}/bad_lines").read().first().line == "x,Clerk"


@pytest.mark.parametrize(
    "spoilt", ["id,Role\n1,Cook\n2,Chef\n", "id,role\n1,Cook\n2,Chef,\n"]
)
def test_malformed_extract_does_not_close_versions_unless_configured(
    spark, tmp_path, capsys, spoilt
):
    def load_and_count_current(content, load_time, extra_config=""):
        (tmp_path / "staff.csv").write_text(content)
        (tmp_path / "loads.toml").write_text(f"""
            [staff]
            keys = ["id"]
            target.path = "{tmp_path}/history"
            source.path = "{tmp_path}/staff.csv"
            source.columns = "id int, role string"
            source.quarantine = "{tmp_path}/bad_lines"
            {extra_config}
        """)
        assert main(["load", f"{tmp_path}/loads.toml", "--at", load_time]) == 0
        return FolderTable(spark, f"{tmp_path}/history").read().where("flag").count()

    # Synthetic extracts; the second intentionally has header drift or a malformed line.
    assert (
        load_and_count_current("id,role\n1,Cook\n2,Chef\n", T0)
        == load_and_count_current(spoilt, T1)
        == 2
    )
    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["staff"]["bad_lines"] > 0
    )
    assert (
        load_and_count_current(spoilt, T2, "source.closes_despite_bad_lines = true") < 2
    )


def test_loads_with_seed_and_staging_copy_in_target_dataset(spark, tmp_path):
    (tmp_path / "seed.csv").write_text("id,role\n1,Cook\n")
    with scratch_dataset(spark, "hr") as dataset:
        dataset_config = (
            f'format = "parquet", project = "spark_catalog", dataset = "{dataset.name}"'
        )
        (tmp_path / "loads.toml").write_text(f"""
            [staff]
            keys = ["id"]
            tracked = ["role"]
            seed = {{ path = "{tmp_path}/seed.csv", columns = "id int, role string" }}
            source = {{ {dataset_config}, table = "staff" }}
            target = {{ {dataset_config}, table = "history", copy = "copy", staging = "{tmp_path}/staging" }}
        """)
        assert main(["load", f"{tmp_path}/loads.toml", "--at", T0]) == 0
        assert dataset.read("staff").collect() == [(1, "Cook")]
        dataset.overwrite(
            "staff", create_small_dataframe(spark, [(1, "Chef")], "id int, role string")
        )
        dataset.overwrite("history", dataset.read("copy").limit(0))
        assert main(["load", f"{tmp_path}/loads.toml", "--at", T1]) == 0
        expected = bag(
            [(1, "Cook", 1, T0, T1, False), (1, "Chef", 2, T1, OPEN_END, True)]
        )
        assert bag(dataset.read("history")) == bag(dataset.read("copy")) == expected


def test_runs_plan_by_name(spark, small_tables, tmp_path):
    assert (
        main(["run", "merges.merge_dry_run", small_tables, "--out", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5
    with pytest.raises(SystemExit):
        main(["run", "merges.nothing", small_tables])
