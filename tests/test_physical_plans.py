"""Tests for large-table physical plans: few shuffles, pruned scans and no unbounded broadcasts."""

import re

import pytest

from tests.records import write_delivery, diagnosis
from wardbook.jobs.refresh import refresh
from wardbook.plans.catalog import QUERIES
from wardbook.sources.folder import TableFolder
from wardbook.sources.table import Table
from wardbook.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def explained(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, folder_of, explained):
    return lambda name: explained(QUERIES[name](spark, folder_of().root))


def shuffle_keys(plan):
    """Return a sorted list with the first partitioning key of each hash shuffle."""
    return sorted(re.findall(r"Arguments: hashpartitioning\((\w+)", plan))


def test_scoring_shuffles_admissions_once_per_join(plan):
    join_keys = [
        "admission_id",
        "admission_id",
        "_owner",
        "_known",
        "hospital_id",
        "hospital_id",
    ]
    assert shuffle_keys(plan("admission_features")) == sorted(join_keys)


@pytest.mark.parametrize("name", ["observed_readmissions", "care_episodes"])
def test_patient_journey_queries_shuffle_once(plan, name):
    assert shuffle_keys(plan(name)) == ["patient_id"]


@pytest.mark.parametrize(
    "name", ["enriched_admissions", "demographics", "drg_report", "readmission_cube"]
)
def test_plans_avoid_broadcast_cartesian_python_and_single_partition_operators(
    plan, name
):
    assert not re.search("Broadcast|Cartesian|Python|Arrow|SinglePartition", plan(name))


@pytest.mark.parametrize(
    "name", ["top_readmissions", "top_write_offs", "top_risk_patients"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize("name", ["clean_patients", "clean_admissions", "cast_columns"])
def test_cleaning_uses_whole_stage_codegen(plan, name):
    operators = plan(name).split("\n\n")[0].splitlines()[1:]
    assert all("* " in operator for operator in operators[:-1])


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    trend_plan = plan("monthly_trend")
    assert "GreaterThanOrEqual(admit_date,2022-01-01)" in trend_plan
    assert (
        "diagnoses.parquet" not in trend_plan
        and "primary_diagnosis_desc" not in trend_plan
    )
    assert "ReadSchema: struct<admission_id:string>" in plan("top_risk_patients")


def operators_above_bucketed_scans(df):
    """Return the ancestor operator names for each bucketed scan in the physical plan."""

    def find_scan_paths(node, ancestors):
        if "Bucketed: true" in node.simpleString(1_000):
            yield ancestors
        for index in range(node.children().size()):
            yield from find_scan_paths(
                node.children().apply(index), [*ancestors, node.nodeName()]
            )

    return list(
        find_scan_paths(df._jdf.queryExecution().executedPlan().initialPlan(), [])
    )


def test_refreshed_table_is_read_without_shuffle(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(TableFolder(spark, awkward_dir), ["diagnoses"])
    write_delivery(
        tmp_path / "source", "2024-03-01", diagnoses=[diagnosis("new", None)]
    )
    refresh(spark, str(tmp_path / "source"), warehouse.root)
    table = warehouse.stored("diagnoses")
    keys_df = (
        TableFolder(spark, awkward_dir).read("diagnoses").filter("diagnosis_rank = 2")
    )
    for df in (table.read(), table.lookup(keys_df)):
        (operators,) = operators_above_bucketed_scans(df)
        assert "SortMergeJoin" in operators and "Exchange" not in operators
    assert table.lookup(keys_df).count() == keys_df.count()


def test_table_with_null_keys_is_read_without_shuffle(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"], null_keys=True)
    table.replace(spark.range(100).selectExpr("nullif(id, 0) AS id"))
    table.upsert(table.read().filter("id IS NULL"))
    (operators,) = operators_above_bucketed_scans(table.read())
    assert "Exchange" not in operators and table.read().count() == 100


@pytest.mark.parametrize("few_changes", [True, False])
def test_large_buckets_are_sorted_only_when_changes_exceed_hash_join_limit(
    spark, tmp_path, monkeypatch, few_changes
):
    if not few_changes:
        monkeypatch.setattr("wardbook.sources.table.MAX_HASHED_BUCKET_KEYS", 10)
    payload_sql = "array_join(transform(sequence(1, 100), n -> sha2(concat(id, ' ', n), 512)), '')"
    table = Table(spark, str(tmp_path), ["id"])
    table.replace(spark.range(8_000).selectExpr("id", f"{payload_sql} AS text"))
    for text in ("old", "newer"):
        table.upsert(spark.range(7_900, 8_100).selectExpr("id", f"'{text}' AS text"))
    operators = operators_above_bucketed_scans(table.read())[0]
    assert ("Sort" not in operators) == few_changes and "Exchange" not in operators
    length_counts_df = (
        table.read().selectExpr("length(text) AS size").groupBy("size").count()
    )
    assert dict(length_counts_df.collect()) == {12_800: 7_900, 5: 200}
