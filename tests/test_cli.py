"""End-to-end tests for the CLI commands, from input files to published output."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from custview.cli import main
from custview.plans.catalog import QUERIES, get_query_description
from custview.sinks.tables import Table
from custview.sources.tables import SCHEMAS, table_path
from custview.streaming.live import JOB_NAMES
from tests.support import assert_rows_equal, run_reference_sql


def command(*args, **options):
    main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_single_pass_reports_match_reference_sql(
    spark, odd_dir, tmp_path, unusual_session
):
    command("reports", data=odd_dir, keep_in=tmp_path)

    table_dirs = list(tmp_path.iterdir())
    assert len(table_dirs) == 11
    for table_dir in table_dirs:
        assert_rows_equal(
            Table(spark, str(table_dir)).read(),
            run_reference_sql(odd_dir, table_dir.name),
        )


def test_versions_are_listed_with_their_state(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path))
    for _ in range(2):
        table.replace(spark.range(1))

    command("versions", table=tmp_path)

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "replaced",
        "current",
    ]


@pytest.mark.parametrize("job", JOB_NAMES)
def test_streaming_job_commits_checkpoint_and_writes_output(
    spark, odd_dir, tmp_path, job
):
    for name in SCHEMAS:
        table_dir = Path(table_path(f"{tmp_path}/tables", name))
        table_dir.mkdir(parents=True)
        shutil.copy(table_path(odd_dir, name), table_dir / "first.parquet")

    command("follow", job, data=tmp_path / "tables", keep_in=tmp_path / "out")

    assert (tmp_path / "out" / "progress" / "commits" / "0").exists()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "out").rglob("part-*.parquet")
        )
        > 0
    )


def test_keep_in_option_requires_query_that_persists_tables(spark, odd_dir, tmp_path):
    command("query", "dq_score_by_file", data=odd_dir, keep_in=tmp_path)
    with pytest.raises(SystemExit, match="keeps no tables"):
        command("query", "dq_score_by_feed", data=odd_dir, keep_in=tmp_path)

    assert_rows_equal(
        Table(spark, str(tmp_path)).read().drop("processed_at"),
        run_reference_sql(odd_dir, "quality_by_file"),
    )


def test_sql_exposes_input_tables_and_query_results_as_views(spark, odd_dir, tmp_path):
    statement = "SELECT count(*) AS profiles, (SELECT count(*) FROM alarm_rules) AS rules FROM customer_profiles"
    command(
        "sql",
        statement,
        "--view=customer_profiles",
        "--view=alarm_rules",
        data=odd_dir,
        out=tmp_path / "out",
    )

    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        [(len(run_reference_sql(odd_dir, "profiles")), 8)],
    )


def test_query_writes_result_and_fails_if_output_exists(spark, odd_dir, tmp_path):
    args = ["query", "dq_score_by_feed", "--data", odd_dir, "--out", f"{tmp_path}/out"]
    main(args)
    with pytest.raises(Exception, match="already exists"):
        main(args)

    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        run_reference_sql(odd_dir, "quality_by_feed"),
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()

    assert [line.partition(": ")[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_documentation_lists_every_query():
    doc_lines = (
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()
    )
    expected = [f"- `{name}`: {get_query_description(name)}" for name in QUERIES]
    assert [line for line in doc_lines if line.startswith("- ")] == expected
