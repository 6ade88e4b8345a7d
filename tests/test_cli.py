from __future__ import annotations

import pytest

from branchledger import cli
from branchledger.jobs.deliveries import open_transactions
from branchledger.jobs.risk_increments import open_monthly_risk
from branchledger.sources.layers import open_layer
from branchledger.tables import COMPLAINTS, AUDIT_TIMESTAMP
from tests.builders import write_bronze_layer


@pytest.fixture
def run(spark):
    return lambda command, *extra_args: cli.main([*command.split(), *extra_args], spark)


@pytest.fixture
def bronze(tmp_path):
    return write_bronze_layer(tmp_path / "bronze")


def test_invalid_input_returns_dedicated_exit_code(run, tmp_path, caplog):
    # The malformed value is synthetic test data.
    write_bronze_layer(tmp_path / "bronze", {COMPLAINTS: [{"resolution_time": "soon"}]})
    path_options = ["bronze", "silver", "gold", "exports", "journal"]
    assert (
        run("refresh", *(f"--{name}={tmp_path / name}" for name in path_options))
        == cli.EXIT_INVALID_INPUT
    )
    assert "tb_complaint has bad numbers in 1 rows (resolution_time: 1)" in caplog.text


def test_saved_report_can_be_queried_with_sql(run, bronze, tmp_path, capsys):
    run(
        f"report branch_month_totals --source {bronze} --target {tmp_path}/out --where loans>0"
    )
    query = "SELECT concat(branch_id, '/', fin_year) FROM mine.branch_month_totals"
    run(f"sql --layer mine={tmp_path}/out", query)
    assert "B_1/2023" in capsys.readouterr().out


def test_report_applies_options_and_rejects_unknown_ones(run, bronze, capsys):
    run(f"report dormant_accounts --source {bronze} --option as_of=2023-06-01")
    assert "A_1" not in capsys.readouterr().out
    run(f"report dormant_accounts --source {bronze} --option as_of=2024-06-01")
    assert "A_1" in capsys.readouterr().out
    run(f"report month_sums --source {bronze} --option measure=loans")
    assert "current_month_loan" in capsys.readouterr().out
    with pytest.raises(ValueError, match="no option colour"):
        run(f"report month_sums --source {bronze} --option colour=red")


def test_standalone_load_commands_write_output_tables(spark, run, bronze, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/staff.csv").write_text(
        "Employee_ID,Branch_ID,Name\nE_1,B_1,Name\n"
    )
    run(f"copy-raw --source {bronze} --target {tmp_path}/out tb_feedback")
    run(f"split-raw --source {bronze} --target {tmp_path}/out")
    run(f"load-roster --files {tmp_path}/files --target {tmp_path}/out")
    run(f"merge-delivery --source {bronze} --home {tmp_path}/merged")
    run(f"update-risk --source {bronze} --home {tmp_path}/risk")
    run(f"stream silver-transactions --source {bronze} --home {tmp_path}/stream")

    output_dfs = [
        *map(
            open_layer(spark, tmp_path / "out").read,
            ["tb_feedback", "customer", "roster"],
        ),
        open_transactions(spark, f"{tmp_path}/merged").read(),
        open_monthly_risk(spark, f"{tmp_path}/risk").read(),
        open_layer(spark, tmp_path / "stream/tables").read("tb_customer_transaction"),
    ]
    assert [df.count() for df in output_dfs] == [1] * len(output_dfs)
    assert (
        output_dfs[-1]
        .where(f"{AUDIT_TIMESTAMP} > localtimestamp() - INTERVAL 1 HOUR")
        .count()
        == 1
    )
