"""The command line lists every query and job and runs one by name."""

from __future__ import annotations

from emporion.__main__ import available, main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available()) >= 90
    assert any(line.startswith("kpi_summary ") for line in out)


def test_run_writes_parquet(spark, sf001, tmp_path):
    target = tmp_path / "kpis"
    assert main(["run", "kpi_summary", sf001, "--out", str(target)]) == 0
    back = spark.read.parquet(str(target))
    assert back.count() > 1 and back.columns[0] == "time_period"


def test_unknown_name_fails(capsys):
    assert main(["run", "no_such_query", "/nowhere"]) == 2
    assert "unknown query" in capsys.readouterr().err


def test_explain_prints_the_plan(spark, sf001, capsys):
    assert main(["run", "funnel_stages", sf001, "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "ReadSchema" in out
