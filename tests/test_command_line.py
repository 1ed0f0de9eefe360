"""Jobs run from the command line, with parameters of their own."""

from __future__ import annotations

import pytest

from supplylens.__main__ import main, parameters, parsed


def test_settings_take_the_type_of_their_default():
    known = parameters("period_slice")
    assert parsed(["year=2023", "material_types=direct,indirect", "id_prefixes="], known) == {
        "year": 2023, "material_types": ("direct", "indirect"), "id_prefixes": ()}
    for wrong in ("year", "decade=1", "year=last"):
        with pytest.raises(ValueError):
            parsed([wrong], known)


def test_a_job_runs_with_chosen_table_columns_and_period(spark, sf_dir, tmp_path, capsys):
    settings = {"table": "payroll_record", "category": "department", "measure": "net_salary", "time_column": "payment_date",
                "grain": "year", "how": "sum,median"}
    main(["aggregate_by", sf_dir, str(tmp_path / "pay"), *[part for k, v in settings.items() for part in ("--set", f"{k}={v}")]])
    rows = spark.read.parquet(str(tmp_path / "pay"))
    assert rows.columns == ["department", "period", "sum", "median"] and rows.count() > 0
    assert str(tmp_path / "pay") in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["total_revenue", sf_dir, str(tmp_path / "x"), "--set", "year=2024"])
