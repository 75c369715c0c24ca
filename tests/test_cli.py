"""Test the CLI using synthetic logs and meter responses."""

from datetime import UTC, date, datetime

from heliolog.cli import available_jobs, main
from heliolog.schemas import DISH, DISH_ANGLES, METER, METER_RESPONSES, SITES
from heliolog.warehouse import Warehouse
from tests.compare import collect_rows
from tests.rough_tables import write_rows


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(available_jobs())


def test_runs_job_on_loaded_warehouse(spark, tmp_path):
    drop_dir, warehouse_dir, output_dir = (
        str(tmp_path / name) for name in ("drops", "warehouse", "output")
    )
    log_path = tmp_path / "drops" / "site_id=7" / "dish" / "today.txt"
    log_path.parent.mkdir(parents=True)
    log_path.write_text(
        "2024-06-03-13-00-00 : 40,133,0,40,133\r2024-06-03-13-00-02 : 40,133,0,41,133\r"
    )

    main(["load", drop_dir, warehouse_dir])
    main(["run", "daily_tracking_accuracy", warehouse_dir, "--output", output_dir])
    rows = collect_rows(
        spark.read.parquet(output_dir), "site_id", "wall_date", "on_target_share"
    )
    assert rows == [(7, date(2024, 6, 3), 0.5)]


def test_loads_session_logs_and_meter_responses_into_same_warehouse(spark, tmp_path):
    log_path = tmp_path / "drops" / "site_id=7" / "session" / "today.txt"
    log_path.parent.mkdir(parents=True)
    log_path.write_text("2024-06-03-13-00-00\ngyro: 40,133,0,41,134\n")
    body = '{"meter_readings": [{"value": 120500, "read_at": 1717434300}]}'
    metadata = {"response_id": 1, "site_id": 7, "ts": datetime(2024, 6, 3, tzinfo=UTC)}
    write_rows(
        tmp_path,
        METER_RESPONSES,
        [metadata | {"http_status": 200, "response_body": body}],
    )
    write_rows(tmp_path, SITES, [{"site_id": 7, "time_zone": "UTC"}])

    main(["load", "--sessions", str(tmp_path / "drops"), str(tmp_path)])
    main(["load-meter", str(tmp_path)])
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_rows(warehouse.read(DISH), *DISH_ANGLES) == [(40, 133, 41, 134)]
    assert collect_rows(warehouse.read(METER), "power_produced") == [(120_500,)]


def test_plant_run_supports_reruns_and_compaction(spark, tmp_path, capsys):
    log_path = tmp_path / "drops" / "site_id=7" / "irradiance" / "today.txt"
    log_path.parent.mkdir(parents=True)
    log_path.write_text("Date,Time,Data\n6/3/2024,12:00,900")
    for spec in (METER_RESPONSES, SITES):
        write_rows(tmp_path, spec, [])

    report_dir = tmp_path / "report"
    for _ in range(2):
        main(
            [
                "plant-run",
                str(tmp_path / "drops"),
                str(tmp_path),
                "--report",
                str(report_dir),
            ]
        )
    (revision_dir,) = (report_dir / "site_days").iterdir()
    assert collect_rows(
        spark.read.parquet(str(revision_dir)), "appended", "insolation_wh_m2"
    ) == [(1, 30)]
    main(["compact", str(tmp_path)])
    assert "stored_irradiance: 0 files replaced" in capsys.readouterr().out
