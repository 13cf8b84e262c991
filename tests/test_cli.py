from breachwatch.__main__ import main
from test_files import local_dir, write
from tests_support import data_dir


def test_cli_writes_a_job_result(spark, workspace):
    out = f"{workspace}/leaders"
    main(["reports.ransomware_leaders", data_dir("sf0.001"), out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10 and sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_cli_loads_a_breach_file(spark, workspace):
    path, out = f"{local_dir(workspace)}/new.csv", f"{workspace}/loaded"
    write(path, "event_id,event_date,records_affected\nmade-up-event,2024-01-02,12\n")
    main(["file_loads.breach_file_load", data_dir("sf0.001"), out, "--breach-csvs", path])
    assert [r.records_affected for r in spark.read.parquet(out).where("event_id = 'made-up-event'").collect()] == [12]
