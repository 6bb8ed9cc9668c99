"""Readers and writers: CSV export, month partitions, listings, metrics records."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import export_rows, session
from voltcast.ml import registry as R
from voltcast.sources.sessions import read_session_csv, type_sessions
from voltcast.sources.tables import list_dataset, write_table


def test_csv_export_round_trip(spark):
    # Made-up export rows.
    rows = [session("05.03.2024 07:05", kwh="26,6", hours="1,5", remarks='a; quoted "x"'),
            session("06.03.2024 08:00", kwh="NA", hours="", remarks=None)]
    raw = export_rows(spark, rows)
    folder = tempfile.mkdtemp(prefix="voltcast-csv-") + "/export"
    raw.coalesce(1).write.option("header", True).option("sep", ";").option("escape", '"').csv(folder)
    back = type_sessions(read_session_csv(spark, folder)).orderBy("session_id").collect()
    direct = type_sessions(raw).orderBy("session_id").collect()
    assert back == direct
    assert back[0].el_kwh == 26.6 and back[1].el_kwh is None


def test_month_partitions_prune(spark):
    rows = [session(f"0{d}.0{m}.2024 10:00", kwh=m) for m in (1, 2, 3) for d in (1, 2)]
    typed = type_sessions(export_rows(spark, rows)).select(
        "*", F.year("start_plugin").alias("year"), F.month("start_plugin").alias("month"))
    path = tempfile.mkdtemp(prefix="voltcast-parts-") + "/sessions"
    write_table(typed, path, partition_by=("year", "month"))
    assert sorted(os.listdir(os.path.join(path, "year=2024")))[:3] == ["month=1", "month=2", "month=3"]
    feb = spark.read.parquet(path).where((F.col("year") == 2024) & (F.col("month") == 2))
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert sorted(r.el_kwh for r in feb.collect()) == [2.0, 2.0]
    files = {r.path for r in list_dataset(spark, path).collect()}
    assert len(files) >= 3 and all(p.endswith(".parquet") for p in files)


def test_listed_files_hold_every_session_of_their_month(spark, small_dir):
    from voltcast.plans import sessions

    files = sessions.list_dataset_files(spark, small_dir).collect()
    listed, months = Counter(), Counter()
    for r in files:
        listed[tuple(r.object_key.split("/")[:-1])] += r.sessions
    for r in sessions.clean_sessions(spark, small_dir).select("start_plugin").collect():
        months[(f"year={r[0].year}", f"month={r[0].month}") if r[0] else ("year=__HIVE_DEFAULT_PARTITION__",
                                                                         "month=__HIVE_DEFAULT_PARTITION__")] += 1
    assert listed == months and len({r.object_key for r in files}) == len(files) and min(r.size_bytes for r in files) > 0


def test_metrics_records_round_trip(spark):
    uri = tempfile.mkdtemp(prefix="voltcast-metrics-") + "/reports"
    rec = spark.createDataFrame(
        [("dt_model_20250101_0900", "/m/dt_model_20250101_0900", "tail", 1.5, 2.0, 0.3)],
        "model_name string, model_path string, test_data string, mae double, rmse double, r2 double")
    R.write_metrics(rec, uri)
    back = R.read_metrics(spark, uri).collect()
    assert len(back) == 1 and back[0].mae == 1.5 and "model_name=dt_model_20250101_0900" in back[0].metrics_path
    champ = R.select_champion(R.read_metrics(spark, uri)).first()
    assert champ.model_name == "dt_model_20250101_0900"
    assert champ.metrics_path.endswith(".json")


def test_csv_ingest_entry_point(spark):
    from voltcast.plans.sessions import ingest_csv_export

    raw = export_rows(spark, [session("05.03.2024 07:05", kwh="3,5")])
    base = tempfile.mkdtemp(prefix="voltcast-ingest-")
    raw.coalesce(1).write.option("header", True).option("sep", ";").csv(base + "/csv")
    table = ingest_csv_export(spark, base + "/csv", base + "/typed", store=base + "/store")
    assert table.first().el_kwh == 3.5
    assert spark.read.parquet(base + "/store/parquets/sessions").count() == 1


def test_csv_ingest_keeps_sessions_with_line_breaks_whole(spark):
    from voltcast.plans.sessions import ingest_csv_export

    # Made-up export rows.
    remarks = ['late";\n\\x', "two\r\nlines ", "plain"]
    raw = export_rows(spark, [session("05.03.2024 07:05", kwh="3,5", remarks=r) for r in remarks])
    base = tempfile.mkdtemp(prefix="voltcast-ingest-")
    (raw.write.option("header", True).option("sep", ";").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(base + "/csv"))
    rows = ingest_csv_export(spark, base + "/csv", base + "/typed").collect()
    assert sorted(rows, key=str) == sorted(type_sessions(raw).collect(), key=str) and len(rows) == 3


def test_csv_with_doubled_quotes_and_line_breaks(spark):
    import csv

    folder = tempfile.mkdtemp()
    remarks = ['say "hi"; ok', "two\nlines", "plain"]  # made up for this test
    with open(f"{folder}/export.csv", "w", newline="") as out:
        csv.writer(out, delimiter=";").writerows([["session_ID", "Remarks"], *enumerate(remarks)])
    read = read_session_csv(spark, folder, line_breaks=True)
    assert [r["Remarks"] for r in read.orderBy("session_ID").collect()] == remarks


def test_partition_values_keep_their_type(spark):
    from voltcast.sources.tables import write_and_reload

    df = spark.createDataFrame([(1, "007"), (2, "012")], "n long, station string")
    base = tempfile.mkdtemp()
    back = write_and_reload(spark, df, f"{base}/t", partition_by=("station",))
    assert {r.station for r in back.collect()} == {"007", "012"}
    assert write_and_reload(spark, df.limit(0), f"{base}/none", partition_by=("station",)).count() == 0


def test_records_with_line_breaks_are_read_in_several_blocks(spark):
    import csv
    import random

    from voltcast.sources.csv_records import read_csv_records

    rng = random.Random(3)
    # Made-up remarks; some records are longer than a block of 2,000 bytes.
    pieces = ['"', ";", "\n", "\r\n", "\\", " x ", "ü", "word"]
    remarks = ["a" + "".join(rng.choices(pieces, k=rng.choice([3, 10, 40]))) for _ in range(400)] + ["line\n" * 2_000, "end"]
    folder = tempfile.mkdtemp()
    for name, columns in (("one", ["id", "text"]), ("two", ["text", "id"])):
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.DictWriter(out, columns, delimiter=";")
            writer.writeheader()
            writer.writerows({"id": f"{name}{i}", "text": text} for i, text in enumerate(remarks))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        read = {r["id"]: r["text"] for r in read_csv_records(spark, folder, ";").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert read == {f"{name}{i}": text for name in ("one", "two") for i, text in enumerate(remarks)}
