"""Loading raw files and streams: quarantine, reloads, restarts, laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dosewise.operators.savings import SavingsSources
from dosewise.streaming import ingest, savings, spend

from .fixtures import FACT_SCHEMA, savings_fixture_rows

# Made-up raw lines for the test: four good rows and five broken ones.
GOOD = [
    ',AAA,P00001,0101010A0AAAAAA,"Drug, one",1,10.5,10.0,30,2016-09-01 00:00:00',
    ',AAA,P00001,0101010A0AAAAAA,"Drug, one",1,10.5,10.0,30,2016-09-01 00:00:00',
    ',AAA,P00002,21220000023  ,Pad,2,3.0,2.9,0,2016-08-01 00:00:00',
    ',BBB,P00003,0101010A0BBAAAA,,1,1,1,1,2016-08-01',
]
BAD = [
    ',AAA,,0101010A0AAAAAA,x,1,1.0,1.0,1,2016-09-01 00:00:00',
    ',AAA,P1,0101010A0AAAAAA,x,1.5,1.0,1.0,1,2016-09-01 00:00:00',
    ',AAA,P1,0101010A0AAAAAA,x,1,abc,1.0,1,2016-09-01 00:00:00',
    ',AAA,P1,0101010A0AAAAAA,x,1,1.0,1.0,-3,2016-09-01 00:00:00',
    ',AAA,P1,0101010A0AAAAAA,x,1,1.0,1.0,1,not a month',
]


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def _stream_rows():
    rows = savings_fixture_rows()
    late = dt.datetime(2016, 7, 1)
    rows = rows + [(None, "A", "Y02566", "040702040BJAAAG", "Drug B", 1, 60.0, 60.0, 1, late),
                   (None, "A", None, "040702040BJAAAG", "Drug B", 1, 60.0, 60.0, 1, late)]
    return rows


def _write_blocks(spark, folder, rows, start):
    for i in range(0, len(rows), 5):
        (spark.createDataFrame(rows[i:i + 5], FACT_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"block-{start + i:04d}")))


@pytest.fixture()
def stream_source(spark, scratch):
    folder = os.path.join(scratch, "arriving")
    rows = _stream_rows()
    _write_blocks(spark, folder, rows[:12], 0)
    return folder, rows


def _add_rest(spark, folder, rows):
    _write_blocks(spark, folder, rows[12:], 12)


def _source_glob(folder):
    return os.path.join(folder, "*")


def test_stream_ingest_restart(spark, scratch, stream_source):
    folder, rows = stream_source
    table, quarantine, ckpt = (os.path.join(scratch, n) for n in ("facts", "quarantine", "ckpt"))
    ingest.run_ingest(spark, _source_glob(folder), table, quarantine, ckpt)
    _add_rest(spark, folder, rows)
    ingest.run_ingest(spark, _source_glob(folder), table, quarantine, ckpt)
    facts = ingest.run_ingest(spark, _source_glob(folder), table, quarantine, ckpt)
    assert facts.count() == len(rows) - 1
    assert spark.read.parquet(quarantine).count() == 1
    assert facts.where(F.col("month") == dt.date(2016, 7, 1)).count() == 1


@pytest.mark.parametrize("job", ["ingest", "savings"])
def test_one_large_arriving_file_is_stored_by_several_tasks(spark, scratch, job):
    """A month that arrives in one file isn't sorted whole in one task."""
    source, table, ckpt = (os.path.join(scratch, n) for n in ("arriving", "facts", "ckpt"))
    rows = spark.range(20000).selectExpr(
        "'' AS area", "'A' AS pct", "concat('P', id % 100) AS practice", "concat('0407020', id) AS bnf_code", "'Drug' AS bnf_name",
        "1L AS items", "1.0D AS net_cost", "1.0D AS actual_cost", "id AS quantity", "timestamp '2016-08-01' AS month")
    rows.coalesce(1).write.parquet(source)
    settings = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key in settings:
            spark.conf.set(key, "20k")
        if job == "ingest":
            ingest.run_ingest(spark, source, table, os.path.join(scratch, "quarantine"), ckpt)
        else:
            practices = spark.createDataFrame([("P1", "p1", 4, "A")], "code string, name string, setting int, ccg_id string")
            subs = spark.createDataFrame([], "row_id long, source_code string, code_to_merge string, "
                                             "really_equivalent string, formulation string, alternative_formulation string")
            tariff = spark.createDataFrame([], "bnf_code string, category string, vppid long, price_pence long")
            savings.start_month_savings(ingest.read_prescribing_stream(spark, source), table, os.path.join(scratch, "savings"),
                                        ckpt, practices, subs, tariff).awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    stored = spark.read.parquet(table)
    largest = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest <= 5000
    assert sorted(r.quantity for r in stored.select("quantity").collect()) == list(range(20000))


def test_stream_spend_equals_batch(spark, scratch, stream_source):
    folder, rows = stream_source
    table, ckpt = os.path.join(scratch, "spend"), os.path.join(scratch, "ckpt")
    stream = lambda: ingest.read_prescribing_stream(spark, _source_glob(folder), 1)
    spend.start_monthly_spend(stream(), table, ckpt).awaitTermination()
    _add_rest(spark, folder, rows)
    spend.start_monthly_spend(stream(), table, ckpt).awaitTermination()
    spend.start_monthly_spend(stream(), table, ckpt).awaitTermination()
    got = sorted(map(tuple, spend.read_monthly_spend(spark, table).collect()))
    expected = sorted(map(tuple, spend.monthly_spend(spark.createDataFrame(rows, FACT_SCHEMA))
                          .select(*spend.SPEND_COLUMNS).collect()))
    assert got == expected


def test_large_spend_table_is_grouped_in_more_tasks(spark, scratch):
    """A stored table of more parts than a shuffle has is grouped in as many, with each key's latest totals."""
    rows = [(dt.date(2018, 1, 1), "P1", f"B{i}", 1, i, 1.0, 1.0, 1) for i in range(40)]
    stored = spark.createDataFrame(rows, "month date, pct string, bnf_code string, row_count long, items long, net_cost double, "
                                         "actual_cost double, quantity long")
    for batch in range(2):
        stored.withColumn("items", F.col("items") + batch).repartition(4).write.parquet(f"{scratch}/batch_id={batch}")
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.files.maxPartitionBytes": "1000"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = spend.read_monthly_spend(spark, scratch)
        assert found.rdd.getNumPartitions() > 2
        assert sorted(row["items"] for row in found.collect()) == list(range(1, 41))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_stream_savings_keeps_no_batch_in_memory(spark, scratch, monkeypatch):
    """A batch can be far larger than memory, so it's stored and not kept."""
    folder = os.path.join(scratch, "arriving")
    _write_blocks(spark, folder, _stream_rows(), 0)
    stream = ingest.read_prescribing_stream(spark, _source_glob(folder))
    kept = []
    monkeypatch.setattr(type(stream), "persist", lambda frame, *level: kept.append(frame) or frame)
    practices = spark.createDataFrame([("Y02566", "p1", 4, "A")], "code string, name string, setting int, ccg_id string")
    subs = spark.createDataFrame([], "row_id long, source_code string, code_to_merge string, "
                                     "really_equivalent string, formulation string, alternative_formulation string")
    tariff = spark.createDataFrame([], "bnf_code string, category string, vppid long, price_pence long")
    paths = [os.path.join(scratch, name) for name in ("facts", "savings", "ckpt")]
    savings.start_month_savings(stream, *paths, practices, subs, tariff).awaitTermination()
    assert not kept
    assert {r.month for r in savings.read_month_savings(spark, paths[1]).collect()} == {dt.date(2016, 8, 1), dt.date(2016, 7, 1)}
