"""Jobs that run more than once: results must not depend on how the input was
cut into runs or micro-batches. All rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from fxledger import schemas
from fxledger.operators import metrics, rates
from fxledger.plans import  runs
from fxledger.plans.ledger import fact_table
from fxledger.sources.fx import decode_fx_messages


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_versioned_upserts_keep_one_row_per_id(spark, tmp_path):
    schema = "transaction_id string, transaction_date timestamp, seq long"
    row = lambda i, day, seq: (i, dt.datetime(2025, 3, day), seq)
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    table = fact_table(spark, str(tmp_path / "facts"), spark.createDataFrame([], schema).schema)
    table.upsert(frame(row("A", 1, 1), row("B", 2, 3)), version_col="seq")
    table.upsert(frame(row("B", 1, 2), row("A", 3, 10)), version_col="seq")
    assert rows_of(table.read(), "transaction_id", "seq") == [("A", 10), ("B", 3)]


def messages(spark, values):
    at = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(i, 0, at, v) for i, v in enumerate(values)], schemas.FX_MESSAGES)


def test_only_strict_json_objects_are_decoded(spark):
    values = ["{'EUR': 1}", '{"EUR": NaN}', '{"EUR": 1} tail', '{"EUR": 1},{"EUR": 2}', "[1]", "1", "null", "", None, '{"EUR":1}] trailing', '{"EUR":1},2]', '{"EUR":1', '{"EUR":1}}', '"x"', '{"EUR":1,}', '{"EUR":01}', '{"EUR":1,"JPY":3,"EUR":2}', '{" a ":"x"}', "{}"]
    got = [r["payload"] for r in decode_fx_messages(messages(spark, values)).orderBy("msg_offset").collect()]
    assert got == [None] * 16 + [{"EUR": "2", "JPY": "3"}, {" a ": "x"}, {}]
    repeated = messages(spark, ['{"EUR":1,"EUR":2,"timestamp":"2025-03-01 00:00:00"}'])
    assert [float(r["rate"]) for r in rates.unpivot_fx(repeated).collect()] == [2.0]


def test_metrics_history_with_a_very_old_fact(spark, small):
    facts = runs._tables(spark, small).facts()
    old = facts.limit(1).withColumn("transaction_date", F.lit("0001-01-05 03:00:00").cast("timestamp"))
    want = rows_of(metrics.metrics_history(facts))
    assert rows_of(metrics.metrics_history(facts.unionByName(old))) == want and len(want) == 100
