"""CSV reading, versioned table replacement, the audit log and the catalog loader."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shelfwise.sources import audit_log, ingest, store

AT = dt.datetime(2024, 2, 1, 6, 0, tzinfo=dt.timezone.utc)


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-")


def test_replace_table_is_atomic_and_counts(spark, folder):
    path = os.path.join(folder, "t")
    first = spark.range(5).withColumn("v", F.lit("a"))
    assert store.replace_table(first, path) == 5
    doomed = spark.range(10).withColumn("boom", F.when(F.col("id") == 7, F.raise_error(F.lit("x"))))
    with pytest.raises(Exception):
        store.replace_table(doomed, path)
    back = store.read_table(spark, path)
    assert back.columns == ["id", "v"] and back.count() == 5
    assert store.replace_table(spark.range(3), path) == 3
    assert store.read_table(spark, path).columns == ["id"]


def test_audit_append_ids_and_rejection(spark, folder):
    path = os.path.join(folder, "log")
    a = audit_log.Attempt("t", "f.csv", 3, "SUCCESS", None, AT)
    audit_log.append_attempts(spark, path, [a, a])
    audit_log.append_attempts(spark, path, [a])
    assert sorted(r["id"] for r in audit_log.read_log(spark, path).collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        audit_log.append_attempts(spark, path, [a, audit_log.Attempt(None, "f", 0, "SKIPPED", None, AT)])
    assert audit_log.read_log(spark, path).count() == 3


def test_many_loads_write_one_log(spark, folder):
    """Ids stay distinct and no row is lost, whoever comes first."""
    path = os.path.join(folder, "log")

    def load(i):
        attempts = [audit_log.Attempt(f"t{i}", f"{k}.csv", k, "SUCCESS", None, AT) for k in range(3)]
        return [r.id for r in audit_log.append_attempts(spark, path, attempts).collect()]

    with ThreadPoolExecutor(8) as pool:
        ids = list(pool.map(load, range(16)))
    log = audit_log.read_log(spark, path).collect()
    assert sorted(r.id for r in log) == sorted(sum(ids, [])) == list(range(1, 49))
    assert len({(r.table_name, r.source_file) for r in log}) == 48
    assert all(i == sorted(i) for i in ids)


def test_catalog_statuses_and_old_table_kept(spark, folder):
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    write(landing, "good.csv", "Sales Person,Amount ($)\nAna,1.5\nBo,2\n")
    write(landing, "bad.csv", "a,b\n1,2,3\n")
    layer = ingest.RawLayer(spark, os.path.join(folder, "wh"))
    store.replace_table(spark.createDataFrame([("old",)], "v string"), layer.table_path("bad_table"))
    catalog = [ingest.SourceSpec("good.csv", "good_table"), ingest.SourceSpec("missing.csv", "missing_table"),
               ingest.SourceSpec("bad.csv", "bad_table")]
    result = ingest.run_ingestion(layer, landing, catalog, AT)
    statuses = {a.table_name: (a.status, a.rows_loaded) for a in result.attempts}
    assert statuses == {"good_table": ("SUCCESS", 2), "missing_table": ("SKIPPED", 0), "bad_table": ("SKIPPED", 0)}
    assert layer.read("bad_table").collect()[0]["v"] == "old"
    good = layer.read("good_table")
    assert good.columns == ["sales_person", "amount", "_source_file", "_loaded_at"]
    assert not result.failed
    again = ingest.run_ingestion(layer, landing, catalog, AT)
    assert layer.read("good_table").count() == 2 and not again.failed
    assert audit_log.read_log(spark, layer.log_path).count() == 6


def test_failed_write_is_reported(spark, folder):
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    write(landing, "dup.csv", "A B,a_b\n1,2\n")
    layer = ingest.RawLayer(spark, os.path.join(folder, "wh"))
    result = ingest.run_ingestion(layer, landing, [ingest.SourceSpec("dup.csv", "dup")], AT)
    assert result.attempts[0].status == "FAILED" and "collide" in result.attempts[0].error_message
    with pytest.raises(RuntimeError):
        result.raise_if_failed()


def test_declared_schema_single_pass(spark, folder):
    from pyspark.sql import types as T

    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    write(landing, "ok.csv", "name,n\nAna,1\nNA,\n")
    write(landing, "long.csv", "name,n\nAna,1,extra\n")
    write(landing, "typed.csv", "name,n\nAna,one\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    layer = ingest.RawLayer(spark, os.path.join(folder, "wh"))
    catalog = [ingest.SourceSpec("ok.csv", "ok", schema=schema), ingest.SourceSpec("long.csv", "long", schema=schema),
               ingest.SourceSpec("typed.csv", "typed", schema=schema),
               ingest.SourceSpec("gone.csv", "gone", schema=schema)]
    result = ingest.run_ingestion(layer, landing, catalog, AT)
    assert [(a.table_name, a.status, a.rows_loaded) for a in result.attempts] == [
        ("ok", "SUCCESS", 2), ("long", "SKIPPED", 0), ("typed", "SKIPPED", 0), ("gone", "SKIPPED", 0)]
    assert [tuple(r)[:2] for r in layer.read("ok").collect()] == [("Ana", 1), (None, None)]
    assert not layer.exists("long")
