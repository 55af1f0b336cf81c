"""Stored sales by file. All rows are made up for the tests."""

from pyspark.sql import DataFrameWriter

from shelfwise.plans import corrections


def test_files_are_written_without_sorting_all_rows(spark, tmp_path, monkeypatch):
    """Spark sorts a task's rows by file unless it may keep several files open."""
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(key))), write(self, path)))
    monkeypatch.setattr(corrections, "OPEN_FILES", 3)
    before = spark.conf.get(key)
    sales = spark.range(0, 100, 1, 2).selectExpr(
        "'Ana' AS sales_person", "'Chile' AS country", "'Balm' AS product", "'2024-01-05' AS date", "double(id) AS amount",
        "id AS boxes_shipped", "timestamp '2024-02-01' AS _loaded_at", "concat('f', id % 7, '.csv') AS _source_file")
    corrections.store_files(sales, str(tmp_path / "sales"))
    assert seen == [3] and spark.conf.get(key) == before
    stored = corrections.read_sales(spark, str(tmp_path / "sales"))
    assert stored.exceptAll(sales.select(stored.columns)).isEmpty() and stored.count() == 100
    corrections.store_files(sales.where("_source_file = 'f1.csv' AND id < 10"), str(tmp_path / "sales"))
    assert {(r[0], r[1]) for r in corrections.read_sales(spark, str(tmp_path / "sales")).groupBy("_source_file").count().collect()} \
        == {(f"f{i}.csv", 15 if i < 2 else 14) for i in range(7) if i != 1} | {("f1.csv", 2)}
