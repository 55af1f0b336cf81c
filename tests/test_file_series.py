"""Files whose headers change. All rows are made up for the tests."""

import datetime as dt

from shelfwise.sources import audit_log, file_series
from shelfwise.sources.ingest import RawLayer

AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
HEADER = "Sales Person,Country,Product,Date,Amount ($),Boxes Shipped\n"


def load(layer, landing, **files):
    for name, text in files.items():
        (landing / f"{name}.csv").write_text(text)
    attempts = file_series.load_files(layer, str(landing), [f"{f}.csv" for f in files], "sales", file_series.SALES_SCHEMA, AT)
    rows = file_series.read_files(layer, "sales", file_series.SALES_SCHEMA).collect()
    return [(a.status, a.rows_loaded, a.error_message) for a in attempts], sorted(tuple(r) for r in rows)


def test_columns_are_found_by_name(spark, tmp_path):
    layer = RawLayer(spark, str(tmp_path / "wh"))
    assert file_series.read_files(layer, "sales", file_series.SALES_SCHEMA).count() == 0
    attempts, rows = load(
        layer, tmp_path,
        a=HEADER + 'Ann,UK,"Serum, 5%\nnew",2021-01-01,1.5,2\nAnn,UK,"Serum, 5%\nnew",2021-01-01,1.5,2\n',
        b="DISCOUNT,BOXES SHIPPED,AMOUNT ($),DATE,PRODUCT,COUNTRY,SALES PERSON\n0,3,2.5,2021-02-01, Balm ,FR,Bo\n",
        c="Sales Person,Product,Date,Amount ($)\nCy,Balm,2021-03-01,9\n")
    a = ("Ann", "UK", "Serum, 5%\nnew", "2021-01-01", 1.5, 2, "a.csv")
    b = ("Bo", "FR", " Balm ", "2021-02-01", 2.5, 3, "b.csv")
    assert rows == [a, a, b]
    assert attempts[:2] == [("SUCCESS", 2, None), ("SUCCESS", 1, "ignored columns: discount")]
    assert attempts[2][:2] == ("FAILED", 0) and attempts[2][2].endswith("lacks country, boxes_shipped")

    attempts, rows = load(layer, tmp_path, a="Country,Product\nUK,Serum\n", b=HEADER + "Bo,FR,Balm,2021-02-01,many,3\n",
                          d=HEADER + "Di,UK,Soap,2021-04-01,1,1\n")
    assert [x[0] for x in attempts] == ["FAILED", "FAILED", "SUCCESS"]
    assert rows == [a, a, b, ("Di", "UK", "Soap", "2021-04-01", 1.0, 1, "d.csv")]
    log = audit_log.read_log(spark, layer.log_path).orderBy("id").collect()
    assert [r.source_file for r in log] == ["a.csv", "b.csv", "c.csv", "a.csv", "b.csv", "d.csv"]
