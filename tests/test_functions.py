"""Scalar parsers, codes, text cleaning and display formats on hand-worked values."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from trilha import functions as X


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_decimal_comma(spark):
    assert one(spark, X.decimal_comma("s"), "1234,50") == 1234.5
    assert one(spark, X.decimal_comma("s"), "-8,84") == -8.84
    assert one(spark, X.decimal_comma("s"), "12") == 12.0
    for bad in ["1.234,50", "1234.50", " 12", "abc"]:
        assert one(spark, X.decimal_comma("s"), bad) is None
        assert one(spark, X.amount_ok("s"), bad) is False
    assert one(spark, X.amount_ok("s"), None) is True


def test_day_first_date(spark):
    assert one(spark, X.day_first_date("s"), "01/02/2022") == datetime.date(2022, 2, 1)
    assert one(spark, X.day_first_date("s"), "1/2/2022") == datetime.date(2022, 2, 1)
    for bad in ["31/02/2022", "2022-02-01", "1/13/2022", "01/02/22"]:
        assert one(spark, X.day_first_date("s"), bad) is None
        assert one(spark, X.date_ok("s"), bad) is False


def test_issue_timestamp(spark):
    df = spark.createDataFrame([("01/02/2022", "15:04"), ("01/02/2022", None), (None, "10:00"),
                                ("01/02/2022", "24:00")], "d string, t string")
    rows = df.select(X.issue_timestamp("d", "t").alias("ts"), X.timestamp_ok("d", "t").alias("ok")).collect()
    assert rows[0]["ts"] == datetime.datetime(2022, 2, 1, 15, 4) and rows[0]["ok"]
    assert rows[1]["ts"] is None and rows[1]["ok"]
    assert rows[2]["ts"] is None and rows[2]["ok"]
    assert rows[3]["ts"] is None and not rows[3]["ok"]


def test_flags_and_codes(spark):
    assert one(spark, X.flag("s", "SIM"), "SIM") is True
    assert one(spark, X.flag("s", "SIM"), "Sim") is False
    assert one(spark, X.flag("s", "SIM"), None) is False
    assert one(spark, X.status_code("s"), "Não realizada") == "NAO_REALIZADA"
    assert one(spark, X.enum_code("s"), "Veículo Próprio") == "VEICULO_PROPRIO"
    assert one(spark, X.enum_code("s"), " Aéreo") == "_AEREO"
    assert one(spark, X.payment_type_code("s"), "Serviço correlato: seguro") == "SERVICO_CORRELATO_SEGURO"
    assert one(spark, X.payment_type_code("s"), "Diárias") == "DIARIAS"


def test_clean_text(spark):
    # made-up justification text for the test
    text = "<b>Reunião</b> às 14h, ver https://a.br/x"
    assert one(spark, X.clean_text("s"), text) == "reuniao as h ver https a br x"
    assert one(spark, X.clean_text("s"), "1234 !!") == ""
    assert one(spark, X.clean_text("s"), None) is None
    assert one(spark, X.clean_text("s"), "Nº 5ª ÆSIR straße") == "no a aesir strasse"
    once = one(spark, X.clean_text("s"), "<i>Ação</i>\nURGENTE <não fecha")
    assert one(spark, X.clean_text("s"), once) == once


def test_place_label_and_formats(spark):
    df = spark.createDataFrame([("Lisboa", None, "Portugal")], "c string, s string, p string")
    assert df.select(X.place_label("c", "s", "p")).first()[0] == "Lisboa -  - Portugal"
    ts = spark.createDataFrame([(datetime.datetime(2022, 1, 2, 15, 4),)], "t timestamp_ntz")
    assert ts.select(X.format_timestamp("t")).first()[0] == "02/01/2022 03:04:00"
    assert ts.select(X.format_date(F.col("t").cast("date"))).first()[0] == "02/01/2022"
