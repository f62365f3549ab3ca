"""Raw CSV exports: exact values, columns by name, and rows that don't fit the types."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.sources.exports import EXPORTS, load_export, load_order_exports
from orderlens.sources.tables import SCHEMAS

PAYMENTS = "payment_value,order_id,payment_type,note,payment_installments,payment_sequential\n"


def test_odd_text_and_numbers_survive(spark, tmp_path):
    text = ' Ótimo,  "bom"\r\nsim\n\n\\ 😀 \t'
    quoted = text.replace('"', '""')
    lines = [
        "order_id,review_id,review_comment_message,review_comment_title,review_score,review_creation_date,review_answer_timestamp",
        f'o1,r1,"{quoted}","",5,2018-01-02 00:00:00,2018-01-03 04:05:06.789012',
        'o2,r2,,"x\\",,2018-01-02,',
        "o3,r3,,,five,2018-01-02 00:00:00,",
        "o4,r4,a,b,1,2018-01-02 00:00:00,2018-01-02 00:00:00,surplus",
        "o5,r5,a",
        'o6,r6,a,b,1,2018-13-02 00:00:00,"2018-01-02 00:00:00"',
    ]
    (tmp_path / "order_reviews.csv").write_bytes(("\ufeff" + "\n".join(lines) + "\n").encode())
    out = str(tmp_path / "out")
    assert load_export(spark, str(tmp_path / "order_reviews.csv"), "order_reviews", out) == 4
    loaded = spark.read.parquet(f"{out}/order_reviews.parquet")
    assert loaded.columns == SCHEMAS["order_reviews"].names
    first, second = sorted(loaded.collect())
    assert first.review_comment_message == text and first.review_answer_timestamp == dt.datetime(2018, 1, 3, 4, 5, 6, 789012)
    assert tuple(second) == ("r2", "o2", None, "x\\", None, dt.datetime(2018, 1, 2), None)
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(r.raw_line.split(",")[0] for r in rejects) == ["o3", "o4", "o5", "o6"]


def test_decimals_and_unknown_columns(spark, tmp_path):
    (tmp_path / "order_payments.csv").write_text(PAYMENTS + '12.5,o1,boleto,"a,b",1,1\n-0.07,o2,,,0,2\n1.2.3,o3,voucher,,1,1\n')
    out = str(tmp_path / "out")
    assert load_export(spark, str(tmp_path / "order_payments.csv"), "order_payments", out) == 1
    got = {tuple(r) for r in spark.read.parquet(f"{out}/order_payments.parquet").collect()}
    assert got == {("o1", 1, "boleto", 1, Decimal("12.50")), ("o2", 2, None, 0, Decimal("-0.07"))}


def test_missing_column_is_named(spark, tmp_path):
    (tmp_path / "category_names.csv").write_text("product_category_name\nx\n")
    with pytest.raises(ValueError, match="product_category_name_english"):
        load_export(spark, str(tmp_path / "category_names.csv"), "category_names", str(tmp_path / "out"))


def test_report_counts_values_and_characters(spark, tmp_path):
    for name in EXPORTS:
        header = ",".join(SCHEMAS[name].names)
        (tmp_path / f"{name}.csv").write_text(header + "\n" + ('é,""\nab,c\n' if name == "category_names" else ""))
    report = {r.table_name: tuple(r)[1:] for r in load_order_exports(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert report == {name: (2, 3, 4, 0) if name == "category_names" else (0, 0, 0, 0) for name in EXPORTS}
