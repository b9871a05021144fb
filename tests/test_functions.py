import datetime as dt


from orderflow.functions import (
    date_format_class,
    is_blank,
    normalise_key,
    reason_label,
    seller_from_path,
    strict_date,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_strict_date_accepts_only_exact_real_dates(spark):
    values = ["2024-03-05", "2024-3-5", "05/03/2024", " 2024-03-05", "2024-03-05 10:00:00",
              "2024-02-30", "2024-01-32", "n/a", "", None, "2024-03-05\n", "2024-02-29"]
    got = [r[0] for r in one_column(spark, values).select(strict_date("v")).collect()]
    assert got == [dt.date(2024, 3, 5), None, None, None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29)]


def test_date_format_classes_in_order(spark):
    values = {
        None: "null", "": "blank", " \t\u00a0": "blank", "2024-03-05": "iso",
        "2024-02-30": "iso_impossible", " 2024-03-05 ": "padded", "2024-3-5": "unpadded",
        "05/03/2024": "day_first", "2024-03-05 10:11:12": "with_time", "TBD": "other",
        "2024-3-05": "unpadded", "2024-02-30 ": "other",
    }
    df = one_column(spark, list(values)).select("v", date_format_class("v").alias("c"))
    assert {r["v"]: r["c"] for r in df.collect()} == values


def test_blank_counts_no_break_space_as_white_space(spark):
    df = one_column(spark, [None, "", "  ", "\u00a0", "\t x", "x"])
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, True, False, False]


def test_reason_label_folds_case_and_spacing(spark):
    df = one_column(spark, ["  Wrong\u00a0 Item ", "wrong item", "DEFECTIVE", None, " \t", "Other: a,  b"])
    assert [r[0] for r in df.select(reason_label("v")).collect()] == [
        "wrong item", "wrong item", "defective", "unknown", "unknown", "other: a, b"]


def test_seller_and_key_helpers(spark):
    df = spark.createDataFrame(
        [("landing/orders/seller=S00017/orders_20240101_000000.csv", " o17\t"), ("landing/x.csv", None)],
        "p string, k string",
    )
    rows = df.select(seller_from_path("p"), normalise_key("k")).collect()
    assert rows[0][0] == "S00017" and rows[0][1] == "O17"
    assert rows[1][0] is None and rows[1][1] is None
