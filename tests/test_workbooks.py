"""Workbook listing, header handling and supplier sheet, on files and rows built here."""

import os

from tariffline.sources.suppliers import supplier_alias_list
from tariffline.sources.workbooks import (list_landing_folder, missing_columns, scan_year_folders,
                                          translate_headers)


def _workbooks(spark):
    allowed = ["海关编码", "详细产品名称", "日期", "印度进口商", "数量单位", "数量", "美元总金额", "美元单价",
               "卢比总金额", "卢比单价", "成交外币金额", "成交外币单价", "币种", "国外出口商", "产品描述",
               "进口商地址"]
    return spark.createDataFrame([
        ("2024/a.xlsx", allowed + ["原产国 "]),
        ("2025/b.XLS", allowed[:-1] + ["月度"]),
        ("2024/archive/c.xlsx", allowed),
        ("2020/d.xlsx", allowed),
    ], "file_path string, headers array<string>")


def test_scan_year_folders(spark):
    got = sorted(tuple(r) for r in scan_year_folders(_workbooks(spark)).collect())
    assert got == [("2024/a.xlsx", 2024), ("2025/b.XLS", 2025)]


def test_missing_columns_trim_headers(spark):
    got = sorted(tuple(r) for r in missing_columns(_workbooks(spark)).collect())
    assert got == [("2025/b.XLS", "原产国", ""), ("2025/b.XLS", "进口商地址", None)]


def test_translate_headers(spark):
    rows = translate_headers(_workbooks(spark)).where("file_path = '2024/a.xlsx' and position = 17").collect()
    assert [(r["header"], r["column_name"], r["translated"], r["allowed"]) for r in rows] == [
        ("原产国 ", "Origin_Country", True, True)]
    extra = translate_headers(_workbooks(spark)).where("file_path = '2025/b.XLS' and header = '月度'").first()
    assert (extra["column_name"], extra["allowed"]) == ("Monthly", False)


def test_list_landing_folder(spark, scratch_dir):
    for folder in ("2024", "2020", "2024/archive"):
        os.makedirs(f"{scratch_dir}/{folder}")
        with open(f"{scratch_dir}/{folder}/file.xlsx", "w") as fh:
            fh.write("x")
    got = [r["file_path"] for r in list_landing_folder(spark, scratch_dir).collect()]
    assert got == ["2024/file.xlsx"]
    empty = f"{scratch_dir}/none"
    os.makedirs(empty)
    assert list_landing_folder(spark, empty).count() == 0


def test_supplier_sheet_to_aliases(spark):
    # made-up supplier sheet: a title row, a blank row, labels, then aliases
    sheet = spark.createDataFrame([
        (1, "Title", None, None), (2, None, None, None), (3, "Acme", "Beta", None),
        (4, "ACME ONE", "BETA X", "ORPHAN"), (5, None, "BETA X", None)],
        "sheet_row int, c01 string, c02 string, c03 string")
    got = sorted(tuple(r) for r in supplier_alias_list(sheet).collect())
    assert got == [("Acme", 1, "ACME ONE"), ("Beta", 1, "BETA X"), ("Beta", 2, "BETA X")]


def test_rename_columns_ignores_absent_entries(spark):
    from tariffline.sources.workbooks import rename_columns
    df = spark.createDataFrame([(1, "x", "y")], "`海关编码` bigint, `日期` string, `other` string")
    assert rename_columns(df).columns == ["HS_Code", "Date", "other"]
