"""Workbook decoding round trip: xlsx files written here are read back by the distributed reader."""

import os
import zipfile
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from tariffline.plans.load import ingest_landing_folder
from tariffline.sources.excel import _text, read_workbooks, workbook_files_of
from tariffline.sources.workbooks import align_shipments, workbook_flags

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
      'content-types"><Default Extension="xml" ContentType="application/xml"/></Types>')
BOOK = ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
RELS = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        'Target="worksheets/data.xml"/></Relationships>')


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, rows, header_row=8):
    """A minimal workbook: title rows, the header on ``header_row``, then data (shared and inline strings)."""
    shared, index = [], {}
    xml_rows = []
    all_rows = [["Made-up extract for tests"]] + [[] for _ in range(header_row - 2)] + rows
    for r, row in enumerate(all_rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif c % 2:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                k = index.setdefault(v, len(shared))
                if k == len(shared):
                    shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{k}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    sst = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared) + "</sst>")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/data.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


HEAD = ["海关编码", "详细产品名称", "日期", "印度进口商", "数量单位", "数量", "美元总金额", "美元单价", "卢比总金额",
        "卢比单价", "成交外币金额", "成交外币单价", "币种", "国外出口商", "产品描述", "进口商地址"]


def _row(desc, date, unit, qty, exporter):
    return [84143000, desc, date, "IMPORTER 1", unit, qty, 1000, 500, 83000, 41500, 1000.5, 500.25, "USD",
            exporter, "COMPRESSOR", "ADDR 1"]


def test_round_trip(spark, scratch_dir):
    base = f"{scratch_dir}/landing"
    write_xlsx(f"{base}/2024/a.xlsx", [HEAD + ["原产国 "], _row("screw comp csh9573", "2024/7/3", "KGS ", 2,
                                                                  "Bitzer Works") + ["GERMANY"],
                                       _row("gasket", "2024/07/30", "NOS", -1, "Oxford Bitzer Ltd") + [""]])
    reordered = [HEAD[5], HEAD[0], "月度"] + [h for i, h in enumerate(HEAD) if i not in (0, 5)]
    write_xlsx(f"{base}/2025/b.xlsx", [reordered, [3, 84148011, "2025-01"] +
                                       [v for i, v in enumerate(_row("plain unit", "2025/1/2", None, 3, None))
                                        if i not in (0, 5)]])
    write_xlsx(f"{base}/2025/archive/c.xlsx", [HEAD, _row("x", "2025/1/2", "SET", 1, "Y")])
    rows = read_workbooks(spark, f"{base}/{{2024,2025}}/*.xlsx")
    got = {(r["source_file"], r["Detailed_Description"]): r for r in rows.collect()}
    assert set(got) == {("2024/a.xlsx", "screw comp csh9573"), ("2024/a.xlsx", "gasket"),
                        ("2025/b.xlsx", "plain unit")}
    a = got[("2024/a.xlsx", "screw comp csh9573")]
    assert (a["HS_Code"], a["Quantity"], a["Quantity_Units"], a["Origin_Country"], a["Date"]) == (
        84143000, 2, "KGS ", "GERMANY", "2024/7/3")
    assert (a["Trans_Amount_Foreign_Currency"], a["Total_Rupees_Amount"]) == (1000.5, 83000)
    b = got[("2025/b.xlsx", "plain unit")]
    assert (b["HS_Code"], b["Quantity"], b["Origin_Country"], b["Quantity_Units"], b["Foreign_Exporter"]) == (
        84148011, 3, "", None, None)
    files = {r["file_path"]: r for r in workbook_files_of(rows).collect()}
    assert files["2024/a.xlsx"]["n_rows"] == 2 and files["2024/a.xlsx"]["headers"][-1] == "原产国 "
    typed = align_shipments(rows.drop("headers"), workbook_flags(workbook_files_of(rows)))
    dates = {r["Detailed_Description"]: r["Date"].isoformat() for r in typed.collect()}
    assert dates == {"screw comp csh9573": "2024-07-03", "gasket": "2024-07-30", "plain unit": "2025-01-02"}
    origins = {r["source_file"]: r["Origin_Country"] for r in typed.where(F.col("Quantity") > 0).collect()}
    assert origins == {"2024/a.xlsx": "GERMANY", "2025/b.xlsx": ""}


def test_header_row_detection(spark, scratch_dir):
    write_xlsx(f"{scratch_dir}/2026/d.xlsx", [HEAD, _row("scroll zr144", "2026/1/5", "SET", 1, "Copeland")],
               header_row=4)
    rows = read_workbooks(spark, f"{scratch_dir}/2026/*.xlsx", header_row=None).collect()
    assert [(r["Detailed_Description"], r["Quantity_Units"]) for r in rows] == [("scroll zr144", "SET")]


def test_landing_folder_lists_what_is_no_workbook(spark, scratch_dir):
    base = f"{scratch_dir}/landing"
    write_xlsx(f"{base}/2024/a.xlsx", [HEAD, _row("screw comp", "2024/7/3", "NOS", 2, "Bitzer Works"), _row(None, "2024/7/45", "NOS", 2, None),
                                       _row("", None, "NOS", 1, "")])
    write_xlsx(f"{base}/2024/long.xlsx", [HEAD, *[_row(f"line {i}", "2024/7/3", "NOS", 2, "Danfoss") for i in range(300)]])
    write_xlsx(f"{base}/2020/old.xlsx", [HEAD, _row("old", "2020/7/3", "NOS", 2, "Bitzer Works")])
    write_xlsx(f"{base}/2024/archive/x.xlsx", [HEAD, _row("archived", "2024/7/3", "NOS", 2, "Bitzer Works")])
    write_xlsx(f"{base}/2025/other.xlsx", [["Quarterly notes"], ["nothing of use"]])
    with open(f"{base}/2024/long.xlsx", "rb") as fh:
        whole = fh.read()
    at = whole.index(b"<sheetData>") + 40_000  # inside the sheet, which is stored uncompressed
    # deliberately damaged files, made up for the test
    for name, content in {"cut.xlsx": whole[:2000], "flipped.xlsx": whole[:at] + b"<<<" + whole[at + 3:], "~$a.xlsx": b"\x06broker",
                          "old.xls": b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"}.items():
        with open(f"{base}/2025/{name}", "wb") as fh:
            fh.write(content)
    got = ingest_landing_folder(spark, base, f"{scratch_dir}/run")
    rows = {(r.source_file, r.Detailed_Description): r for r in got.rows.where("source_file <> '2024/long.xlsx'").collect()}
    assert set(rows) == {("2024/a.xlsx", "screw comp"), ("2024/a.xlsx", "")}
    assert rows["2024/a.xlsx", "screw comp"].Origin_Country == "" and got.rows.count() == 303
    assert {r.source_file for r in got.rejected.collect()} == {
        f"2025/{n}" for n in ("cut.xlsx", "flipped.xlsx", "~$a.xlsx", "old.xls", "other.xlsx")}
    counts = {r.measure: r.rows for r in spark.read.parquet(f"{scratch_dir}/run/counts").collect()}
    assert counts == {"lines": 303, "unreadable_date_lines": 1, "undated_lines": 1, "rejected_files": 5}


def test_formatted_text_leaves_out_phonetic_guides():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    runs = ET.fromstring(f"<si {ns}><r><t>co</t></r><r><t>mp</t></r><rPh sb='0' eb='1'><t>guide</t></rPh></si>")
    assert _text(runs) == "comp"


def test_serial_number_dates(spark, scratch_dir):
    # 45476 is 2024-07-03 as a spreadsheet serial date
    write_xlsx(f"{scratch_dir}/2024/s.xlsx", [HEAD, _row("serial date", 45476, "SET", 1, "Danfoss"),
                                              _row("text date", "2024/7/4", "SET", 1, "Danfoss")])
    got = {r["Detailed_Description"]: r["Date"] for r in read_workbooks(spark, f"{scratch_dir}/2024/*.xlsx").collect()}
    assert got == {"serial date": "2024/7/3", "text date": "2024/7/4"}


def test_formula_cells_use_their_cached_values(scratch_dir):
    from tariffline.sources.excel import sheet_rows
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             '<sheetData><row r="1"><c r="A1"><f>1+1</f><v>2</v></c><c r="C1" t="str"><f>"a"&amp;"b"</f>'
             '<v>ab</v></c><c r="D1" t="b"><v>1</v></c></row></sheetData></worksheet>')
    path = f"{scratch_dir}/f.xlsx"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/data.xml", sheet)
    with open(path, "rb") as fh:
        rows = list(sheet_rows(fh.read()))
    assert rows == [(1, ["2", None, "ab", "1"])]
