"""Jobs for the landed workbooks, the incremental load and the lookup sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.jobs.inputs import CAR_MAKER_SQL, ISO_DATE_SQL, SHIP_DATE_SQL, YEAR_FOLDER_SQL, table, tables
from tariffline.operators import incremental, matching
from tariffline.operators.filters import exclude_car_makers
from tariffline.plans import load
from tariffline.sources import catalog, suppliers, workbooks
from tariffline.session import new_run_dir
from tariffline.sources.history import read_history_valid
from tariffline.sources.reports import write_counts
from tariffline.sources.tables import stored


def scan_year_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The workbooks the load reads: files lying directly inside a year folder 2021-2026."""
    return workbooks.scan_year_folders(table(spark, base_dir, "workbook_files"))


SCAN_YEAR_FOLDERS_SQL = f"""
SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1)::INT AS year FROM workbook_files
WHERE {YEAR_FOLDER_SQL.format(col='file_path')}"""


def workbook_missing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed workbook, the allow-listed source headers it lacks and their fill value."""
    return workbooks.missing_columns(table(spark, base_dir, "workbook_files"))


WORKBOOK_MISSING_COLUMNS_SQL = f"""
WITH allowed(h) AS (VALUES ('海关编码'), ('详细产品名称'), ('日期'), ('印度进口商'), ('数量单位'), ('数量'),
  ('美元总金额'), ('美元单价'), ('卢比总金额'), ('卢比单价'), ('成交外币金额'), ('成交外币单价'), ('币种'),
  ('国外出口商'), ('产品描述'), ('进口商地址'), ('原产国')),
w AS (SELECT file_path, list_transform(headers, lambda x: trim(x)) AS hs FROM workbook_files
      WHERE {YEAR_FOLDER_SQL.format(col='file_path')})
SELECT file_path, h AS missing_header, CASE WHEN h = '原产国' THEN '' END AS fill
FROM w, allowed WHERE NOT list_contains(hs, h)"""


def translate_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workbook's headers with the English column names they are renamed to."""
    return workbooks.translate_headers(table(spark, base_dir, "workbook_files"))


TRANSLATE_HEADERS_SQL = """
WITH t(header, column_name) AS (VALUES
  ('海关编码', 'HS_Code'),
  ('详细产品名称', 'Detailed_Description'),
  ('日期', 'Date'),
  ('印度进口商', 'Indian_Importer'),
  ('数量单位', 'Quantity_Units'),
  ('数量', 'Quantity'),
  ('美元总金额', 'Total_Dollar_Amount'),
  ('美元单价', 'USD_Unit_Price'),
  ('卢比总金额', 'Total_Rupees_Amount'),
  ('卢比单价', 'Rupees_Unit_Price'),
  ('成交外币金额', 'Trans_Amount_Foreign_Currency'),
  ('成交外币单价', 'Trans_Unit_Price_Foreign_Currency'),
  ('币种', 'Currency'),
  ('月度', 'Monthly'),
  ('国外出口商', 'Foreign_Exporter'),
  ('原产国', 'Origin_Country'),
  ('产销洲', 'Export_Continent'),
  ('印度目的港', 'Entry_Port'),
  ('国外装货港', 'Shipping_Port'),
  ('产品描述', 'Product_Description'),
  ('卢比总税费', 'Rupees_Total_Taxes'),
  ('关单号', 'Customer_Order_Number'),
  ('印度港口代码', 'Indian_Port_Code'),
  ('运输方式', 'Transport_Method'),
  ('报关行', 'Transport_Company'),
  ('报关行代码', 'Transport_Company_Code'),
  ('进口商地址', 'Importer_Address'),
  ('进口商邮编', 'Importer_Zip_Code'),
  ('进口商企业编码', 'Importer_Company_Code'),
  ('进口商城市', 'Importer_City'),
  ('出口商地址', 'Exporter_Address'),
  ('合同号', 'Contract_No'),
  ('进出口', 'Import_Or_Export')),
a(h) AS (VALUES
  ('海关编码'), ('详细产品名称'), ('日期'), ('印度进口商'), ('数量单位'), ('数量'), ('美元总金额'), ('美元单价'), ('卢比总金额'), ('卢比单价'),
  ('成交外币金额'), ('成交外币单价'), ('币种'), ('国外出口商'), ('产品描述'), ('进口商地址'), ('原产国')),
cells AS (SELECT file_path, generate_subscripts(headers, 1) AS position, unnest(headers) AS header FROM workbook_files)
SELECT c.file_path, c.position::INT AS position, c.header, coalesce(t.column_name, trim(c.header)) AS column_name,
  t.column_name IS NOT NULL AS translated, trim(c.header) IN (SELECT h FROM a) AS allowed
FROM cells c LEFT JOIN t ON t.header = trim(c.header)"""


def ingest_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed shipments table of the workbooks lying directly in a year folder, written with its counts."""
    t, folder = tables(spark, base_dir, "workbook_files", "shipments"), new_run_dir(spark, "ingest_workbooks")
    rows = stored(workbooks.ingest_workbooks(t["workbook_files"], t["shipments"], flag_unreadable=True), f"{folder}/shipments")
    write_counts(spark, f"{folder}/counts", rows.agg(
        F.count("*").alias("rows"), F.count_if("unreadable_date").alias("unreadable_date_rows"),
        F.count_if(F.col("Date").isNull() & ~F.col("unreadable_date")).alias("undated_rows")).first().asDict())
    return rows.drop("unreadable_date")


INGEST_WORKBOOKS_SQL = f"""
WITH flags AS (SELECT file_path, list_contains(list_transform(headers, lambda x: trim(x)), '原产国') AS has_origin
               FROM workbook_files)
SELECT source_file, HS_Code, coalesce(Detailed_Description, '') AS Detailed_Description,
  {SHIP_DATE_SQL} AS Date, Indian_Importer, Quantity_Units, Quantity, Total_Dollar_Amount, USD_Unit_Price,
  Total_Rupees_Amount, Rupees_Unit_Price, Trans_Amount_Foreign_Currency, Trans_Unit_Price_Foreign_Currency,
  Currency, Foreign_Exporter, Product_Description, Importer_Address,
  CASE WHEN coalesce(f.has_origin, true) THEN Origin_Country ELSE '' END AS Origin_Country
FROM shipments s LEFT JOIN flags f ON s.source_file = f.file_path
WHERE {YEAR_FOLDER_SQL.format(col='source_file')}"""


def load_new_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-folder rows without car makers, dated after the history's latest valid date, written with what was skipped."""
    t, folder = tables(spark, base_dir, "workbook_files", "shipments", "history"), new_run_dir(spark, "load_new_batch")
    loaded = load.load_new_batch(t["workbook_files"], t["shipments"], t["history"])
    rows = stored(loaded.new_rows, f"{folder}/new_rows")
    write_counts(spark, f"{folder}/counts", loaded.counts.get)
    return rows


LOAD_NEW_BATCH_SQL = f"""
WITH h AS (SELECT max({ISO_DATE_SQL}) AS mark FROM history),
i AS ({INGEST_WORKBOOKS_SQL})
SELECT i.* FROM i, h WHERE NOT {CAR_MAKER_SQL} AND (h.mark IS NULL OR i.Date > h.mark)"""


def decode_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of the landed spreadsheet files, read from their bytes; files that are no workbook are listed apart."""
    files = table(spark, base_dir, "workbook_contents").select("file_path", "modified_at", "content")
    return load.ingest_files(files, new_run_dir(spark, "decode_workbooks")).rows.select(*schemas.INGESTED_FIELDS)


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed workbook, rows the load never picks up because they are dated too early."""
    t = tables(spark, base_dir, "workbook_files", "shipments", "history")
    raw = workbooks.ingest_workbooks(t["workbook_files"], t["shipments"])
    mark = incremental.latest_date(read_history_valid(t["history"]))
    d = F.col("Date")
    return raw.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d <= mark).alias("late_rows"),
        F.count_if(d.isNull()).alias("undated_rows"))


LATE_ROWS_REPORT_SQL = f"""
WITH h AS (SELECT max({ISO_DATE_SQL}) AS mark FROM history),
s AS (SELECT source_file, {SHIP_DATE_SQL} AS d FROM shipments WHERE {YEAR_FOLDER_SQL.format(col='source_file')})
SELECT source_file AS file_path, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE d <= h.mark)::BIGINT AS late_rows, count(*) FILTER (WHERE d IS NULL)::BIGINT AS undated_rows
FROM s, h GROUP BY source_file"""


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of each stage of the incremental load, as one row."""
    t = tables(spark, base_dir, "workbook_files", "shipments", "history")
    return load.stage_counts(t["workbook_files"], t["shipments"], t["history"])


STAGE_COUNTS_SQL = f"""
WITH h AS (SELECT count(*)::BIGINT AS history_rows, count({ISO_DATE_SQL})::BIGINT AS valid_history_rows,
                  max({ISO_DATE_SQL}) AS mark FROM history),
s AS (SELECT {SHIP_DATE_SQL} AS d, Quantity, {CAR_MAKER_SQL} AS car FROM shipments
      WHERE {YEAR_FOLDER_SQL.format(col='source_file')})
SELECT h.history_rows, h.valid_history_rows, count(*)::BIGINT AS raw_rows,
  count(*) FILTER (WHERE car)::BIGINT AS car_maker_rows,
  count(*) FILTER (WHERE NOT car AND d > h.mark)::BIGINT AS new_rows,
  count(*) FILTER (WHERE NOT car AND d <= h.mark)::BIGINT AS skipped_rows,
  count(*) FILTER (WHERE NOT car AND d IS NULL)::BIGINT AS undated_rows,
  count(*) FILTER (WHERE NOT car AND d > h.mark AND Quantity <= 0)::BIGINT AS nonpositive_new_rows
FROM s, h GROUP BY h.history_rows, h.valid_history_rows"""


def split_increment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments dated strictly after the latest valid history date (the high-water mark)."""
    ships = workbooks.standardize_shipments(table(spark, base_dir, "shipments"))
    hist = read_history_valid(table(spark, base_dir, "history"))
    return incremental.split_increment(ships, hist).select("source_file", "Date")


SPLIT_INCREMENT_SQL = f"""
WITH h AS (SELECT max({ISO_DATE_SQL}) AS mark FROM history)
SELECT source_file, {SHIP_DATE_SQL} AS Date FROM shipments, h
WHERE h.mark IS NULL OR {SHIP_DATE_SQL} > h.mark"""


def replay_last_month(spark: SparkSession, base_dir: str, drop_boundary: bool = False) -> DataFrame:
    """A rerun without new data: the last month of ingested rows as new, the history cut before it."""
    t = tables(spark, base_dir, "workbook_files", "shipments", "history")
    raw = exclude_car_makers(workbooks.ingest_workbooks(t["workbook_files"], t["shipments"]))
    hist = read_history_valid(t["history"])
    new, old = incremental.replay_last_month(raw, hist, drop_boundary=drop_boundary)
    cols = ["Date", "Foreign_Exporter", "Total_Dollar_Amount"]
    return (new.select(F.lit("new").alias("side"), *cols)
            .unionByName(old.select(F.lit("history").alias("side"), *cols)))


REPLAY_LAST_MONTH_SQL = f"""
WITH raw AS (SELECT {SHIP_DATE_SQL} AS Date, Foreign_Exporter, Total_Dollar_Amount FROM shipments
             WHERE {YEAR_FOLDER_SQL.format(col='source_file')} AND NOT {CAR_MAKER_SQL}),
c AS (SELECT (max(Date) - INTERVAL 1 MONTH)::DATE AS cut FROM raw),
h AS (SELECT {ISO_DATE_SQL} AS Date, Foreign_Exporter, Total_Dollar_Amount FROM history)
SELECT 'new' AS side, raw.* FROM raw, c WHERE raw.Date > c.cut
UNION ALL
SELECT 'history' AS side, h.* FROM h, c WHERE h.Date IS NOT NULL AND h.Date <= c.cut"""


def supplier_alias_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide supplier sheet as one row per supplier and exporter alias."""
    return suppliers.supplier_alias_list(table(spark, base_dir, "supplier_aliases"))


SUPPLIER_ALIAS_LIST_SQL = """
WITH long AS (UNPIVOT supplier_aliases ON COLUMNS(* EXCLUDE (sheet_row)) INTO NAME col VALUE cell),
labels AS (SELECT col, cell AS supplier FROM long WHERE sheet_row = 3)
SELECT l.supplier, (b.sheet_row - 3)::INT AS position, b.cell AS alias
FROM long b JOIN labels l ON b.col = l.col WHERE b.sheet_row > 3"""


def read_model_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model catalog with blank details and rule fields made neutral."""
    return catalog.read_model_catalog(table(spark, base_dir, "model_catalog"))


READ_MODEL_CATALOG_SQL = """
SELECT catalog_order, company, model_family, coalesce(model_details, '') AS model_details, compressor_type,
  compressor_family, coalesce(parts_characters, '') AS parts_pattern, coalesce(min_unit_price, 0)::DOUBLE AS min_price
FROM model_catalog"""


def index_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's catalog patterns in the order the matcher tries them."""
    return matching.index_catalog(table(spark, base_dir, "model_catalog"))


INDEX_CATALOG_SQL = """
SELECT company, row_number() OVER (PARTITION BY company ORDER BY length(model_family) DESC, catalog_order)::INT AS rank,
  catalog_order, model_family, coalesce(model_details, '') AS model_details
FROM model_catalog"""

