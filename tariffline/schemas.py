"""Column lists of the shipment, history and report tables."""

# The seventeen shipment fields, in the order of the standard extract.
SHIPMENT_FIELDS = (
    "HS_Code", "Detailed_Description", "Date", "Indian_Importer", "Quantity_Units", "Quantity",
    "Total_Dollar_Amount", "USD_Unit_Price", "Total_Rupees_Amount", "Rupees_Unit_Price",
    "Trans_Amount_Foreign_Currency", "Trans_Unit_Price_Foreign_Currency", "Currency",
    "Foreign_Exporter", "Product_Description", "Importer_Address", "Origin_Country",
)

# Columns the enrichment adds.
ENRICHMENT_FIELDS = (
    "Total_Euro_Amount", "Euros_Unit_Price", "Competitor", "models", "comp_types", "comp_family",
)

# The twenty-five history columns.
HISTORY_FIELDS = SHIPMENT_FIELDS + ENRICHMENT_FIELDS + ("Year", "Month")

# Types of the history columns.
HISTORY_TYPES = {
    "HS_Code": "bigint", "Date": "date", "Quantity": "double", "Total_Dollar_Amount": "bigint",
    "USD_Unit_Price": "bigint", "Total_Rupees_Amount": "bigint", "Rupees_Unit_Price": "bigint",
    "Trans_Amount_Foreign_Currency": "double", "Trans_Unit_Price_Foreign_Currency": "double",
    "Total_Euro_Amount": "bigint", "Euros_Unit_Price": "bigint", "Year": "int", "Month": "int",
}  # all others are strings

# Columns of the published period report, in order.
REPORT_FIELDS = (
    "Year", "Month", "Competitor", "comp_types", "comp_family", "models", "Indian_Importer",
    "Detailed_Description", "Total_Dollar_Amount", "USD_Unit_Price", "Total_Euro_Amount",
    "Euros_Unit_Price", "Total_Rupees_Amount", "Rupees_Unit_Price", "Quantity", "Currency",
)

# Columns of the notebook's shorter report.
NOTEBOOK_REPORT_FIELDS = (
    "Year", "Month", "Competitor", "comp_types", "comp_family", "models", "Indian_Importer",
    "Detailed_Description", "Total_Euro_Amount", "Total_Rupees_Amount", "Quantity",
)

# Ingested shipments: the source workbook followed by the typed fields.
INGESTED_FIELDS = ("source_file",) + SHIPMENT_FIELDS

# Drift output columns.
DRIFT_FIELDS = (
    "Competitor", "models",
    "Quantity_mean_old", "Quantity_std_old",
    "Total_Dollar_Amount_mean_old", "Total_Dollar_Amount_std_old",
    "Quantity_mean_new", "Total_Dollar_Amount_mean_new",
)
