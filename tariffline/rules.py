"""Business rules: the fixed lists and tables the enrichment applies.

The values here must stay exactly as they are for results to agree with the
published history; the operators compile them into Spark expressions.
"""

# Competitor attribution: label and exporter-name aliases, in priority order.
# The first label with any alias contained in the upper-cased exporter wins.
COMPETITOR_RULES = (
    ("Frascold", ("FRASCOLD",)),
    ("MYCOM", ("MAYEKAWA",)),
    ("Snowman", ("FUJIAN", "SRM", "SNOWMAN")),
    ("Hanbell", ("HANBELL", "COMER")),
    ("Fu Sheng", ("FU SHENG", "FUSHENG")),
    ("Daikin", ("DAIKIN",)),
    ("J&E Hall", ("J&E", "J & E")),
    ("GEA", ("GEAREFRIG", "GEA REFRIG")),
    ("Dorin", ("DORIN",)),
    ("Bock", ("BOCK",)),
    ("Danfoss", ("DANFOSS",)),
    ("Copeland/Emerson", ("EMERSON", "COPELAND")),
    ("BITZER", ("BITZER",)),
    ("Siam", ("SIAM",)),
    ("Invotech", ("INVOTECH",)),
)
OTHER_COMPETITOR = "Other"

# Car makers whose exporters are not compressor suppliers (case-insensitive substrings).
CAR_MAKERS = ("MERCEDES", "DAIMLER", "VOLVO", "TOYOTA", "FORD", "HYUNDAI", "JAGUAR")

# Keyword compressor types, in priority order: (keyword in the upper-cased text, label).
KEYWORD_TYPES = (
    ("RECIP", "Recip"),
    ("SCROLL", "Scroll"),
    ("SCREW", "Screw"),
    ("ROTARY", "Rotary"),
)

# Bock part numbers rewritten to model family codes, applied in this order.
BOCK_CODE_REWRITES = (
    ("14057", " FEX "),
    ("14056", " FKX "),
    ("20250", " FKX "),
    ("20071", " FKX "),
    ("11712", " F16 "),
    ("11702", " F16 "),
    ("11700", " F16 "),
    ("144", " HG "),
)
BOCK = "Bock"
BITZER = "BITZER"

# Recoding of catalog type + keyword type into one compressor type.
TYPE_RECODING = {
    "RecipRecip": "Recip",
    "ScrewScrew": "Screw",
    "ScrollScroll": "Scroll",
    "ScrollScrew": "Scroll",
    "RecipScrew": "Recip",
    "ScrollRecip": "Scroll",
    "ScrewRecip": "Screw",
    "ScrewScroll": "Screw",
    "RecipScroll": "Recip",
    "RecipRotary": "Recip",
    "ScrewRotary": "Screw",
    "ScrollRotary": "Scroll",
    "Open-typeRecip": "Open-type",
    "Open-typeScrew": "Open-type",
    "Open-typeScroll": "Open-type",
    "ACPScrew": "ACP",
    "ACPRecip": "ACP",
    "ACPScroll": "ACP",
    "": "Unknown Type",
    " ": "Unknown Type",
}

# Sentinel labels of the matcher and the type columns.
UNKNOWN_TYPE = "Unknown Type"
UNKNOWN_MODEL = "Unknown_Model"
UNKNOWN_COMPANY = "Unknown_Company"
UNKNOWN_FAMILY = "Unknown_Family"

# Notebook option: (competitor, type) classifications considered unreliable.
TYPE_OVERRIDES = (("Danfoss", "Recip"), ("Bock", "Screw"))

# Weight units whose quantities are replaced by a group median.
WEIGHT_UNITS = ("KGS", "KGS ")
# Units exempt from the EUR unit-price floor (by default; the full rebuild also exempts "KGS ").
PRICE_FLOOR_EXEMPT_UNITS = ("KGS",)
NOTEBOOK_EXEMPT_UNITS = ("KGS", "KGS ")
PRICE_FLOOR_EUR = 90

# Domain words the token matcher skips besides the dictionary words.
DOMAIN_WORDS = ("Screw", "Compressor", "Comp", "Compresor", "Recip", "Rotary", "Centrifugal")

# Year folders the load reads workbooks from.
YEAR_FOLDERS = ("2021", "2022", "2023", "2024", "2025", "2026")

# Source header -> column name dictionary for the broker workbooks.
HEADER_TRANSLATIONS = {
    "海关编码": "HS_Code",
    "详细产品名称": "Detailed_Description",
    "日期": "Date",
    "印度进口商": "Indian_Importer",
    "数量单位": "Quantity_Units",
    "数量": "Quantity",
    "美元总金额": "Total_Dollar_Amount",
    "美元单价": "USD_Unit_Price",
    "卢比总金额": "Total_Rupees_Amount",
    "卢比单价": "Rupees_Unit_Price",
    "成交外币金额": "Trans_Amount_Foreign_Currency",
    "成交外币单价": "Trans_Unit_Price_Foreign_Currency",
    "币种": "Currency",
    "月度": "Monthly",
    "国外出口商": "Foreign_Exporter",
    "原产国": "Origin_Country",
    "产销洲": "Export_Continent",
    "印度目的港": "Entry_Port",
    "国外装货港": "Shipping_Port",
    "产品描述": "Product_Description",
    "卢比总税费": "Rupees_Total_Taxes",
    "关单号": "Customer_Order_Number",
    "印度港口代码": "Indian_Port_Code",
    "运输方式": "Transport_Method",
    "报关行": "Transport_Company",
    "报关行代码": "Transport_Company_Code",
    "进口商地址": "Importer_Address",
    "进口商邮编": "Importer_Zip_Code",
    "进口商企业编码": "Importer_Company_Code",
    "进口商城市": "Importer_City",
    "出口商地址": "Exporter_Address",
    "合同号": "Contract_No",
    "进出口": "Import_Or_Export",
}

# Source headers the load keeps, in sheet order of the standard extract.
ALLOWED_HEADERS = (
    "海关编码", "详细产品名称", "日期", "印度进口商", "数量单位", "数量",
    "美元总金额", "美元单价", "卢比总金额", "卢比单价", "成交外币金额",
    "成交外币单价", "币种", "国外出口商", "产品描述", "进口商地址", "原产国",
)
ORIGIN_COUNTRY_HEADER = "原产国"

# Quality review lists.
# Exporter names of the twenty major manufacturers (case-insensitive substrings).
MAJOR_EXPORTER_NAMES = (
    "Bock", "Danfoss", "Mayekawa", "Dorin", "Fujian", "SRM", "Comer", "Fu Sheng",
    "Daikin", "J&E", "J & E", "GEA", "Frascold", "Hanbell", "Snowman", "Emerson",
    "Copeland", "Bitzer", "Siam", "Invotech",
)
MAJOR_EXPORTER_HS_CODES = (84143000, 84148011)
# Tariff codes of the compressor lines.
MAIN_HS_CODES = (84143000, 84148011, 84148019)
# Siam model codes the analysts expect in descriptions.
SIAM_MODEL_CODES = ("ANB", "AN6", "RE", "LNB", "SNB", "TNB")
# Danfoss centrifugal model codes reviewed as one product line.
DANFOSS_CENTRIFUGAL_CODES = (
    "TTS300", "TTS350", "TTS400", "TTS450", "TGS230", "TGS310", "TGS380", "TGS390",
    "TGS490", "TTH375", "TGH285", "VTX1600",
)
# Compressor type labels expected after consolidation.
EXPECTED_TYPES = ("Unknown Type", "Recip", "Screw", "Scroll", "Open-type", "Centrifugal", "Rotary")

# Report sheets hold at most this many rows, the header included.
SHEET_ROW_LIMIT = 1_048_576
