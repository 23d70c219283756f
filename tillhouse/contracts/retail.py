"""Table contracts for the retail chain's exports: column names, CSV headers and types."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from tillhouse.contracts.model import EMAIL, PHONE, Field, TableContract

ID = LongType()
COUNT_TYPE = IntegerType()
MONEY_TYPE = DecimalType(10, 2)
FRACTION_TYPE = DecimalType(3, 2)
COORDINATE_TYPE = DecimalType(9, 6)
MEASURE_TYPE = DoubleType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()

EMAIL_PATTERN = r"\A[^@ ]+@[^@ ]+[.][^@ ]+\z"
PHONE_PATTERN = r"\A[+]?[0-9 ().-]{7,}\z"
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Coordinates that match to four decimal places (about 11 m) are treated as the same location.
PLACE_DECIMALS = 4

CUSTOMERS = TableContract(
    "customers",
    (
        Field("cstmr_id", "Customer ID", ID, required=True, unique=True),
        Field("cstmr_name", "Name", required=True),
        Field(
            "cstmr_email", "Email", required=True, format=EMAIL, pattern=EMAIL_PATTERN
        ),
        Field("cstmr_tel", "Telephone", format=PHONE, pattern=PHONE_PATTERN),
        Field("cstmr_city", "City"),
        Field("cstmr_cntry", "Country"),
        Field("cstmr_gender", "Gender", allowed_values=("M", "F")),
        Field("cstmr_birthdate", "Date of Birth", DATE_TYPE),
        Field("cstmr_job_title", "Job Title"),
    ),
    primary_key=("cstmr_id",),
    date_formats=DATE_FORMATS,
)

DISCOUNTS = TableContract(
    "discounts",
    (
        Field("dscnt_start_date", "Start Date", DATE_TYPE, required=True),
        Field("dscnt_end_date", "End Date", DATE_TYPE),
        Field(
            "dscnt_value",
            "Discount",
            FRACTION_TYPE,
            required=True,
            minimum=0,
            maximum=1,
        ),
        Field("dscnt_desc", "Description"),
        Field("dscnt_ctgry", "Category"),
        Field("dscnt_sub_ctgry", "Sub Category"),
    ),
    date_formats=DATE_FORMATS,
)

EMPLOYEES = TableContract(
    "employees",
    (
        Field("emply_id", "Employee ID", ID, required=True, unique=True),
        Field("str_id", "Store ID", ID),
        Field("emply_name", "Name"),
        Field("emply_pstn", "Position"),
    ),
    primary_key=("emply_id",),
)

PRODUCTS = TableContract(
    "products",
    (
        Field("prd_id", "Product ID", ID, required=True, unique=True),
        Field("prd_ctgry", "Category", required=True),
        Field("prd_sub_ctgry", "Sub Category", required=True),
        Field("prd_desc_pt", "Description PT"),
        Field("prd_desc_de", "Description DE"),
        Field("prd_desc_fr", "Description FR"),
        Field("prd_desc_es", "Description ES"),
        Field("prd_desc_en", "Description EN"),
        Field("prd_desc_zh", "Description ZH"),
        Field("prd_color", "Color"),
        Field("prd_sizes", "Sizes"),
        Field("prd_cost", "Production Cost", MONEY_TYPE, required=True),
    ),
    primary_key=("prd_id",),
)

STORES = TableContract(
    "stores",
    (
        Field("str_id", "Store ID", ID, required=True, unique=True),
        Field("str_cntry", "Country"),
        Field("str_city", "City"),
        Field("str_name", "Store Name"),
        Field("str_emply_num", "Number of Employees", COUNT_TYPE),
        Field("str_zip_cd", "ZIP Code"),
        Field("str_lat", "Latitude", COORDINATE_TYPE, required=True),
        Field("str_lon", "Longitude", COORDINATE_TYPE, required=True),
    ),
    primary_key=("str_id",),
)

TRANSACTIONS = TableContract(
    "transactions",
    (
        Field("trn_invc_id", "Invoice ID", required=True),
        Field("trn_line", "Line", COUNT_TYPE, required=True),
        Field("cstmr_id", "Customer ID", ID, required=True),
        Field("trn_prd_id", "Product ID", ID, required=True),
        Field("trn_size", "Size"),
        Field("trn_clr", "Color"),
        Field("trn_unit_prc", "Unit Price", MONEY_TYPE, required=True),
        Field("trn_qty", "Quantity", COUNT_TYPE, required=True),
        Field("trn_date", "Date", TIMESTAMP_TYPE, required=True),
        Field(
            "trn_dscnt", "Discount", FRACTION_TYPE, required=True, minimum=0, maximum=1
        ),
        Field("trn_line_ttl", "Line Total", MONEY_TYPE),
        Field("str_id", "Store ID", ID),
        Field("emply_id", "Employee ID", ID),
        Field("trn_crncy", "Currency"),
        Field("trn_crncy_sbl", "Currency Symbol"),
        Field("trn_sku", "SKU"),
        Field("trn_type", "Transaction Type"),
        Field("trn_pymnt_mthd", "Payment Method"),
        Field("trn_invc_ttl", "Invoice Total", MONEY_TYPE),
    ),
    primary_key=("trn_invc_id", "trn_line"),
)

# The weather cache comes from an API rather than CSV files, so it is staged with typed columns.
WEATHER = TableContract(
    "weather",
    (
        Field("weather_date", "Date", DATE_TYPE, required=True),
        Field("city", "City"),
        Field("country", "Country"),
        Field(
            "latitude",
            "Latitude",
            COORDINATE_TYPE,
            required=True,
            key_decimals=PLACE_DECIMALS,
        ),
        Field(
            "longitude",
            "Longitude",
            COORDINATE_TYPE,
            required=True,
            key_decimals=PLACE_DECIMALS,
        ),
        Field("temperature_avg", "Temperature", MEASURE_TYPE),
        Field("precipitation", "Precipitation", MEASURE_TYPE),
        Field("rain", "Rain", MEASURE_TYPE),
        Field("showers", "Showers", MEASURE_TYPE),
        Field("snowfall", "Snowfall", MEASURE_TYPE),
    ),
    primary_key=("weather_date", "latitude", "longitude"),
    staged_as_text=False,
)

# An incoming file is routed to the first table whose name appears in the file name.
SOURCE_TABLES = (CUSTOMERS, DISCOUNTS, EMPLOYEES, PRODUCTS, STORES, TRANSACTIONS)
STAGED_TABLES = (*SOURCE_TABLES, WEATHER)

# The two high-volume feeds that the delivery reports monitor by default.
WATCHED_TABLES = (CUSTOMERS, TRANSACTIONS)
