"""Table names and schemas for the source tables (mirrored in bronze) and their silver counterparts.

The sources declare no keys or constraints: all columns are nullable and rows may be duplicated.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
EXTRACT_LINES = "extract_lines"

# Silver audit column holding each row's load timestamp.
LOAD_TIME = "dwh_create_date"

# Declared maximum length of every string column, in code points.
MAX_TEXT_LENGTH = 50


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the six extracts, CRM first. Column order matches the field order in the CSV files.
EXTRACTS = {
    CUSTOMERS: _schema(
        cst_id=LongType(),
        cst_key=StringType(),
        cst_firstname=StringType(),
        cst_lastname=StringType(),
        cst_marital_status=StringType(),
        cst_gender=StringType(),
        cst_create_date=DateType(),
    ),
    PRODUCTS: _schema(
        prd_id=LongType(),
        prd_key=StringType(),
        prd_nm=StringType(),
        prd_cost=StringType(),
        prd_line=StringType(),
        prd_start_dt=DateType(),
        prd_end_dt=DateType(),
    ),
    SALES: _schema(
        sls_ord_num=StringType(),
        sls_prd_key=StringType(),
        sls_cust_id=LongType(),
        sls_order_dt=IntegerType(),
        sls_ship_dt=IntegerType(),
        sls_due_dt=IntegerType(),
        sls_sales=IntegerType(),
        sls_quantity=IntegerType(),
        sls_price=IntegerType(),
    ),
    DEMOGRAPHICS: _schema(cid=StringType(), bdate=DateType(), gen=StringType()),
    LOCATIONS: _schema(cid=StringType(), cntry=StringType()),
    CATEGORIES: _schema(
        id=StringType(), cat=StringType(), subcat=StringType(), maintenance=StringType()
    ),
}

# All source tables: the full extracts, the incremental CRM changes and the unparsed CSV lines.
SOURCE_TABLES = {
    **EXTRACTS,
    CUSTOMER_DELTA: EXTRACTS[CUSTOMERS],
    PRODUCT_DELTA: EXTRACTS[PRODUCTS],
    SALES_DELTA: EXTRACTS[SALES],
    EXTRACT_LINES: _schema(
        file_name=StringType(),
        line_no=LongType(),
        delivery_date=DateType(),
        target_table=StringType(),
        raw_line=StringType(),
    ),
}


def _silver_schema(table: str, **type_overrides: DataType) -> StructType:
    columns = {field.name: field.dataType for field in EXTRACTS[table]}
    return _schema(**columns | type_overrides | {LOAD_TIME: TimestampType()})


SILVER_TABLES = {
    CUSTOMERS: _silver_schema(CUSTOMERS),
    PRODUCTS: _schema(
        prd_id=LongType(),
        cat_id=StringType(),
        prd_key=StringType(),
        prd_nm=StringType(),
        prd_cost=IntegerType(),
        prd_line=StringType(),
        prd_start_dt=DateType(),
        prd_end_dt=DateType(),
        dwh_create_date=TimestampType(),
    ),
    SALES: _silver_schema(
        SALES,
        sls_order_dt=DateType(),
        sls_ship_dt=DateType(),
        sls_due_dt=DateType(),
        sls_sales=LongType(),
        sls_price=LongType(),
    ),
    DEMOGRAPHICS: _silver_schema(DEMOGRAPHICS),
    LOCATIONS: _silver_schema(LOCATIONS),
    CATEGORIES: _silver_schema(CATEGORIES),
}
