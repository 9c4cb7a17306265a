"""Data dictionary with the description and completeness of every gold column, for analysts and business users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_labelled
from tallyhouse.plans.gold import DIMENSIONS, FACT, GOLD_SOURCES
from tallyhouse.plans.warehouse import Warehouse

DATA_DICTIONARY = "data_dictionary"

_CUSTOMER_DESCRIPTIONS = {
    "customer_key": "The warehouse's own number for a customer row. A full load gives new ones; an update keeps them.",
    "customer_id": "The CRM's id, by which order lines name their buyer. It repeats if the ERP has several rows.",
    "customer_number": "The number on the newest CRM record, which links the customer to the ERP.",
    "first_name": "The given name on the newest CRM record, without outer spaces.",
    "last_name": "The family name on the newest CRM record, without outer spaces.",
    "country": "Where the ERP locates the customer, with codes spelt out; 'n/a' if blank, null if it has no row.",
    "marital_status": "As on the newest CRM record, usually M for married or S for single.",
    "gender": "Female or Male from the CRM; failing that the ERP's value as written; failing that 'n/a'.",
    "birthdate": "The date of birth in the ERP; null if it is missing or lies in the future.",
    "create_date": "The day on which the newest CRM record was made.",
}
_PRODUCT_DESCRIPTIONS = {
    "product_key": "The warehouse's own number for a product row. A full load gives new ones; an update keeps them.",
    "product_id": "The CRM's id of the product's current version.",
    "product_number": "The CRM product key from its seventh character on, by which order lines name the product.",
    "product_name": "What the CRM calls the current version. Different products may share a name.",
    "category_id": "The first five characters of the CRM product key, which link the product to the ERP's categories.",
    "category": "The broad class of goods in the ERP; null if the category id is not listed there.",
    "subcategory": "The narrower class of goods in the ERP; null if the category id is not listed there.",
    "maintenance": "Whether the ERP says that goods of the subcategory need servicing, usually Yes or No.",
    "cost": "The CRM's unit cost of the current version; 0 if none is given, null if it is no whole number.",
    "product_line": "The range that the CRM's one-letter code stands for; null for an unknown code.",
    "start_date": "The first day of the current version, from the CRM.",
}
_ORDER_LINE_DESCRIPTIONS = {
    "order_number": "The CRM order to which the line belongs. An order usually has several lines.",
    "product_key": "The product's row in dim_products, whatever the order date; null if no product matches.",
    "customer_key": "The buyer's row in dim_customers; null if no customer matches.",
    "order_date": "The day of the order in the CRM; null if that is no valid date.",
    "shipping_date": "The day of dispatch in the CRM; null if that is no valid date.",
    "due_date": "The promised day in the CRM; null if that is no valid date.",
    "sales_amount": "The line's value in whole units of money: the CRM's amount, corrected to quantity times price.",
    "quantity": "The units ordered, as the CRM gives them. Returns are negative.",
    "price": "The CRM's price of one unit or, if that is missing or not positive, its amount divided by the quantity.",
}
_ACTIVITY_DESCRIPTIONS = {
    "total_orders": "The number of distinct orders among the dated lines of fact_sales.",
    "total_sales": "The sum of the amounts of the dated lines of fact_sales.",
    "total_quantity": "The sum of the units on the dated lines of fact_sales.",
    "lifespan": "The completed months from the first to the last order date in fact_sales.",
}
_CUSTOMER_REPORT_DESCRIPTIONS = {
    "customer_key": "The buyer's row in dim_customers. The row with null gathers all sales that match no customer.",
    "customer_name": "The first and last name from dim_customers, joined by a space.",
    "age": "The completed years from the ERP's birthdate to the day of the report.",
    "age_group": "The age in bands of ten years. An unknown age counts as '50 and above'.",
    "customer_segment": "With a lifespan of 12 months or more, VIP if sales exceed 5,000, else Regular; otherwise New.",
    "last_order_date": "The buyer's latest order date in fact_sales.",
    "recency": "The days beyond whole months from the last order to the day of the report.",
    "total_products": "The number of distinct products on the buyer's dated lines of fact_sales.",
    "avg_order_value": "The total sales divided by the number of orders, without the fraction.",
    "avg_monthly_spend": "The total sales divided by the lifespan, or the total itself if that is 0.",
}
_PRODUCT_REPORT_DESCRIPTIONS = {
    "product_key": "The product's row in dim_products. The row with null gathers all sales that match no product.",
    "last_sale_date": "The product's latest order date in fact_sales.",
    "recency_in_months": "The completed months from the last sale to the day of the report.",
    "product_segment": "High-Performer if sales exceed 50,000, Mid-Range from 10,000 on, and otherwise Low-Performer.",
    "total_customers": "The number of distinct buyers on the product's dated lines of fact_sales.",
    "avg_selling_price": "The mean over the dated lines of fact_sales of amount divided by quantity, to one decimal.",
    "avg_order_revenue": "The total sales divided by the number of orders, without the fraction.",
    "avg_monthly_revenue": "The total sales divided by the lifespan, or the total itself if that is 0.",
}

COLUMN_DESCRIPTIONS = {
    "dim_customers": _CUSTOMER_DESCRIPTIONS,
    "dim_products": _PRODUCT_DESCRIPTIONS,
    FACT: _ORDER_LINE_DESCRIPTIONS,
    "report_customers": _CUSTOMER_DESCRIPTIONS
    | _ACTIVITY_DESCRIPTIONS
    | _CUSTOMER_REPORT_DESCRIPTIONS,
    "report_products": _PRODUCT_DESCRIPTIONS
    | _ACTIVITY_DESCRIPTIONS
    | _PRODUCT_REPORT_DESCRIPTIONS,
}


def _describe_table(table: str, df: DataFrame) -> DataFrame:
    dimension_by_key = {dimension.key: name for name, dimension in DIMENSIONS.items()}

    def describe_column(position: int, column: str, data_type: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
            F.lit(column in dimension_by_key and table != FACT).alias("is_key"),
            F.lit(None if table in DIMENSIONS else dimension_by_key.get(column))
            .cast("string")
            .alias("refers_to"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.lit(COLUMN_DESCRIPTIONS[table][column]).alias("description"),
        )

    entries = (
        describe_column(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def publish_dictionary(warehouse: Warehouse) -> DataFrame:
    """Profile each published gold table in a single scan and publish the result to gold as ``DATA_DICTIONARY``.

    Overwrites the previous dictionary. Its counts are a snapshot, so a full load or incremental update drops it.
    """
    with warehouse.gold.publishing() as draft:
        descriptions = {
            table: _describe_table(table, draft.read(table)) for table in GOLD_SOURCES
        }
        draft.replace(DATA_DICTIONARY, union_labelled(descriptions, "table_name"))
    return warehouse.gold.read(DATA_DICTIONARY)
