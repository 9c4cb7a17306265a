"""Customer and product segmentation, with the business thresholds as defaults."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer bands as (inclusive upper bound, label), followed by the label for values above the last bound.
AGE_BANDS = ((19, "Under 20"), (29, "20-29"), (39, "30-39"), (49, "40-49"))
TOP_AGE_LABEL = "50 and above"
COST_BANDS = ((99, "below 100"), (500, "100-500"), (1000, "500-1000"))
TOP_COST_LABEL = "above 1000"


def assign_band(
    value: Column,
    bands: Sequence[tuple[int, str]],
    top_label: str,
    null_label: str | None = None,
) -> Column:
    """Label a value with the first matching band. Nulls get ``top_label`` unless ``null_label`` is given."""
    label = F.when(value.isNull(), null_label or top_label)
    for upper_bound, band_label in bands:
        label = label.when(value <= upper_bound, band_label)
    return label.otherwise(top_label)


def age_group(age: Column, null_label: str | None = None) -> Column:
    """Return the age band. A null age gets the highest band unless ``null_label`` is given."""
    return assign_band(age, AGE_BANDS, TOP_AGE_LABEL, null_label)


def cost_range(cost: Column, null_label: str | None = None) -> Column:
    """Return the cost band. A null cost gets the highest band unless ``null_label`` is given."""
    return assign_band(cost, COST_BANDS, TOP_COST_LABEL, null_label)


def customer_segment(
    lifespan: Column, sales: Column, min_months: int = 12, spend: int = 5000
) -> Column:
    """Classify customers with ``min_months`` of history and non-null sales as 'VIP' or 'Regular', others as 'New'."""
    is_established = (lifespan >= min_months) & sales.isNotNull()
    return F.when(
        is_established, assign_band(sales, [(spend, "Regular")], "VIP")
    ).otherwise("New")


def product_segment(sales: Column, high: int = 50_000, mid: int = 10_000) -> Column:
    """Return a product's revenue tier: above ``high``, at least ``mid``, or lower. Nulls get the lowest tier."""
    tiers = [(mid - 1, "Low-Performer"), (high, "Mid-Range")]
    return assign_band(sales, tiers, "High-Performer", null_label="Low-Performer")
