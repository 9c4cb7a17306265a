"""Data quality suites that run after every load, and the job that runs them and persists their results."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.checks import (
    duplicate_keys,
    key_violations,
    untrimmed,
    value_domain,
)
from tallyhouse.plans.gold import DIMENSIONS, StarSchema
from tallyhouse.quality import rules
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources.layer import Draft, Layer
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import TableReader, literal_table

logger = logging.getLogger(__name__)

VERDICTS = "verdicts"

# Target table and columns for each type of check, keyed by check name.
ID_COLUMNS = {"customer_id": (CUSTOMERS, "cst_id"), "product_id": (PRODUCTS, "prd_id")}
TRIMMED_COLUMNS = {
    "customer_spaces": (CUSTOMERS, ["cst_key"]),
    "product_spaces": (PRODUCTS, ["prd_nm"]),
    "category_spaces": (CATEGORIES, ["cat", "subcat", "maintenance"]),
}
CODED_COLUMNS = {
    "marital_values": (CUSTOMERS, "cst_marital_status"),
    "product_line_values": (PRODUCTS, "prd_line"),
    "gender_values": (DEMOGRAPHICS, "gen"),
    "country_values": (LOCATIONS, "cntry"),
    "maintenance_values": (CATEGORIES, "maintenance"),
}


class CheckError(RuntimeError):
    """Raised when a check could not run, so its outcome is unknown."""


class Check(NamedTuple):
    """A named query that passes if it returns no rows. Profile checks instead return rows for manual review."""

    name: str
    find: Callable[[], DataFrame]
    is_profile: bool = False


def silver_checks(
    read_bronze: TableReader, read_silver: TableReader, as_of: date
) -> list[Check]:
    """Build the checks for a silver load. ``raw_due_date`` reads bronze because cleaning masks invalid due dates."""
    read_silver = cache(read_silver)

    def bind(
        table: str, rule: Callable[..., DataFrame], *args: Any
    ) -> Callable[[], DataFrame]:
        return lambda: rule(read_silver(table), *args)

    return [
        Check("raw_due_date", lambda: rules.out_of_range_due_dates(read_bronze(SALES))),
        Check("sales_date_order", bind(SALES, rules.reversed_sales_dates)),
        Check("sales_consistency", bind(SALES, rules.inconsistent_sales)),
        Check("product_cost", bind(PRODUCTS, rules.bad_product_costs)),
        Check("product_date_order", bind(PRODUCTS, rules.reversed_product_dates)),
        Check(
            "birthdate_range", bind(DEMOGRAPHICS, rules.implausible_birthdates, as_of)
        ),
        *(
            Check(name, bind(table, key_violations, [key]))
            for name, (table, key) in ID_COLUMNS.items()
        ),
        *(
            Check(name, bind(table, untrimmed, cols))
            for name, (table, cols) in TRIMMED_COLUMNS.items()
        ),
        *(
            Check(name, bind(table, value_domain, col), is_profile=True)
            for name, (table, col) in CODED_COLUMNS.items()
        ),
    ]


def gold_checks(star: StarSchema) -> list[Check]:
    """Build the star schema checks: referential integrity of the fact table and uniqueness of dimension keys."""
    uniqueness_checks = [
        Check(f"{key}_unique", partial(duplicate_keys, getattr(star, name), [key]))
        for name, dimension in DIMENSIONS.items()
        for key in (dimension.key, dimension.natural_key)
    ]
    return [
        Check("fact_orphans", partial(rules.fact_orphans, star)),
        *uniqueness_checks,
    ]


class _CheckResult(NamedTuple):
    check_name: str
    result_rows: int | None
    status: str
    error: str | None = None


def _run_check(draft: Draft, check: Check) -> _CheckResult:
    observation = Observation()
    draft.drop(check.name)
    try:
        with scratch_scope():
            # Checks return few rows spread across many tasks, so rebalance to avoid writing many small files.
            findings = check.find().hint("rebalance")
            draft.append(
                check.name, findings.observe(observation, F.count("*").alias("rows"))
            )
    except Exception as error:
        logger.exception("Check %s could not run", check.name)
        draft.drop(check.name)
        return _CheckResult(
            check.name, None, "error", f"{type(error).__name__}: {error}"
        )
    row_count = observation.get["rows"]
    if check.is_profile:
        return _CheckResult(check.name, row_count, "profile")
    return _CheckResult(check.name, row_count, "fail" if row_count else "pass")


def run_checks(
    checks: Sequence[Check], results_layer: Layer, **labels: Any
) -> DataFrame:
    """Run every check, even if others fail or raise, and return one summary row per check.

    The status is 'pass', 'fail', 'profile', or 'error' if the check could not run. ``results_layer`` stores each
    check's output under the check's name and the summary as ``VERDICTS``. If any check could not run, the release
    is published without ``labels`` and ``CheckError`` is then raised.
    """
    with results_layer.publishing() as draft:
        results = map_concurrently(
            results_layer.spark, partial(_run_check, draft), checks
        )
        schema = "check_name string, result_rows bigint, status string, error string"
        summary = literal_table(results_layer.spark, results, schema).drop("error")
        draft.replace(VERDICTS, summary)
        errors = [
            f"Check {result.check_name} could not run: {result.error}"
            for result in results
            if result.error
        ]
        if not errors:
            draft.labels |= labels
    if errors:
        raise CheckError("\n".join(errors))
    return summary
