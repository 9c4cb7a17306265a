"""End-to-end refresh: load CSV extracts through bronze, silver and gold, with quality checks and audit logging."""

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.audit import Run
from tallyhouse.plans.loads import load_bronze, load_silver, publish_gold
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.suites import gold_checks, run_checks, silver_checks
from tallyhouse.sources.extracts import CsvSource


def check_warehouse(
    warehouse: Warehouse, as_of: date, run: Run | None = None
) -> DataFrame:
    """Run quality checks on the published silver and gold layers, store the findings and return the results.

    The checks are the last step of a refresh, so passing ``run`` also marks that run as complete. If a check
    fails to execute, the others still run; the step is then audited as failed and ``CheckError`` is raised.
    """
    with warehouse.audit.step(run or Run(), warehouse.checks.name):
        bronze = warehouse.bronze.current()
        silver = warehouse.silver.current()
        checks = [
            *silver_checks(bronze.read, silver.read, as_of),
            *gold_checks(warehouse.star()),
        ]
        return run_checks(checks, warehouse.checks, **(asdict(run) if run else {}))


def _describe_request(source: CsvSource, as_of: date, strict: bool) -> str:
    try:
        fingerprint = source.fingerprint()
    except AnalysisException:
        # An extract is missing. The bronze load will hit the same error and record it in the audit log.
        fingerprint = "incomplete"
    return f"{source.folder} files={fingerprint} as_of={as_of} strict={strict} max_text_length={source.max_text_length}"


def _next_attempt(warehouse: Warehouse, request: str) -> Run:
    """Resume the run that loaded bronze if it is incomplete and has the same request; otherwise start a new run."""
    bronze_labels = warehouse.bronze.current().labels
    check_labels = warehouse.checks.current().labels
    if (
        bronze_labels.get("request") != request
        or check_labels.get("run_id") == bronze_labels["run_id"]
    ):
        return Run(request=request)
    (last_attempt,) = (
        warehouse.audit.read(bronze_labels["run_id"]).agg(F.max("attempt")).first()
    )
    return Run(
        bronze_labels["run_id"], (last_attempt or bronze_labels["attempt"]) + 1, request
    )


def refresh(
    warehouse: Warehouse, source: CsvSource | str, as_of: date, strict: bool = False
) -> Run:
    """Load every layer from a directory of CSV extracts, then run the quality checks.

    Data quality violations do not fail the run. Any exception, including one from a check, is audited and re-raised,
    leaving that layer and downstream layers unchanged. Retrying with the same files and arguments resumes the run:
    each layer records which run published it, so completed layers are not reloaded.
    """
    if isinstance(source, str):
        source = CsvSource(warehouse.spark, source)
    for layer in warehouse.layers:
        layer.create()
    run = _next_attempt(warehouse, _describe_request(source, as_of, strict))
    steps = [
        (warehouse.bronze, partial(load_bronze, warehouse, source.read)),
        (warehouse.silver, partial(load_silver, warehouse, as_of, strict=strict)),
        (warehouse.gold, partial(publish_gold, warehouse, as_of)),
        (warehouse.checks, partial(check_warehouse, warehouse, as_of)),
    ]
    already_loaded = True
    for layer, load in steps:
        already_loaded = (
            already_loaded and layer.current().labels.get("run_id") == run.run_id
        )
        if already_loaded:
            layer.register_views()
        else:
            load(run)
    return run


def published_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's audit entry from the latest full load of its layer."""
    entries = []
    for layer in warehouse.layers:
        labels = layer.current().labels
        steps = warehouse.audit.read(labels.get("run_id", "none")).filter(
            F.isnotnull("table_name")
        )
        entries.append(
            steps.filter(
                (F.col("layer") == layer.name)
                & (F.col("attempt") == labels.get("attempt"))
            )
        )
    return union_all(entries)
