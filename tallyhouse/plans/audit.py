"""Load audit log, with one entry for each table and layer that a run wrote or failed to write."""

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder

logger = logging.getLogger(__name__)

_SCHEMA = (
    "run_id string, attempt int, request string, layer string, table_name string, status string, "
    "row_count bigint, total_sales bigint, started_at timestamp, seconds double, error string"
)


@dataclass(frozen=True)
class Run:
    """A single job attempt. ``request`` describes the requested work so that a retry can identify it."""

    run_id: str = field(default_factory=lambda: uuid4().hex)
    attempt: int = 1
    request: str | None = None


@dataclass
class Step:
    """The result of loading one table, or a whole layer if ``table_name`` is null.

    A table's rows become visible only if its layer's step also has status 'loaded'.
    """

    layer: str
    table_name: str | None = None
    status: str = "failed"
    row_count: int | None = None
    total_sales: int | None = None
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    seconds: float = 0.0
    error: str | None = None


class Audit:
    """An append-only audit table. Each step is written as soon as it ends, so its entry survives a killed run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_step: Callable[[Step], None] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._on_step = on_step

    @contextmanager
    def step(self, run: Run, layer: str, table: str | None = None) -> Iterator[Step]:
        """Record the duration and status of the enclosed block. Exceptions are recorded and re-raised."""
        step = Step(layer, table)
        start_time = time.monotonic()
        try:
            yield step
            step.status = "loaded"
        except BaseException as error:
            step.error = f"{type(error).__name__}: {error}"
            raise
        finally:
            step.seconds = round(time.monotonic() - start_time, 3)
            self._record(run, step)

    def _record(self, run: Run, step: Step) -> None:
        entry = json.dumps(asdict(run) | asdict(step), default=datetime.isoformat)
        self._folder.create_text(f"{run.run_id}-{uuid4().hex}.json", entry)
        logger.info(
            "%s %s: %s after %.1f s",
            step.layer,
            step.table_name or "layer",
            step.status,
            step.seconds,
        )
        if self._on_step:
            self._on_step(step)

    def read(self, run_id: str = "*") -> DataFrame:
        """Read the audit entries for ``run_id``, or for all runs by default."""
        self._folder.create()
        return self._spark.read.schema(_SCHEMA).json(
            self._folder.path, pathGlobFilter=f"{run_id}-*.json"
        )
