"""Step execution and audit logging for a single warehouse load attempt."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from starmart.session import run_concurrently
from starmart.storage.layer import Layer, Partitioning, TableVersion
from starmart.warehouse import Warehouse

log = logging.getLogger(__name__)

# Called with the layer and step names before each step. Raising an exception aborts the run.
StepListener = Callable[[str, str], None]


class LoadError(RuntimeError):
    """Raised when a step fails. Its layer is not published and downstream layers do not run."""

    def __init__(self, layer: str, step: str, cause: Exception) -> None:
        self.layer, self.step = layer, step
        super().__init__(f"Loading {layer} failed at {step}: {_format_error(cause)}")


def _format_error(error: Exception) -> str:
    """Return the error type and message without the JVM stack trace."""
    message = str(error).partition("\n\tat ")[0].partition("\n\nJVM stacktrace")[0]
    return f"{type(error).__name__}: {message.strip()}"


@dataclass
class Step:
    """One row of the audit trail."""

    run_id: str
    layer: str
    step: str
    started_at: str
    seconds: float = 0.0
    rows: int | None = None
    error: str | None = None


class Run:
    """Times each load step and writes an audit record as soon as it succeeds or fails."""

    def __init__(
        self, warehouse: Warehouse, before_step: StepListener | None = None
    ) -> None:
        self.warehouse = warehouse
        self.id = uuid.uuid4().hex
        self.steps: dict[tuple[str, str], Step] = {}
        self._before_step = before_step

    @contextmanager
    def step(self, layer: Layer, name: str) -> Iterator[Step]:
        """Audit the enclosed block, and wrap any exception in a ``LoadError``."""
        step = Step(self.id, layer.name, name, datetime.now(timezone.utc).isoformat())
        start_time = time.monotonic()
        try:
            if self._before_step:
                self._before_step(layer.name, name)
            yield step
        except Exception as error:
            step.error = _format_error(error)
            raise LoadError(layer.name, name, error) from error
        finally:
            step.seconds = time.monotonic() - start_time
            self.steps[layer.name, name] = step
            file_name = f"{self.id}-{uuid.uuid4().hex}.json"
            self.warehouse.audit_folder.add_text(file_name, json.dumps(asdict(step)))
            outcome = step.error or (
                "done" if step.rows is None else f"{step.rows} rows"
            )
            log.info("%s %s: %s in %.1f s", layer.name, name, outcome, step.seconds)

    def store(
        self,
        layer: Layer,
        builders: Mapping[str, Callable[[], DataFrame]],
        partitioning: Mapping[str, Partitioning] | None = None,
    ) -> dict[str, TableVersion]:
        """Build and write independent tables concurrently, one step each, without publishing."""

        def write_table(name: str) -> TableVersion:
            return layer.write(name, builders[name](), (partitioning or {}).get(name))

        return self.write_each(
            layer, {name: partial(write_table, name) for name in builders}
        )

    def write_each(
        self, layer: Layer, writers: Mapping[str, Callable[[], TableVersion]]
    ) -> dict[str, TableVersion]:
        """Run table writers concurrently, each as an audited step, and return their versions."""

        def write_with_audit(name: str) -> TableVersion:
            with self.step(layer, name) as step:
                version = writers[name]()
                step.rows = version.rows_written
            return version

        return run_concurrently(
            layer.spark, {name: partial(write_with_audit, name) for name in writers}
        )
