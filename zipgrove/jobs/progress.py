"""Checkpointing for multi-step jobs, so that a restart skips completed steps."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import date
from typing import Any

from zipgrove.functions.dates import resolve_as_of_date
from zipgrove.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class JobCheckpoint:
    """Track the completed steps of a job run in a JSON file in the warehouse.

    Starting a job with the same parameters resumes its open run; otherwise a new run begins.
    A step can be interrupted before it is checkpointed, so steps must be idempotent.

    Attributes:
        day: The run's as-of date. If omitted, a new run defaults to today and a resumed run
            keeps its original date.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job_name: str,
        day: date | None = None,
        **parameters: Any,
    ):
        self._job = job_name
        self._file = warehouse.location / f"_progress/{job_name}.json"
        parameters = json.loads(json.dumps(parameters, default=str))
        saved_state = self._file.read_json()
        can_resume = (
            saved_state is not None
            and saved_state["open"]
            and saved_state["parameters"] == parameters
            and (day is None or str(day) == saved_state["day"])
        )
        initial_state = {
            "open": True,
            "parameters": parameters,
            "day": str(resolve_as_of_date(day)),
            "done": [],
        }
        self._state = saved_state if can_resume else initial_state
        self._file.write_json(self._state)
        self.day = resolve_as_of_date(self._state["day"])

    def is_done(self, step: str) -> bool:
        return step in self._state["done"]

    def once(self, step: str, action: Callable[[], Any]) -> None:
        """Run and checkpoint a step, unless it has already completed in this run."""
        if self.is_done(step):
            log.info("%s: skipping finished step %s", self._job, step)
            return
        action()
        self._state["done"].append(step)
        self._file.write_json(self._state)

    def close(self) -> None:
        """Mark the run as complete, so that the next run executes all steps again."""
        self._file.write_json({**self._state, "open": False})
