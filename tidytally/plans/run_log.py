"""Per-stage metrics for a run."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from tidytally.sources import files

_logger = logging.getLogger("tidytally")


class RunLog:
    """Logs each stage's metrics to the ``tidytally`` logger and collects them for saving."""

    def __init__(self) -> None:
        self.stages: dict[str, dict[str, Any]] = {}

    def record(self, stage: str, **metrics: Any) -> None:
        """Add metrics to a stage. Stages are saved in the order they were first recorded."""
        self.stages.setdefault(stage, {}).update(metrics)
        if metrics:
            _logger.info("%s: %s", stage, metrics)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new file with one JSON line per stage."""
        entries = (
            {"stage": stage, **metrics} for stage, metrics in self.stages.items()
        )
        files.write_text(
            spark,
            path,
            "".join(
                json.dumps(entry, ensure_ascii=False, default=str) + "\n"
                for entry in entries
            ),
        )
