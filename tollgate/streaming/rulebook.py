"""Rule refresh for streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tollgate.config import RULE_REFRESH_SECONDS
from tollgate.operators import rules as RU


class RuleBook:
    """The rules in force for each micro-batch.

    Rules are re-read at most every ``ttl_seconds``; when a reload fails the
    last good set is kept. If no set was ever loaded the batch fails rather
    than pass everything.
    """

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float = RULE_REFRESH_SECONDS,
                 clock: Callable[[], float] = time.monotonic):
        self._load = load
        self.ttl_seconds = ttl_seconds
        self._clock = clock
        self.valid: list[RU.Rule] | None = None
        self.invalid: list[RU.Rule] = []
        self.loaded_at: float | None = None
        self.last_error: str | None = None

    def rules(self, spark: SparkSession) -> list[RU.Rule]:
        now = self._clock()
        if self.valid is None or self.loaded_at is None or now - self.loaded_at >= self.ttl_seconds:
            try:
                valid, invalid = RU.split_rules(spark, RU.load_active_rules(self._load()))
                self.valid, self.invalid, self.loaded_at, self.last_error = valid, invalid, now, None
            except Exception as exc:
                self.last_error = f"{type(exc).__name__}: {exc}"
                if self.valid is None:
                    raise
        return self.valid
