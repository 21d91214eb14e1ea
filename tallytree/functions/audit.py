"""Audit columns that record who wrote a row and when."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallytree.functions.dates import timestamp


@dataclass(frozen=True)
class Stamp:
    """Audit values for a write, defaulting to the session user and the current UTC time."""

    user: str | None = None
    time: datetime | None = None

    def columns(self) -> dict[str, Column]:
        """Return the two audit columns as a mapping for ``withColumns``."""
        now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        return {
            "create_user": F.session_user() if self.user is None else F.lit(self.user),
            "create_timestamp": now if self.time is None else timestamp(self.time),
        }


DEFAULT_STAMP = Stamp()
