"""Run metadata: the run timestamp and the IDs assigned by the scheduler."""

from dataclasses import dataclass
from datetime import datetime, timezone

STAMP_FORMAT = "%Y%m%dT%H%M%S"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Run context. Jobs use its timestamp so that a retry produces the same output names."""

    time: datetime
    run_id: str = "manual"
    task_id: str = "manual_task"

    @property
    def stamp(self) -> str:
        """The run timestamp, formatted for raw and archive directory names."""
        return self.time.strftime(STAMP_FORMAT)

    def batch_id(self, prefix: str) -> str:
        """Return the ID of the batch that this run cleans for the given table prefix."""
        return f"{prefix}_{self.time:%Y-%m-%d_%H-%M-%S}"


# Trial runs default to a fixed timestamp so that their outputs can be compared row by row.
TRIAL_RUN = Run(datetime(2024, 5, 15))
