"""Parameters of the award job and their standard values."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class JobConfig:
    """Tunable parameters of the award job.

    grace_days: a UTC day accepts readings until this many days after it ends.
    cap_points: the daily cap value used by the 'capped' and 'on_change' modes.
    no_match_points: points given to a total that matches no band.
    activity_type: the activityType written on every award.
    rows_per_bucket: target number of step rows per arrival-order bucket; the
        unit of parallelism of every ordered scan, so that a single hot person or
        a single source partition never lands in one task.
    min_buckets: least number of arrival-order buckets, so that a scan over a
        single group still spreads over the cluster; None means twice the
        session's default parallelism.
    """

    grace_days: int = 30
    cap_points: int = 8
    no_match_points: int = -1
    activity_type: str = "steps"
    rows_per_bucket: int = 2_000_000
    min_buckets: int | None = None

    def with_options(self, **changes) -> "JobConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = JobConfig()
