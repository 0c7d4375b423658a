"""Plan-shaping helpers: running aggregates in two passes and shared scratch folders."""

from termflow.plans.cache import JobCache
from termflow.plans.running import DEFAULT_BUCKET_WIDTH, order_bucket, rank_in_order, running_count, running_max
from termflow.plans.scratch import new_run_dir, shared_dir

__all__ = [
    "DEFAULT_BUCKET_WIDTH",
    "JobCache",
    "new_run_dir",
    "order_bucket",
    "rank_in_order",
    "running_count",
    "running_max",
    "shared_dir",
]
