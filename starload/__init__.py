"""Configuration-driven loading, maintenance and analysis of a star schema on Apache Spark."""

from starload.plans.config import build_plan, read_config
from starload.plans.plan import LoadPlan
from starload.plans.runs import LoadFailed, PlanError, RunReport

__all__ = [
    "LoadFailed",
    "LoadPlan",
    "PlanError",
    "RunReport",
    "build_plan",
    "read_config",
]
