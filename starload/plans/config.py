"""Build load plans from TOML or JSON config files, or a mapping with the same structure.

``${NAME}`` in a setting expands to that environment variable, which keeps credentials out of config
files. Variables are not expanded in SQL text.
"""

import json
import os
import re
import tomllib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from starload.plans.plan import LoadPlan
from starload.plans.runs import PlanError
from starload.plans.sources import SOURCE_KINDS, Source
from starload.plans.targets import HotKeys, Target
from starload.sources.database import Database, RangeSplit
from starload.storage.releases import ReleaseWarehouse
from starload.storage.staging import StagingArea
from starload.storage.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    ParquetWarehouse,
    Warehouse,
)

WAREHOUSE_KINDS: dict[str, type[Warehouse]] = {
    "parquet": ParquetWarehouse,
    "releases": ReleaseWarehouse,
    "catalog": CatalogWarehouse,
    "database": DatabaseWarehouse,
}

_SECTIONS = {"run", "staging", "warehouse", "sources", "targets", "scan"}
_SQL_SETTINGS = {"query", "audit"}
_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


def read_config(*paths: str | Path) -> dict[str, Any]:
    """Merge config files in order. Source and target lists are concatenated; later settings take precedence."""
    config: dict[str, Any] = {}
    for path in map(Path, paths):
        parse = json.loads if path.suffix == ".json" else tomllib.loads
        with _config_error_context(str(path)):
            for section, value in parse(path.read_text(encoding="utf-8")).items():
                if isinstance(value, list):
                    config[section] = [*config.get(section, []), *value]
                else:
                    config[section] = {**config.get(section, {}), **value}
    return config


def build_plan(spark: SparkSession, config: Mapping[str, Any]) -> LoadPlan:
    """Validate the configuration and build a load plan without reading or writing data."""
    with _config_error_context("configuration"):
        if unknown_sections := config.keys() - _SECTIONS:
            raise ValueError(f"unknown sections {sorted(unknown_sections)}")
        staging = build_staging(spark, config.get("staging", {}))
        warehouse = (
            build_warehouse(spark, config["warehouse"])
            if "warehouse" in config
            else None
        )
        sources = [_parse_source(settings) for settings in config.get("sources", ())]
        targets = [_parse_target(settings) for settings in config.get("targets", ())]
        return LoadPlan(staging, warehouse, sources, targets, **config.get("run", {}))


def build_staging(spark: SparkSession, settings: Mapping[str, Any]) -> StagingArea:
    """Build a staging area from the ``staging`` config section."""
    with _config_error_context("staging"):
        return StagingArea(spark, **_expand_env_vars(settings))


def build_warehouse(spark: SparkSession, settings: Mapping[str, Any]) -> Warehouse:
    """Build a warehouse from the ``warehouse`` config section."""
    with _config_error_context("warehouse"):
        warehouse_cls, kwargs = _resolve_kind_and_arguments(WAREHOUSE_KINDS, settings)
        return warehouse_cls(spark, **kwargs)


def _parse_source(settings: Mapping[str, Any]) -> Source:
    with _config_error_context(f"source {settings.get('name')}"):
        source_cls, kwargs = _resolve_kind_and_arguments(SOURCE_KINDS, settings)
        return source_cls(**kwargs)


def _parse_target(settings: Mapping[str, Any]) -> Target:
    with _config_error_context(f"target {settings.get('name')}"):
        kwargs = _expand_env_vars(settings)
        if "hot_keys" in kwargs:
            kwargs["hot_keys"] = HotKeys(**kwargs["hot_keys"])
        return Target(**kwargs)


def _resolve_kind_and_arguments(
    registry: Mapping[str, type], settings: Mapping[str, Any]
) -> tuple[type, dict]:
    kwargs = _expand_env_vars(settings)
    kind = kwargs.pop("kind", None)
    if kind not in registry:
        raise ValueError(f"unknown kind {kind!r}; choose from {', '.join(registry)}")
    if kind == "database":
        kwargs["database"] = Database(**kwargs.get("database", {}))
    if "split" in kwargs:
        kwargs["split"] = RangeSplit(**kwargs["split"])
    return registry[kind], kwargs


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {
            key: item if key in _SQL_SETTINGS else _expand_env_vars(item)
            for key, item in value.items()
        }
    if isinstance(value, list | tuple):
        return [_expand_env_vars(item) for item in value]
    return (
        _ENV_VAR_PATTERN.sub(_resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(f"the environment variable {match[1]} is not set")
    return os.environ[match[1]]


@contextmanager
def _config_error_context(part: str) -> Iterator[None]:
    """Re-raise configuration errors as ``PlanError``, prefixed with the file or section they occurred in."""
    try:
        yield
    except PlanError:
        raise
    except (OSError, TypeError, ValueError) as error:
        raise PlanError(f"{part}: {error}") from error
