"""Job reports: summary metrics and small tables, logged and saved as a single JSON file."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flagstone.session import run_concurrently
from flagstone.sources import storage

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"


def write_report(
    spark: SparkSession, report_dir: str, sections: Mapping[str, Any]
) -> dict[str, Any]:
    """Write `report.json` to `report_dir` and return its content.

    Each section is a plain value or a DataFrame with a bounded row count, such as an aggregate or a top-k list.
    """
    actions = {
        name: section.collect
        for name, section in sections.items()
        if isinstance(section, DataFrame)
    }
    tables = {
        name: [row.asDict() for row in rows]
        for name, rows in run_concurrently(spark, actions).items()
    }
    report = {**sections, **tables}
    for name, section in report.items():
        log.info("%s: %s", name, section)
    storage.write_json(spark, f"{report_dir}/{REPORT_FILE}", report)
    return report


def read_report(spark: SparkSession, report_dir: str) -> dict[str, Any]:
    return storage.read_json(spark, f"{report_dir}/{REPORT_FILE}")


def has_report(spark: SparkSession, report_dir: str) -> bool:
    return storage.exists(spark, f"{report_dir}/{REPORT_FILE}")
