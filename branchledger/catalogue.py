"""Registry of named reports: functions that take `(spark, source)` and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from branchledger.models import closure, deposits, recommendation, segments, unusual
from branchledger.plans import accounts, marts, risk, statements
from branchledger.reports import accounts as account_reports
from branchledger.reports import (
    audits,
    branches,
    customers,
    drift,
    exposure,
    periods,
    service,
    transactions,
)
from branchledger.trace import assembly, figures, loading

SECTIONS = {
    "Marts and their parts": (marts, statements, risk, accounts),
    "Reports": (
        periods,
        exposure,
        branches,
        service,
        transactions,
        account_reports,
        customers,
    ),
    "Audits": (audits, drift),
    "Models": (segments, closure, recommendation, deposits, unusual),
    "Tracing": (loading, figures, assembly),
}
# Option parsers, keyed by the type of the option's default. Other types are passed as strings.
_PARSERS = {
    int: int,
    date: date.fromisoformat,
    statements.Measure: statements.measure_named,
}


def get_section_reports(section: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a section's public functions whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in SECTIONS[section]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def get_all_reports() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: report
        for section in SECTIONS
        for name, report in get_section_reports(section).items()
    }


def parse_options(
    report: Callable[..., DataFrame], raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Parse string options into keyword arguments for a report's optional parameters."""
    defaults = _get_option_defaults(report)
    unknown = sorted(set(raw_options) - set(defaults))
    if unknown:
        raise ValueError(f"{report.__name__} has no option {', '.join(unknown)}")
    return {
        name: _PARSERS.get(type(defaults[name]), str)(value)
        for name, value in raw_options.items()
    }


def describe_reports() -> str:
    """Return help text listing reports by section, with their options and docstring summaries."""
    lines = []
    for section in SECTIONS:
        lines.append(f"{section}:")
        for name, report in get_section_reports(section).items():
            options = (
                f"[{key}={value or 'FOLDER'}]"
                for key, value in _get_option_defaults(report).items()
            )
            lines.append(f"  {' '.join([name, *options])}")
            lines.append(f"      {inspect.getdoc(report).splitlines()[0]}")
    return "\n".join(lines)


def _get_option_defaults(report: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(report).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
