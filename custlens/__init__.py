"""Customer analytics on invoice lines: cleaning, RFM segments, retention and revenue at risk."""

from custlens.jobs.refresh import full_refresh, refresh_reports
from custlens.plans.analysis import CustomerAnalysis
from custlens.plans.catalog import open_catalog
from custlens.rules import Rules
from custlens.session import build_session
from custlens.sources.lines import read_lines

__all__ = [
    "CustomerAnalysis",
    "Rules",
    "build_session",
    "full_refresh",
    "open_catalog",
    "read_lines",
    "refresh_reports",
]
