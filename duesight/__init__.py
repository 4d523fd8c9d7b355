"""duesight: a Spark-native multi-channel loan-collections report.

From account allocations, loans, voice-bot calls, WhatsApp sends, bulk
("blaster") calls, customer replies, chat messages and payments, the package
classifies every contact attempt and builds one report row per account for a
period. Every stage is a pure ``DataFrame -> DataFrame`` function, so the whole
report is one lazily planned Spark job that Catalyst optimises end to end.
"""

from duesight.config import ReportRequest
from duesight.sources.tables import Sources

__all__ = ["ReportRequest", "Sources", "generate_report"]


def generate_report(sources, request):
    """Build the finished period report (one row per account) as a DataFrame."""
    from duesight.operators.report import collections_report

    return collections_report(sources, request)
