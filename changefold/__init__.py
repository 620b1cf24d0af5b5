"""Change-stream analytics on PySpark: from document change feeds to tables, dashboards and alerts."""

from changefold.session import build_session, prepare_session

__all__ = ["build_session", "prepare_session"]
