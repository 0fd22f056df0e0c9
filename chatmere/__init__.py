"""Spark jobs that turn live-stream chat events into lake tables, audits and reports."""

from chatmere.scratch import tidying_up
from chatmere.session import build_session, configure

__all__ = ["build_session", "configure", "tidying_up"]
