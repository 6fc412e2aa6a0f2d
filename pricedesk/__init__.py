"""Spark jobs that turn archives of captured market reports into price tables."""

from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
