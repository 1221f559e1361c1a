"""Crawlweave turns crawled social-media posts into analytics tables and reports using Spark."""

from crawlweave.session import build_session, configure

__all__ = ["build_session", "configure"]
