"""Sinks that support resuming an interrupted job: tables, the JSON Lines archive and the message outbox."""
