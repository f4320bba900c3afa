"""Reports, lookups, audits and ordered command processing for a retail bank, on Apache Spark."""

from tallybank.bank import Bank
from tallybank.session import build_session
from tallybank.sources.scratch import scratch_scope
from tallybank.sources.snapshots import open_bank, open_snapshot

__all__ = ["Bank", "build_session", "open_bank", "open_snapshot", "scratch_scope"]
