"""Access reviews on Spark: resolve entitlements, assign reviewers, find accounts to deprovision."""

from grantscope.config import ReviewConfig
from grantscope.sources.estate import Estate

__all__ = ["Estate", "ReviewConfig"]
