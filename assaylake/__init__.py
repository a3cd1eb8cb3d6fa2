"""A Spark data lake for retail orders and products, with Bronze, Silver and Gold layers."""

from assaylake.plans.lake import Lake
from assaylake.plans.run import Run
from assaylake.session import build_session

__all__ = ["Lake", "Run", "build_session"]
