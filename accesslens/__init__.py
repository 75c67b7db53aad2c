"""Risk analytics over employee access logs, built on Spark DataFrames.

Events get a rule-based score, accounts get a behaviour profile and an
isolation-forest outlier score, and both blend into a final risk score and
level. Investigation queries, dashboard measures and streaming jobs are
composable ``DataFrame -> DataFrame`` functions on top of those tables.
"""

from accesslens.config import RiskConfig, DEFAULT_CONFIG

# Part of the key of written scoring runs (``plans.store``): a release that
# changes how scores are computed must change it.
__version__ = "0.5.0"

__all__ = ["RiskConfig", "DEFAULT_CONFIG", "__version__"]
