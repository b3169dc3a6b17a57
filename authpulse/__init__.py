"""Prior-authorization analytics on Spark: SLA compliance, denials and approval prediction."""

__version__ = "0.1.0"
