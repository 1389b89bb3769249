"""fxledger: multi-currency sales analytics on Spark.

Raw transaction feeds are cleaned, deduplicated and validated, FX messages
are decoded into rate ticks, amounts are converted to USD with exact decimal
arithmetic, and revenue tables answer questions about totals, countries,
currencies, hourly trends and top customers.  Every operator is a plain
``DataFrame -> DataFrame`` function, so batch jobs and Structured Streaming
jobs share the same code.
"""

__version__ = "0.1.0"
