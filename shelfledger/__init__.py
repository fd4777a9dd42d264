"""shelfledger: an omnichannel retail inventory engine on Apache Spark.

Sale and restock events from store tills, a mobile app and a web shop are
validated, deduplicated, allocated against scarce stock by channel priority
(so nothing is oversold), restated when late events arrive, and rolled up
into stock levels, channel sales, sales velocity, stock-out alerts and audits.
"""

__version__ = "0.1.0"
