"""marketlens: marketplace analytics on Spark.

Raw marketplace extracts (customers, sellers, products, orders, order lines,
payments, reviews, geolocation) are cleaned into a star schema; reports,
data-quality checks, clickstream aggregation, RFM customer segmentation and
product recommendations run as DataFrame plans on top of it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
