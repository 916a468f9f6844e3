"""tariffscope: a Spark-native customs valuation lake.

Raw customs declarations, their change feed, scraped retail prices and stored
product-listing pages are landed as Bronze, standardised into Silver without
losing a row, audited, and compared with market prices to produce Gold risk
marts. Every operator is a DataFrame -> DataFrame function; only the modules in
``sources`` touch storage, and the functions in ``plans`` wire tables to
operators for a given data folder.
"""

__version__ = "0.1.0"
