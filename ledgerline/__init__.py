"""ledgerline: sales reporting on Spark.

Reads a wholesale business's sales tables (orders, order lines, customers,
employees, shippers, products) and builds its reports - order billing,
yearly customer sales with trends, the employees serving the top customers,
sales by country - plus the grid views, audits, exports and streaming
refreshes around them.  Every step is a DataFrame transformation planned and
executed by Spark.
"""

__all__ = ["load_tables", "SalesTables"]

from ledgerline.sources.tables import SalesTables, load_tables
