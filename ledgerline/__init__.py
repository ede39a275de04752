"""ledgerline: e-commerce sales analytics on Spark.

Reports, checks, dashboard panels, streaming views and synthetic data jobs
over four shop tables (customers, products, shop_orders, order_items),
written as DataFrame plans that Catalyst optimises and executors run.
"""

from ledgerline.model import SalesFilter, ShopTables
from ledgerline.session import build_session

__all__ = ["SalesFilter", "ShopTables", "build_session"]
