"""Report plans over the shop tables.

Every public report accepts either a ``ShopTables`` bundle or
``(spark, folder)`` and returns a lazy DataFrame.
"""
