"""quipu: retail sales, stock and collections analytics on Spark.

The package turns ERP, web-shop and card-gateway extracts into
multi-country (EC, PE, BO) sales, stock, fulfilment and collection tables.

Layout:
  sources    declared schemas and scoped readers for the raw extracts
  functions  column expressions (dates, text, numbers, encryption)
  operators  reusable DataFrame operators and table maintenance writes
  rules      retail business rules (signs, costs, returns, currency)
  plans      the queries and jobs built from them
  streaming  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
