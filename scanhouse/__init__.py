"""scanhouse: a Spark warehouse and report suite for receipt-scanning rewards data.

Raw JSON-lines exports of users, brands and receipts are parsed, deduplicated,
validated and loaded into five star-schema tables; business questions and
data-quality checks then run as Spark jobs over those tables.
"""
