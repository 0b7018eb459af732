"""DuckDB reference query for the catalog upsert job."""

CATALOG_UPSERT = """
SELECT store_id, product_id, seq, name, category, price.amount AS amount, price.currency AS currency,
       stock.available AS available, updated_at, count(*) OVER (PARTITION BY store_id, product_id) AS versions
FROM product_events WHERE store_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY updated_at DESC NULLS LAST, ts DESC, seq DESC) = 1
"""
