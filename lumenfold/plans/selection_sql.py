"""DuckDB statements that state what the selection input jobs return, used to test the jobs."""

CLEAN_ITEMS_CTE = """
items AS (SELECT DISTINCT store_id, item_id, weight, value FROM pack_items),
clean AS (
  SELECT i.store_id, i.item_id, i.weight, i.value, b.capacity
  FROM items i JOIN pack_budgets b ON i.store_id = b.store_id
  WHERE i.weight IS NOT NULL AND i.value IS NOT NULL AND i.weight > 0 AND i.value >= 0
    AND b.capacity IS NOT NULL AND b.capacity >= 0
)"""

STORE_ITEM_INGEST_SQL = f"WITH {CLEAN_ITEMS_CTE} SELECT * FROM clean"

# Candidate c picks an item when the first 8 hex digits of md5('42:c:item_id'), over 2^32, are below 0.5.
RANDOM_SELECTION_SCORES_SQL = f"""
WITH {CLEAN_ITEMS_CTE},
candidates AS (SELECT range::INTEGER AS candidate FROM range(1, 11)),
picks AS (
  SELECT c.candidate, i.*,
    CAST(('0x' || substr(md5('42:' || c.candidate || ':' || i.item_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.5 AS pick
  FROM clean i CROSS JOIN candidates c
),
sums AS (
  SELECT store_id, candidate, any_value(capacity) AS capacity,
    count(*) FILTER (WHERE pick) AS chosen,
    coalesce(sum(weight) FILTER (WHERE pick), 0) AS total_weight,
    coalesce(sum(value) FILTER (WHERE pick), 0) AS total_value
  FROM picks GROUP BY store_id, candidate
)
SELECT store_id, candidate, chosen, total_weight, total_value,
  CASE WHEN total_weight <= capacity THEN total_value ELSE 0 END AS fitness
FROM sums
"""
