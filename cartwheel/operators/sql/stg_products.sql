-- Staged products: margins, margin percentage (NULL when out of range) and price band.
SELECT
  product_id,
  trim(product_name, ' ') AS product_name,
  lower(trim(category, ' ')) AS category,
  trim(supplier, ' ') AS supplier,
  unit_price,
  cost AS cost_per_unit,
  CAST(unit_price - cost AS DECIMAL(11,2)) AS profit_margin_amount,
  CASE WHEN abs(round(CAST(unit_price - cost AS DECIMAL(30,10)) * 100 / unit_price, 2)) <= 999.99
       THEN CAST(round(CAST(unit_price - cost AS DECIMAL(30,10)) * 100 / unit_price, 2) AS DECIMAL(5,2)) END
    AS profit_margin_percentage,
  CASE WHEN unit_price >= 500 THEN 'high_value' WHEN unit_price >= 100 THEN 'medium_value' ELSE 'low_value' END
    AS price_category
FROM raw_products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND unit_price > 0
