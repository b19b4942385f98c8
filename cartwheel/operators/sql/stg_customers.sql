-- Staged customers: usable email and sign-up date, trimmed and case-normalised text.
SELECT
  customer_id,
  fn AS first_name,
  ln AS last_name,
  CASE WHEN fn IS NULL AND ln IS NULL THEN NULL ELSE concat_ws(' ', fn, ln) END AS full_name,
  lower(trim(email, ' ')) AS email,
  signup_date,
  upper(trim(country, ' ')) AS country_code,
  lower(trim(customer_segment, ' ')) AS customer_segment
FROM (
  SELECT *,
    array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS fn,
    array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS ln
  FROM raw_customers
  WHERE contains(email, '@') AND signup_date IS NOT NULL
)
