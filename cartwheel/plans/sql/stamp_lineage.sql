-- Staged orders with load time and run id.
SELECT *, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS loaded_at, 'run-0001' AS invocation_id FROM stg_orders
