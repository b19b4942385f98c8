-- One appended batch of the valid events.
SELECT 'batch-0001' AS batch_id, count(*) AS rows_written FROM valid_events
