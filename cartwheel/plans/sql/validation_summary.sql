-- Total, valid and invalid events, pass rate and events with warnings.
SELECT count(*) AS total_events, count(*) FILTER (WHERE is_valid) AS valid_events,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_events,
       count(*) FILTER (WHERE is_valid) / nullif(count(*), 0) AS pass_rate,
       count(*) FILTER (WHERE len(warnings) > 0) AS events_with_warnings
FROM validate_events
