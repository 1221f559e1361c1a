-- The items detected in the 24 hours before the default run time.
SELECT *, trunc((epoch_us(processing_end_timestamp) - epoch_us(processing_start_timestamp)) / 1e6) AS seconds
FROM media_tracking
WHERE detection_timestamp >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
