-- Acknowledgements below the previous acknowledged offset of the same consumer partition.
WITH acks AS (
    SELECT DISTINCT control_id, lower(regexp_replace(consumer, '^\s+|\s+$', '', 'g')) AS consumer,
           "partition", ack_id, acked_at, processed_offset
    FROM consumer_acks WHERE processed_offset IS NOT NULL
), paired AS (
    SELECT *, lag(processed_offset) OVER (PARTITION BY control_id, consumer, "partition"
                                          ORDER BY acked_at, ack_id) AS previous_offset
    FROM acks
)
SELECT control_id, consumer, "partition", ack_id, acked_at, previous_offset, processed_offset,
       previous_offset - processed_offset AS moved_back
FROM paired WHERE processed_offset < previous_offset
