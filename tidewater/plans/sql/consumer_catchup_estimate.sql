-- Hours each named consumer needs to catch up at the pace of its last two acknowledgements.
WITH lag AS (
    WITH acks AS (
        SELECT DISTINCT *, lower(regexp_replace(consumer, '^\s+|\s+$', '', 'g')) AS cn FROM consumer_acks
    ), seen AS (
        SELECT DISTINCT control_id, cn, "partition" FROM acks
    ), latest AS (
        SELECT control_id, cn, "partition", processed_offset AS acked_offset, acked_at AS last_acked_at
        FROM (SELECT *, row_number() OVER (PARTITION BY control_id, cn, "partition"
                                           ORDER BY acked_at DESC, ack_id DESC) AS rn
              FROM acks WHERE processed_offset IS NOT NULL)
        WHERE rn = 1
    ), cursors AS (
        SELECT seen.control_id, seen.cn, seen."partition", acked_offset, last_acked_at, o.topic_name
        FROM seen LEFT JOIN latest USING (control_id, cn, "partition")
        LEFT JOIN offset_control o ON o._id = seen.control_id
    ), raw AS (
        SELECT DISTINCT topic, "partition", TRY_CAST("offset" AS BIGINT) AS o
        FROM raw_landing WHERE TRY_CAST("offset" AS BIGINT) IS NOT NULL
    )
    SELECT control_id, cn AS consumer, cursors."partition", acked_offset, last_acked_at,
           (SELECT count(*) FROM raw
            WHERE raw.topic = cursors.topic_name AND raw."partition" = cursors."partition"
              AND (cursors.acked_offset IS NULL OR raw.o > cursors.acked_offset)) AS unacked_messages
    FROM cursors
), acks AS (
    SELECT DISTINCT control_id, lower(regexp_replace(consumer, '^\s+|\s+$', '', 'g')) AS consumer,
           "partition", ack_id, acked_at, processed_offset
    FROM consumer_acks WHERE processed_offset IS NOT NULL
), paired AS (
    SELECT *,
           lag(processed_offset) OVER w AS previous_offset,
           lag(acked_at) OVER w AS previous_at,
           row_number() OVER (PARTITION BY control_id, consumer, "partition" ORDER BY acked_at DESC, ack_id DESC) AS recency
    FROM acks
    WINDOW w AS (PARTITION BY control_id, consumer, "partition" ORDER BY acked_at, ack_id)
), pace AS (
    SELECT control_id, consumer, "partition",
           CASE WHEN epoch_us(acked_at) > epoch_us(previous_at) AND processed_offset > previous_offset
                THEN (processed_offset - previous_offset) / ((epoch_us(acked_at) - epoch_us(previous_at)) / 3600000000.0)
           END AS offsets_per_hour
    FROM paired WHERE recency = 1
)
SELECT lag.control_id, lag.consumer, lag."partition", unacked_messages, offsets_per_hour,
       CASE WHEN unacked_messages = 0 THEN 0.0 ELSE unacked_messages / offsets_per_hour END AS hours_to_catch_up
FROM lag LEFT JOIN pace USING (control_id, consumer, "partition")
