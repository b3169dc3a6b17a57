-- The messages that belong to a request.
SELECT * FROM {distinct_messages} WHERE request_id IS NOT NULL
