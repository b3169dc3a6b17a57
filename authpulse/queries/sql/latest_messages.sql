SELECT * FROM {addressed_messages}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, update_id DESC) = 1
