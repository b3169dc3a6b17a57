SELECT request_id, submitted_at, target FROM {training_examples}
