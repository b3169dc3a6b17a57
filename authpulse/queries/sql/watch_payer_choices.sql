SELECT DISTINCT payer_name FROM {sla_watch} WHERE payer_name IS NOT NULL
