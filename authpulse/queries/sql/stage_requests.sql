SELECT * REPLACE (lower(trim(status, {unicode_spaces})) AS status) FROM pa_requests
