-- Each status message once, with its status cleaned and, as raw_status, as given.
SELECT DISTINCT * REPLACE (lower(trim(status, {unicode_spaces})) AS status), request_updates.status AS raw_status
FROM request_updates
